-- Helpful and total votes per product over distinct raw rows with a two-value vote list.
WITH r AS (
    SELECT DISTINCT * FROM review_lines
), v AS (
    SELECT asin, helpful[1] AS h, helpful[2] AS t FROM r
    WHERE asin IS NOT NULL AND len(helpful) = 2 AND helpful[1] IS NOT NULL AND helpful[2] IS NOT NULL
)
SELECT asin, count(*) FILTER (WHERE t > 0) AS voted_reviews, sum(h) AS helpful_votes, sum(t) AS total_votes,
       CASE WHEN sum(t) <> 0 THEN sum(h) / sum(t) END AS helpful_share
FROM v GROUP BY asin
