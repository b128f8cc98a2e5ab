-- Review keys that arrived more than once, with copies, texts, exact copies and arrival span.
WITH g AS (
    SELECT reviewerID, asin, overall, unixReviewTime, count(*) AS copies,
           count(DISTINCT reviewText) AS distinct_texts,
           min(created_at) AS first_arrival, max(created_at) AS last_arrival
    FROM review_lines GROUP BY ALL
), d AS (
    SELECT reviewerID, asin, overall, unixReviewTime, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM review_lines) GROUP BY ALL
)
SELECT g.reviewerID, g.asin, g.overall, g.unixReviewTime, copies, distinct_texts,
       copies - distinct_rows AS exact_copies, first_arrival, last_arrival
FROM g JOIN d ON g.reviewerID IS NOT DISTINCT FROM d.reviewerID AND g.asin IS NOT DISTINCT FROM d.asin
     AND g.overall IS NOT DISTINCT FROM d.overall AND g.unixReviewTime IS NOT DISTINCT FROM d.unixReviewTime
WHERE copies >= 2
