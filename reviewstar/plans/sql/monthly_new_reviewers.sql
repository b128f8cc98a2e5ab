-- Per month: first-time reviewers, active reviewers and reviews.
WITH r AS (
    SELECT DISTINCT reviewerID, asin, overall, unixReviewTime FROM review_lines
    WHERE reviewerID IS NOT NULL AND unixReviewTime IS NOT NULL
), m AS (
    SELECT *, DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) AS d FROM r
), ym AS (
    SELECT *, CAST(year(d) AS VARCHAR) || '.' || CAST(month(d) AS VARCHAR) AS year_month FROM m
), firsts AS (
    SELECT reviewerID, arg_min(year_month, unixReviewTime) AS year_month FROM ym GROUP BY reviewerID
)
SELECT a.year_month, coalesce(n.new_reviewers, 0) AS new_reviewers, a.active_reviewers, a.reviews
FROM (SELECT year_month, count(DISTINCT reviewerID) AS active_reviewers, count(*) AS reviews FROM ym GROUP BY ALL) a
LEFT JOIN (SELECT year_month, count(*) AS new_reviewers FROM firsts GROUP BY ALL) n USING (year_month)
