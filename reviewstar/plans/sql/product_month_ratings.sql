-- Mean rating and distinct review count per product and unpadded UTC month.
WITH r AS (
    SELECT DISTINCT reviewerID, asin, overall, unixReviewTime FROM review_lines
    WHERE unixReviewTime IS NOT NULL
), m AS (
    SELECT *, DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) AS d FROM r
)
SELECT asin, CAST(year(d) AS VARCHAR) || '.' || CAST(month(d) AS VARCHAR) AS year_month,
       avg(overall) AS avg_rating, count(*) AS num_ratings
FROM m GROUP BY ALL
