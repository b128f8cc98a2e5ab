-- Weeks with at least 3 reviews and 5 times the product's weekly average of the 52 weeks before.
WITH r AS (
    SELECT DISTINCT reviewerID, asin, overall, unixReviewTime FROM review_lines
    WHERE asin IS NOT NULL AND unixReviewTime <= epoch_us(created_at) / 1000000
), w AS (
    SELECT asin, date_trunc('week', DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER))::DATE AS week_start,
           count(*) AS review_count, avg(overall) AS avg_rating
    FROM r GROUP BY ALL
), u AS (
    SELECT a.asin, a.week_start, a.review_count, a.avg_rating, coalesce(sum(b.review_count), 0) / 52 AS usual_weekly
    FROM w a LEFT JOIN w b ON a.asin = b.asin AND b.week_start >= a.week_start - 364 AND b.week_start < a.week_start
    GROUP BY ALL
), firsts AS (
    SELECT asin, min(week_start) AS f FROM w GROUP BY asin
)
SELECT asin, week_start, review_count, usual_weekly, avg_rating FROM u JOIN firsts USING (asin)
WHERE week_start >= f + 364 AND review_count >= 3 AND review_count >= 5 * usual_weekly
