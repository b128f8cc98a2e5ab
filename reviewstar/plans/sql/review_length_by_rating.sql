-- Per star rating: distinct review texts and the quartiles of their lengths in characters.
WITH t AS (
    SELECT DISTINCT reviewerID, asin, overall, unixReviewTime, reviewText FROM review_lines
    WHERE reviewText IS NOT NULL AND overall IN (1, 2, 3, 4, 5)
)
SELECT overall, count(*) AS review_count, min(length(reviewText)) AS min_length,
       quantile_cont(length(reviewText), 0.25) AS q1_length,
       quantile_cont(length(reviewText), 0.5) AS median_length,
       quantile_cont(length(reviewText), 0.75) AS q3_length,
       max(length(reviewText)) AS max_length
FROM t GROUP BY overall
