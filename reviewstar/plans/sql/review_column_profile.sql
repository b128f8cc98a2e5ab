-- Row, NULL and exact distinct counts of every raw review column.
SELECT 'reviewerID' AS column_name, count(*) AS row_count, count(*) - count(reviewerID) AS null_count, count(DISTINCT reviewerID) AS distinct_count FROM review_lines
UNION ALL SELECT 'asin', count(*), count(*) - count(asin), count(DISTINCT asin) FROM review_lines
UNION ALL SELECT 'reviewerName', count(*), count(*) - count(reviewerName), count(DISTINCT reviewerName) FROM review_lines
UNION ALL SELECT 'helpful', count(*), count(*) - count(helpful), count(DISTINCT helpful) FROM review_lines
UNION ALL SELECT 'reviewText', count(*), count(*) - count(reviewText), count(DISTINCT reviewText) FROM review_lines
UNION ALL SELECT 'overall', count(*), count(*) - count(overall), count(DISTINCT overall) FROM review_lines
UNION ALL SELECT 'summary', count(*), count(*) - count(summary), count(DISTINCT summary) FROM review_lines
UNION ALL SELECT 'unixReviewTime', count(*), count(*) - count(unixReviewTime), count(DISTINCT unixReviewTime) FROM review_lines
UNION ALL SELECT 'reviewTime', count(*), count(*) - count(reviewTime), count(DISTINCT reviewTime) FROM review_lines
UNION ALL SELECT 'created_at', count(*), count(*) - count(created_at), count(DISTINCT created_at) FROM review_lines
