-- Per reviewer: reviews, distinct products, mean rating, first and last review instant.
WITH r AS (SELECT DISTINCT reviewerID, asin, overall, unixReviewTime FROM review_lines WHERE reviewerID IS NOT NULL)
SELECT reviewerID, count(*) AS review_count, count(DISTINCT asin) AS product_count, avg(overall) AS avg_rating,
       to_timestamp(min(unixReviewTime)) AS first_review, to_timestamp(max(unixReviewTime)) AS last_review
FROM r GROUP BY reviewerID
