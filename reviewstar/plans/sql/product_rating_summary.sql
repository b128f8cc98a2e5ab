-- Per product: reviews, reviewers, mean, 1-5 histogram, first and last review instant.
WITH r AS (SELECT DISTINCT reviewerID, asin, overall, unixReviewTime FROM review_lines WHERE asin IS NOT NULL)
SELECT asin, count(*) AS review_count, count(DISTINCT reviewerID) AS reviewer_count, avg(overall) AS avg_rating,
       count(*) FILTER (WHERE overall = 1) AS count_1, count(*) FILTER (WHERE overall = 2) AS count_2,
       count(*) FILTER (WHERE overall = 3) AS count_3, count(*) FILTER (WHERE overall = 4) AS count_4,
       count(*) FILTER (WHERE overall = 5) AS count_5,
       to_timestamp(min(unixReviewTime)) AS first_review, to_timestamp(max(unixReviewTime)) AS last_review
FROM r GROUP BY asin
