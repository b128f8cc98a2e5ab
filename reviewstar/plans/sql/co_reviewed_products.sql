-- Product pairs with at least three common reviewers, and their Jaccard similarity.
WITH m AS (
    SELECT DISTINCT asin, reviewerID FROM review_lines WHERE asin IS NOT NULL AND reviewerID IS NOT NULL
), sizes AS (
    SELECT asin, count(*) AS n FROM m GROUP BY asin
), pairs AS (
    SELECT a.asin AS product_a, b.asin AS product_b, count(*) AS common_reviewers
    FROM m a JOIN m b ON a.reviewerID = b.reviewerID AND a.asin < b.asin
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT product_a, product_b, common_reviewers,
       common_reviewers / (sa.n + sb.n - common_reviewers) AS jaccard
FROM pairs JOIN sizes sa ON sa.asin = product_a JOIN sizes sb ON sb.asin = product_b
