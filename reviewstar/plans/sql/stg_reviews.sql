-- Distinct (reviewerID, asin, overall, unixReviewTime); NULLs compare equal.
SELECT DISTINCT reviewerID, asin, overall, unixReviewTime FROM review_lines
