-- Per cohort (month of first review) and months since: active reviewers and their share of the cohort.
WITH d AS (
    SELECT reviewerID, DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) AS d
    FROM review_lines WHERE reviewerID IS NOT NULL AND unixReviewTime IS NOT NULL
), firsts AS (
    SELECT reviewerID, min(d) AS f FROM d GROUP BY reviewerID
), a AS (
    SELECT year(f) || '.' || month(f) AS cohort_month,
           (year(d) - year(f)) * 12 + month(d) - month(f) AS months_since,
           count(DISTINCT reviewerID) AS active_reviewers
    FROM d JOIN firsts USING (reviewerID) GROUP BY ALL
), sizes AS (
    SELECT year(f) || '.' || month(f) AS cohort_month, count(*) AS cohort_size FROM firsts GROUP BY ALL
)
SELECT cohort_month, months_since, active_reviewers, cohort_size, active_reviewers / cohort_size AS retention
FROM a JOIN sizes USING (cohort_month)
