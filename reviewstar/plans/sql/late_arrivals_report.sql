-- Per review month: rows, rows more than 30 days late, and the longest delay in whole days (floored).
WITH r AS (
    SELECT DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) AS d,
           epoch_us(created_at) - unixReviewTime * 1000000 AS delay_us
    FROM review_lines WHERE unixReviewTime IS NOT NULL
), a AS (
    SELECT CAST(year(d) AS VARCHAR) || '.' || CAST(month(d) AS VARCHAR) AS year_month,
           count(*) AS row_count, count(*) FILTER (WHERE delay_us > 2592000000000) AS late_count,
           max(delay_us) AS m
    FROM r GROUP BY ALL
)
SELECT year_month, row_count, late_count,
       (m - (((m % 86400000000) + 86400000000) % 86400000000)) // 86400000000 AS max_delay_days
FROM a
