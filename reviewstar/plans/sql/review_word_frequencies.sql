-- The twenty most frequent lower-cased letter runs per star rating over distinct raw rows.
WITH rows AS (
    SELECT DISTINCT * FROM review_lines WHERE overall IN (1, 2, 3, 4, 5)
), words AS (
    SELECT overall, lower(unnest(regexp_extract_all(reviewText, '\p{L}+'))) AS word FROM rows
), counts AS (
    SELECT overall, word, count(*) AS occurrences FROM words GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY overall ORDER BY occurrences DESC, word ASC) AS position FROM counts
)
SELECT overall, position, word, occurrences FROM ranked WHERE position <= 20
