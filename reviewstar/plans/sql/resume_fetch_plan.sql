-- Listed files still to fetch after a stop, with the first reason that applies.
WITH listed AS (
    SELECT trim(url, E' \t\n\r') AS url, max(size_bytes) AS expected_bytes
    FROM source_manifest WHERE size_bytes IS NOT NULL GROUP BY 1
), l AS (
    SELECT url, 'landing/' || regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(.*)$', 1) AS landing_path, expected_bytes
    FROM listed
), r AS (
    SELECT l.url, l.landing_path,
           CASE WHEN f.length IS NULL THEN 'missing' WHEN f.length = 0 THEN 'empty'
                WHEN f.length <> l.expected_bytes THEN 'size_mismatch' END AS reason,
           l.expected_bytes, f.length AS found_bytes
    FROM l LEFT JOIN landed_files f ON f.path = l.landing_path
)
SELECT * FROM r WHERE reason IS NOT NULL
