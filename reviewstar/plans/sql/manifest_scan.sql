-- Listed files with trimmed URL, host, path and landing path; the version line is dropped.
WITH m AS (SELECT trim(url, E' \t\n\r') AS url, size_bytes FROM source_manifest WHERE size_bytes IS NOT NULL)
SELECT url,
       regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/]*)(.*)$', 1) AS host,
       regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/]*)(.*)$', 2) AS url_path,
       'landing/' || regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(.*)$', 1) AS landing_path,
       size_bytes
FROM m
