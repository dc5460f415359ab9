-- Reference result in DuckDB over the input tables registered as views by name.
SELECT path, regexp_extract(path, '^/landing/([^/]+)/', 1) AS source_name,
       TRY_CAST(regexp_extract(path, '^/landing/[^/]+/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS biz_date,
       CASE WHEN regexp_full_match(path, '/landing/[^/]+/[^/]+/[^/]+/[^/]+') THEN regexp_extract(path, '/([^/]+)/[^/]+$', 1) END AS version,
       regexp_extract(path, '([^/]+)$', 1) AS raw_filename, substr(path, 10) AS raw_relpath, length, modification_time
FROM landed_files
WHERE regexp_full_match(path, '/landing/[^/]+/[0-9]{4}-[0-9]{2}-[0-9]{2}/([^/]+/)?[^/]+')
  AND TRY_CAST(regexp_extract(path, '^/landing/[^/]+/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) IS NOT NULL
