-- Selected files landed on or after the flow's recency window before 2026-12-31 (UTC calendar days).
WITH f AS (SELECT DISTINCT ON (file_id) * FROM landed_files),
s AS (SELECT * FROM f WHERE NOT (ends_with(uri, '/') OR regexp_extract(uri, '[^/]*$') = '_SUCCESS'))
SELECT s.file_id, s.flow_id, s.uri AS path, timezone('UTC', s.updated_at) AS modified_at,
       DATE '2026-12-31' - CAST(floor(fl.days_back) AS INTEGER) AS cutoff_date
FROM s JOIN flows fl USING (flow_id)
WHERE CAST(timezone('UTC', s.updated_at) AS DATE) >= DATE '2026-12-31' - CAST(floor(fl.days_back) AS INTEGER)
