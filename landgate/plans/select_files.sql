-- Manifest rows other than success markers and directory placeholders.
WITH f AS (SELECT DISTINCT ON (file_id) * FROM landed_files)
SELECT file_id, flow_id, uri AS path, size_bytes AS size, timezone('UTC', updated_at) AS modified_at
FROM f
WHERE NOT (ends_with(uri, '/') OR regexp_extract(uri, '[^/]*$') = '_SUCCESS')
