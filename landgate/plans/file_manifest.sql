-- Every listed object once, with its path relative to its flow's landing folder.
WITH f AS (SELECT DISTINCT ON (file_id) * FROM landed_files)
SELECT f.file_id, f.flow_id, f.uri AS path,
       CASE WHEN starts_with(f.uri, fl.raw_path) THEN substr(f.uri, length(fl.raw_path) + 1) END AS rel_path,
       f.size_bytes AS size, timezone('UTC', f.updated_at) AS modified_at
FROM f LEFT JOIN flows fl USING (flow_id)
