-- Objects, data files, markers and bytes per flow and UTC landing day.
WITH f AS (SELECT DISTINCT ON (file_id) *, ends_with(uri, '/') OR regexp_extract(uri, '[^/]*$') = '_SUCCESS' AS marker
           FROM landed_files)
SELECT fl.entity, CAST(timezone('UTC', f.updated_at) AS DATE) AS day, count(*) AS n_objects,
       count(*) FILTER (WHERE NOT marker) AS n_data_files, count(*) FILTER (WHERE marker) AS n_markers,
       count(*) FILTER (WHERE NOT marker AND size_bytes = 0) AS zero_byte_files, sum(size_bytes) AS total_bytes
FROM f JOIN flows fl USING (flow_id)
GROUP BY 1, 2
