-- Pass or wrong_extension for each selected file from its name and its flow's format.
WITH f AS (SELECT DISTINCT ON (file_id) * FROM landed_files),
s AS (SELECT * FROM f WHERE NOT (ends_with(uri, '/') OR regexp_extract(uri, '[^/]*$') = '_SUCCESS')),
c AS (SELECT s.file_id, s.flow_id, s.uri AS path, fl.source_format,
             (fl.source_format = 'parquet' AND ends_with(s.uri, '.parquet'))
             OR (fl.source_format = 'csv' AND ends_with(s.uri, '.csv')) AS ok
      FROM s JOIN flows fl USING (flow_id))
SELECT file_id, flow_id, path, ok,
       CASE WHEN NOT ok THEN 'wrong_extension' END AS reason,
       CASE WHEN ok THEN NULL WHEN source_format = 'parquet' THEN 'They are not Parquet files'
            ELSE 'They are not CSV files' END AS message
FROM c
