-- comunicaciones_norte's trusted table after a run as of 2026-12-31: rows of its recent accepted files
-- with the load columns.
WITH f AS (SELECT DISTINCT ON (file_id) * FROM landed_files),
s AS (SELECT f.file_id, f.uri AS path, fl.contract_id FROM f JOIN flows fl USING (flow_id)
      WHERE fl.entity = 'comunicaciones_norte'
        AND NOT (ends_with(uri, '/') OR regexp_extract(uri, '[^/]*$') = '_SUCCESS')
        AND CAST(timezone('UTC', f.updated_at) AS DATE) >= DATE '2026-12-31' - CAST(floor(fl.days_back) AS INTEGER)),
r AS (SELECT file_id, contract_id FROM s WHERE file_id IN (SELECT file_id FROM file_columns)),
a AS (SELECT fc.file_id, fc.path, fc.data_type FROM file_columns fc JOIN r USING (file_id)),
e AS (SELECT r.file_id, cf.path, cf.data_type FROM r JOIN contract_fields cf USING (contract_id)),
p AS (SELECT coalesce(a.file_id, e.file_id) AS file_id, e.data_type AS expected, a.data_type AS actual
      FROM a FULL JOIN e ON a.file_id = e.file_id AND a.path = e.path),
bad AS (SELECT DISTINCT file_id FROM p
        WHERE expected IS NULL OR actual IS NULL
           OR (actual <> expected AND NOT (starts_with(actual, 'struct<') AND starts_with(expected, 'struct<'))
               AND NOT (starts_with(actual, 'array<struct<') AND starts_with(expected, 'array<struct<')))),
ok AS (SELECT file_id FROM s
       WHERE ends_with(path, '.parquet') AND NOT regexp_matches(regexp_extract(path, '[^/]*$'), '^[_.]')
         AND file_id IN (SELECT file_id FROM r) AND file_id NOT IN (SELECT file_id FROM bad))
SELECT file_id, comm_id, user_id, fecha, estado, channel, subject, 'Holis' AS descripcion,
       TIMESTAMP '2027-01-01 00:00:00' AS fecha_ingreso
FROM communications WHERE file_id IN (SELECT file_id FROM ok)
