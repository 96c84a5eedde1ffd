-- Rows, messages and users by canonical state over accepted files of contract-1 flows.
WITH f AS (SELECT DISTINCT ON (file_id) * FROM landed_files),
s AS (SELECT f.file_id, f.uri AS path, fl.contract_id FROM f JOIN flows fl USING (flow_id)
      WHERE fl.source_format = 'parquet' AND NOT (ends_with(uri, '/') OR regexp_extract(uri, '[^/]*$') = '_SUCCESS')),
r AS (SELECT file_id, contract_id FROM s WHERE file_id IN (SELECT file_id FROM file_columns)),
a AS (SELECT fc.file_id, fc.path, fc.data_type FROM file_columns fc JOIN r USING (file_id)),
e AS (SELECT r.file_id, cf.path, cf.data_type FROM r JOIN contract_fields cf USING (contract_id)),
p AS (SELECT coalesce(a.file_id, e.file_id) AS file_id, coalesce(a.path, e.path) AS path,
             e.data_type AS expected, a.data_type AS actual
      FROM a FULL JOIN e ON a.file_id = e.file_id AND a.path = e.path),
bad AS (SELECT DISTINCT file_id FROM p
        WHERE expected IS NULL OR actual IS NULL
           OR (actual <> expected AND NOT (starts_with(actual, 'struct<') AND starts_with(expected, 'struct<'))
               AND NOT (starts_with(actual, 'array<struct<') AND starts_with(expected, 'array<struct<')))),
ok AS (SELECT s.file_id FROM s
       WHERE s.contract_id = 1 AND ends_with(s.path, '.parquet')
         AND NOT regexp_matches(regexp_extract(s.path, '[^/]*$'), '^[_.]')
         AND s.file_id IN (SELECT file_id FROM r) AND s.file_id NOT IN (SELECT file_id FROM bad))
SELECT CASE strip_accents(lower(nfc_normalize(trim(estado))))
            WHEN 'enviado' THEN 'Enviado' WHEN 'leido' THEN 'Leído' WHEN 'rebotado' THEN 'Rebotado'
            WHEN 'fallido' THEN 'Fallido' END AS estado,
       count(*) AS n_rows, count(DISTINCT comm_id) AS n_messages, count(DISTINCT nullif(trim(user_id), '')) AS n_users
FROM communications WHERE file_id IN (SELECT file_id FROM ok) GROUP BY 1
