-- Files differing from their contract per flow, UTC landing day and kind of difference.
WITH f AS (SELECT DISTINCT ON (file_id) file_id, flow_id, updated_at FROM landed_files),
r AS (SELECT f.file_id, fl.contract_id FROM f JOIN flows fl USING (flow_id)
      WHERE fl.source_format = 'parquet' AND f.file_id IN (SELECT file_id FROM file_columns)),
a AS (SELECT fc.file_id, fc.path, fc.data_type FROM file_columns fc JOIN r USING (file_id)),
e AS (SELECT r.file_id, cf.path, cf.data_type FROM r JOIN contract_fields cf USING (contract_id)),
p AS (SELECT coalesce(a.file_id, e.file_id) AS file_id, coalesce(a.path, e.path) AS path,
             e.data_type AS expected, a.data_type AS actual
      FROM a FULL JOIN e ON a.file_id = e.file_id AND a.path = e.path),
d AS (SELECT *, CASE WHEN expected IS NULL THEN 'extra' WHEN actual IS NULL THEN 'missing'
                     WHEN actual = expected THEN NULL
                     WHEN starts_with(actual, 'struct<') AND starts_with(expected, 'struct<') THEN NULL
                     WHEN starts_with(actual, 'array<struct<') AND starts_with(expected, 'array<struct<') THEN NULL
                     ELSE 'type' END AS kind
      FROM p),
k AS (SELECT d.file_id, array_to_string(d.path, '.') AS field, d.kind FROM d
      WHERE d.kind IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM d AS u WHERE u.file_id = d.file_id AND u.kind IS NOT NULL
                        AND len(u.path) < len(d.path) AND d.path[1:len(u.path)] = u.path))
SELECT fl.entity, CAST(timezone('UTC', f.updated_at) AS DATE) AS day, k.kind, count(DISTINCT k.file_id) AS n_files,
       count(*) AS n_diffs, list_sort(list(DISTINCT k.field)) AS fields
FROM k JOIN f USING (file_id) JOIN flows fl USING (flow_id)
GROUP BY 1, 2, 3
