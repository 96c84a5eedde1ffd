-- Top-level columns a readable Parquet file lacks, adds or types differently from its contract.
WITH f AS (SELECT DISTINCT ON (file_id) file_id, flow_id FROM landed_files),
r AS (SELECT f.file_id, fl.contract_id FROM f JOIN flows fl USING (flow_id)
      WHERE fl.source_format = 'parquet' AND f.file_id IN (SELECT file_id FROM file_columns)),
a AS (SELECT fc.file_id, fc.path[1] AS col, fc.data_type FROM file_columns fc JOIN r USING (file_id) WHERE len(fc.path) = 1),
e AS (SELECT r.file_id, cf.path[1] AS col, cf.data_type FROM r JOIN contract_fields cf USING (contract_id)
      WHERE len(cf.path) = 1)
SELECT coalesce(a.file_id, e.file_id) AS file_id, coalesce(a.col, e.col) AS "column",
       CASE WHEN e.col IS NULL THEN 'extra' WHEN a.col IS NULL THEN 'missing' ELSE 'type' END AS kind,
       e.data_type AS expected, a.data_type AS actual
FROM a FULL JOIN e ON a.file_id = e.file_id AND a.col = e.col
WHERE a.col IS NULL OR e.col IS NULL OR a.data_type <> e.data_type
