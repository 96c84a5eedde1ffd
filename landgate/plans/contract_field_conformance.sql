-- Per contract field: readable files of flows with that contract carrying it exactly, missing it or retyping it.
WITH f AS (SELECT DISTINCT ON (file_id) file_id, flow_id FROM landed_files),
r AS (SELECT f.file_id, fl.contract_id FROM f JOIN flows fl USING (flow_id)
      WHERE fl.source_format = 'parquet' AND f.file_id IN (SELECT file_id FROM file_columns)),
c AS (SELECT r.file_id, r.contract_id, cf.path, cf.data_type AS expected, fc.data_type AS actual
      FROM r JOIN contract_fields cf USING (contract_id)
      LEFT JOIN file_columns fc ON fc.file_id = r.file_id AND fc.path = cf.path),
agg AS (SELECT contract_id, path, count(*) AS n_files, count(*) FILTER (WHERE actual = expected) AS n_exact,
               count(*) FILTER (WHERE actual IS NULL) AS n_missing,
               count(*) FILTER (WHERE actual IS NOT NULL AND actual <> expected) AS n_type
        FROM c GROUP BY 1, 2)
SELECT cf.contract_id, array_to_string(cf.path, '.') AS field, coalesce(agg.n_files, 0) AS n_files,
       coalesce(agg.n_exact, 0) AS n_exact, coalesce(agg.n_missing, 0) AS n_missing, coalesce(agg.n_type, 0) AS n_type,
       CASE WHEN agg.n_files > 0 THEN agg.n_exact / agg.n_files END AS share_exact
FROM (SELECT DISTINCT contract_id, path FROM contract_fields) cf LEFT JOIN agg USING (contract_id, path)
