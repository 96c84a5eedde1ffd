-- Per flow, selected files landed after its latest successful run.
WITH r AS (SELECT DISTINCT * FROM run_records),
ls AS (SELECT entity, max(strptime(recorded_at, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC') AS last_success FROM r
       WHERE coalesce(errors['PipelineExecution'] = 'No errors', false) GROUP BY 1),
f AS (SELECT DISTINCT ON (file_id) * FROM landed_files),
s AS (SELECT fl.entity, f.size_bytes, f.updated_at FROM f JOIN flows fl USING (flow_id)
      WHERE NOT (ends_with(uri, '/') OR regexp_extract(uri, '[^/]*$') = '_SUCCESS')),
p AS (SELECT s.entity, count(*) AS n_files, sum(size_bytes) AS total_bytes, min(updated_at) AS oldest_pending
      FROM s LEFT JOIN ls USING (entity) WHERE ls.last_success IS NULL OR s.updated_at > ls.last_success GROUP BY 1)
SELECT fl.entity, timezone('UTC', ls.last_success) AS last_success, coalesce(p.n_files, 0) AS n_files,
       coalesce(p.total_bytes, 0) AS total_bytes, timezone('UTC', p.oldest_pending) AS oldest_pending
FROM flows fl LEFT JOIN ls USING (entity) LEFT JOIN p USING (entity)
