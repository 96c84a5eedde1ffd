-- Per flow over distinct run records: runs, failures, success rate, rows written, last run and last success.
WITH r AS (SELECT DISTINCT * FROM run_records),
x AS (SELECT entity, strptime(recorded_at, '%Y-%m-%d %H:%M:%S') AS run_at,
             coalesce(errors['PipelineExecution'] <> 'No errors', true) AS failed,
             coalesce(operation_metrics['numOutputRows'], 0) + coalesce(operation_metrics['numRowsInserted'], 0)
               + coalesce(operation_metrics['numRowsUpdated'], 0) AS rows
      FROM r),
p AS (SELECT entity, count(*) AS n_runs, count(*) FILTER (WHERE failed) AS n_failed,
             sum(rows) FILTER (WHERE NOT failed) AS rows_written, max(run_at) AS last_run,
             max(run_at) FILTER (WHERE NOT failed) AS last_success
      FROM x GROUP BY entity)
SELECT fl.entity, coalesce(p.n_runs, 0) AS n_runs, coalesce(p.n_failed, 0) AS n_failed,
       CASE WHEN p.n_runs > 0 THEN 1 - p.n_failed / p.n_runs END AS success_rate,
       coalesce(p.rows_written, 0) AS rows_written, p.last_run, p.last_success
FROM flows fl LEFT JOIN p USING (entity)
