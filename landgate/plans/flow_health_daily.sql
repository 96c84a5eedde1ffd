-- Runs, failures, validation problems, rows written and mean successful duration per flow and day.
WITH r AS (SELECT DISTINCT * FROM run_records),
x AS (SELECT entity, CAST(strptime(recorded_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS day,
             coalesce(errors['PipelineExecution'] <> 'No errors', true) AS failed,
             map_contains(errors, 'dataProcessing') OR coalesce(errors['DataProcessing'] <> 'No errors', false) AS data_err,
             coalesce(operation_metrics['numOutputRows'], 0) + coalesce(operation_metrics['numRowsInserted'], 0)
               + coalesce(operation_metrics['numRowsUpdated'], 0) AS rows, duration
      FROM r)
SELECT entity, day, count(*) AS n_runs, count(*) FILTER (WHERE failed) AS n_failed,
       count(*) FILTER (WHERE data_err) AS n_data_errors, sum(rows) AS rows_written,
       avg(duration) FILTER (WHERE NOT failed) AS mean_duration
FROM x GROUP BY 1, 2
