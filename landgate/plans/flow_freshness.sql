-- How far each flow's last successful load lags behind its newest selected file, in hours.
WITH r AS (SELECT DISTINCT * FROM run_records),
ls AS (SELECT entity, max(strptime(recorded_at, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC') AS last_success FROM r
       WHERE coalesce(errors['PipelineExecution'] = 'No errors', false) GROUP BY 1),
f AS (SELECT DISTINCT ON (file_id) * FROM landed_files),
l AS (SELECT fl.entity, max(f.updated_at) AS last_landed FROM f JOIN flows fl USING (flow_id)
      WHERE NOT (ends_with(uri, '/') OR regexp_extract(uri, '[^/]*$') = '_SUCCESS') GROUP BY 1)
SELECT fl.entity, timezone('UTC', l.last_landed) AS last_landed, timezone('UTC', ls.last_success) AS last_success,
       (epoch_us(l.last_landed) - epoch_us(ls.last_success)) / 3600000000.0 AS lag_hours
FROM flows fl LEFT JOIN l USING (entity) LEFT JOIN ls USING (entity)
