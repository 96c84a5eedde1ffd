-- Successful runs more than three sample deviations above their flow's mean duration.
WITH r AS (SELECT DISTINCT * FROM run_records WHERE coalesce(errors['PipelineExecution'] = 'No errors', false)),
s AS (SELECT entity, count(*) AS n, avg(duration) AS mu, stddev_samp(duration) AS sd FROM r GROUP BY entity)
SELECT r.entity, r.batch_id, strptime(r.recorded_at, '%Y-%m-%d %H:%M:%S') AS run_at, r.duration,
       (r.duration - s.mu) / s.sd AS z
FROM r JOIN s USING (entity)
WHERE s.n >= 2 AND s.sd > 0 AND r.duration > s.mu + 3 * s.sd
