-- Longest and current streaks of consecutive failed runs per flow.
WITH r AS (SELECT DISTINCT * FROM run_records),
x AS (SELECT entity, batch_id, strptime(recorded_at, '%Y-%m-%d %H:%M:%S') AS run_at,
             coalesce(errors['PipelineExecution'] <> 'No errors', true) AS failed FROM r),
o AS (SELECT *, row_number() OVER w AS seq,
             sum(CASE WHEN failed THEN 0 ELSE 1 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS oks
      FROM x WINDOW w AS (PARTITION BY entity ORDER BY run_at, batch_id, failed DESC)),
s AS (SELECT entity, oks, count(*) AS len, min(seq) AS first_seq, arg_min(run_at, seq) AS start
      FROM o WHERE failed GROUP BY entity, oks),
b AS (SELECT entity, max(len) AS longest, arg_min(start, [-len, first_seq]) AS streak_start FROM s GROUP BY entity),
t AS (SELECT entity, count(*) AS n_runs, max(oks) AS oks FROM o GROUP BY entity)
SELECT t.entity, t.n_runs, coalesce(b.longest, 0) AS longest_streak, b.streak_start,
       coalesce(c.len, 0) AS current_streak
FROM t LEFT JOIN b USING (entity) LEFT JOIN s AS c ON c.entity = t.entity AND c.oks = t.oks
