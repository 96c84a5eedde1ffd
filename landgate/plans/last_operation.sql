-- Latest non-maintenance commit per table (committed_at, then version); nulls when none.
WITH h AS (SELECT DISTINCT ON (table_path, version) * FROM table_history),
d AS (SELECT table_path,
             arg_max(operation, [epoch_us(committed_at), version]) AS operation,
             arg_max(version, [epoch_us(committed_at), version]) AS version,
             arg_max(committed_at, [epoch_us(committed_at), version]) AS committed_at
      FROM h WHERE operation NOT IN ('OPTIMIZE', 'VACUUM START', 'VACUUM END') GROUP BY table_path)
SELECT t.table_path, d.operation, d.version, timezone('UTC', d.committed_at) AS committed_at
FROM (SELECT DISTINCT table_path FROM h) t LEFT JOIN d USING (table_path)
