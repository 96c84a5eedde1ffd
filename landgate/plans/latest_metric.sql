-- numDeletedRows of each table's newest DELETE commit; 0 without one, null when not an integer.
WITH h AS (SELECT DISTINCT ON (table_path, version) * FROM table_history),
d AS (SELECT table_path, arg_max(version, [epoch_us(committed_at), version]) AS version,
             arg_max(operation_metrics['numDeletedRows'], [epoch_us(committed_at), version]) AS v
      FROM h WHERE operation = 'DELETE' GROUP BY table_path)
SELECT t.table_path, d.version,
       CASE WHEN d.version IS NULL THEN 0
            WHEN regexp_full_match(d.v, '[+-]?[0-9]{1,18}') THEN CAST(d.v AS BIGINT) END AS value
FROM (SELECT DISTINCT table_path FROM h) t LEFT JOIN d USING (table_path)
