-- Counters of each table's last operation: merge counters after a MERGE, else output rows
-- of the last operation and deleted rows of the latest DELETE anywhere in the history.
WITH h AS (SELECT DISTINCT ON (table_path, version) * FROM table_history),
last AS (SELECT table_path, arg_max(operation, [epoch_us(committed_at), version]) AS op,
                arg_max(operation_metrics, [epoch_us(committed_at), version]) AS m
         FROM h WHERE operation NOT IN ('OPTIMIZE', 'VACUUM START', 'VACUUM END') GROUP BY table_path),
del AS (SELECT table_path, arg_max(operation_metrics['numDeletedRows'], [epoch_us(committed_at), version]) AS d
        FROM h WHERE operation = 'DELETE' GROUP BY table_path),
t AS (SELECT DISTINCT table_path FROM h)
SELECT t.table_path, last.op AS last_operation,
       CASE WHEN last.op = 'MERGE' AND regexp_full_match(last.m['numTargetRowsUpdated'], '[+-]?[0-9]{1,18}')
            THEN CAST(last.m['numTargetRowsUpdated'] AS BIGINT) END AS num_rows_updated,
       CASE WHEN last.op = 'MERGE' AND regexp_full_match(last.m['numTargetRowsInserted'], '[+-]?[0-9]{1,18}')
            THEN CAST(last.m['numTargetRowsInserted'] AS BIGINT) END AS num_rows_inserted,
       CASE WHEN last.op IS NULL THEN 0 WHEN last.op = 'MERGE' THEN NULL
            WHEN regexp_full_match(last.m['numOutputRows'], '[+-]?[0-9]{1,18}') THEN CAST(last.m['numOutputRows'] AS BIGINT)
       END AS num_output_rows,
       CASE WHEN last.op = 'MERGE' THEN NULL WHEN del.table_path IS NULL THEN 0
            WHEN regexp_full_match(del.d, '[+-]?[0-9]{1,18}') THEN CAST(del.d AS BIGINT) END AS num_deleted_rows
FROM t LEFT JOIN last USING (table_path) LEFT JOIN del USING (table_path)
