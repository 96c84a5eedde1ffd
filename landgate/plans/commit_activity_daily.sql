-- Commits and rows written per table, UTC day and operation.
WITH h AS (SELECT DISTINCT ON (table_path, version) * FROM table_history)
SELECT table_path, CAST(timezone('UTC', committed_at) AS DATE) AS day, operation,
       count(DISTINCT version) AS n_commits,
       coalesce(sum(CASE WHEN regexp_full_match(operation_metrics['numOutputRows'], '[+-]?[0-9]{1,18}')
                         THEN CAST(operation_metrics['numOutputRows'] AS BIGINT) END), 0) AS rows_written
FROM h GROUP BY 1, 2, 3
