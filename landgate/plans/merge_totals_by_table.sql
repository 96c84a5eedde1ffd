-- Merge counters summed over each table's whole history.
WITH h AS (SELECT DISTINCT ON (table_path, version) * FROM table_history WHERE operation = 'MERGE'),
m AS (SELECT table_path,
             CASE WHEN regexp_full_match(operation_metrics['numTargetRowsUpdated'], '[+-]?[0-9]{1,18}')
                  THEN CAST(operation_metrics['numTargetRowsUpdated'] AS BIGINT) END AS u,
             CASE WHEN regexp_full_match(operation_metrics['numTargetRowsInserted'], '[+-]?[0-9]{1,18}')
                  THEN CAST(operation_metrics['numTargetRowsInserted'] AS BIGINT) END AS i,
             CASE WHEN regexp_full_match(operation_metrics['numTargetRowsDeleted'], '[+-]?[0-9]{1,18}')
                  THEN CAST(operation_metrics['numTargetRowsDeleted'] AS BIGINT) END AS d
      FROM h)
SELECT table_path, count(*) AS n_merges, sum(u) AS rows_updated, sum(i) AS rows_inserted, sum(d) AS rows_deleted,
       count(*) FILTER (WHERE u IS NULL OR i IS NULL OR d IS NULL) AS n_unparsed
FROM m GROUP BY table_path
