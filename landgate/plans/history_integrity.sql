-- Versions, gaps, repeated entries and commits timed before their predecessor, per table.
WITH raw AS (SELECT table_path, count(*) AS n_rows, count(DISTINCT version) AS n_versions, max(version) AS max_version,
                    bool_and(operation IN ('OPTIMIZE', 'VACUUM START', 'VACUUM END')) AS maintenance_only,
                    count(DISTINCT version) FILTER (WHERE version >= 0) AS n_non_negative
             FROM table_history GROUP BY table_path),
h AS (SELECT DISTINCT ON (table_path, version) table_path, version, committed_at FROM table_history),
s AS (SELECT *, lag(committed_at) OVER (PARTITION BY table_path ORDER BY version) AS prev FROM h),
o AS (SELECT table_path, count(*) FILTER (WHERE version > 0 AND committed_at < prev) AS out_of_order,
             count(*) FILTER (WHERE version > 0 AND committed_at = prev) AS tied
      FROM s GROUP BY table_path)
SELECT raw.table_path, n_versions, max_version, greatest(max_version + 1 - n_non_negative, 0) AS missing_versions,
       n_rows - n_versions AS repeated_rows, out_of_order, tied, maintenance_only
FROM raw JOIN o USING (table_path)
