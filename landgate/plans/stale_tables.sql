-- Tables without a data commit in the 7 days before 2027-01-01 00:00 UTC.
WITH h AS (SELECT DISTINCT ON (table_path, version) * FROM table_history),
l AS (SELECT table_path,
             max(committed_at) FILTER (WHERE operation IN ('WRITE', 'CREATE TABLE', 'MERGE', 'DELETE', 'UPDATE',
                                                          'STREAMING UPDATE')) AS last_data_commit
      FROM h GROUP BY table_path)
SELECT table_path, timezone('UTC', last_data_commit) AS last_data_commit,
       CAST(floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(last_data_commit)) / 86400000000.0) AS BIGINT)
         AS idle_days
FROM l
WHERE last_data_commit IS NULL OR last_data_commit < TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 7 DAY
