-- Rows and columns after each stage of a message load.
WITH n AS (SELECT count(*) AS n_all, count(DISTINCT comm_id) AS n_messages FROM communications),
s AS (SELECT ['channel', 'comm_id', 'estado', 'event_at', 'file_id', 'user_id'] AS latest)
SELECT 'extract' AS stage, 1 AS position, n_all AS n_rows,
       ['channel', 'comm_id', 'estado', 'event_at', 'fecha', 'file_id', 'recipient', 'subject', 'tags', 'user_id'] AS columns FROM n
UNION ALL
SELECT 'clean', 2, n_all, ['channel', 'comm_id', 'estado', 'event_at', 'fecha_day', 'fecha_ok', 'file_id', 'subject', 'user_id'] FROM n
UNION ALL SELECT 'latest', 3, n_messages, latest FROM n, s
UNION ALL SELECT 'load', 4, n_messages, latest FROM n, s
