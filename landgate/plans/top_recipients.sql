-- The ten users receiving the most distinct messages, ties by user id.
WITH u AS (SELECT nullif(trim(user_id), '') AS user_id, count(DISTINCT comm_id) AS n_messages
           FROM communications WHERE nullif(trim(user_id), '') IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_messages DESC, user_id) AS INTEGER) AS rank, user_id, n_messages
FROM u ORDER BY n_messages DESC, user_id LIMIT 10
