-- Users holding more than 1% of all message rows with a cleaned user id.
WITH u AS (SELECT nullif(trim(user_id), '') AS user_id, count(*) AS n FROM communications
           WHERE nullif(trim(user_id), '') IS NOT NULL GROUP BY 1)
SELECT user_id, CAST(n AS DOUBLE) AS approx_rows FROM u WHERE n > 0.01 * (SELECT sum(n) FROM u)
