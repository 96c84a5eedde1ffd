-- Rows, messages, read messages and channels per user and UTC day.
WITH c AS (SELECT comm_id, nullif(trim(user_id), '') AS user_id, lower(trim(channel)) AS channel,
                  CAST(timezone('UTC', event_at) AS DATE) AS day,
                  strip_accents(lower(nfc_normalize(trim(estado)))) = 'leido' AS is_read
           FROM communications WHERE event_at IS NOT NULL)
SELECT user_id, day, count(*) AS n_rows, count(DISTINCT comm_id) AS n_messages,
       count(DISTINCT comm_id) FILTER (WHERE is_read) AS n_read,
       coalesce(list_sort(list(DISTINCT channel) FILTER (WHERE channel IS NOT NULL)), []) AS channels
FROM c WHERE user_id IS NOT NULL GROUP BY 1, 2
