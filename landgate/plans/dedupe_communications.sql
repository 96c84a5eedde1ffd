-- One row per distinct message row with its number of copies.
SELECT comm_id, file_id, user_id, fecha, estado, channel, subject, recipient, tags, timezone('UTC', event_at) AS event_at,
       count(*) AS n_copies
FROM communications
GROUP BY ALL
