-- Every stored row once: both write batches read back from the folder.
SELECT comm_id, file_id, user_id, fecha, estado, channel, subject, recipient, tags, timezone('UTC', event_at) AS event_at
FROM communications
