-- Share of messages read by channel and the UTC day each message was first seen.
WITH c AS (SELECT comm_id, file_id, nullif(trim(user_id), '') AS user_id, lower(trim(channel)) AS channel, event_at,
                  CASE strip_accents(lower(nfc_normalize(trim(estado))))
                       WHEN 'enviado' THEN 'Enviado' WHEN 'leido' THEN 'Leído' WHEN 'rebotado' THEN 'Rebotado'
                       WHEN 'fallido' THEN 'Fallido' END AS estado
           FROM communications),
latest AS (SELECT comm_id, channel, estado FROM (
             SELECT *, row_number() OVER (PARTITION BY comm_id ORDER BY event_at IS NOT NULL DESC, event_at DESC,
                        (CASE estado WHEN 'Leído' THEN 4 WHEN 'Rebotado' THEN 3 WHEN 'Fallido' THEN 2
                         WHEN 'Enviado' THEN 1 ELSE 0 END) DESC, file_id DESC, estado DESC NULLS LAST,
                        user_id DESC NULLS LAST, channel DESC NULLS LAST) AS n FROM c) WHERE n = 1),
first AS (SELECT comm_id, CAST(timezone('UTC', min(event_at)) AS DATE) AS day FROM c GROUP BY 1 HAVING min(event_at) IS NOT NULL)
SELECT l.channel, f.day, count(*) AS n_messages, count(*) FILTER (WHERE l.estado = 'Leído') AS n_read,
       count(*) FILTER (WHERE l.estado = 'Rebotado') AS n_bounced,
       count(*) FILTER (WHERE l.estado = 'Leído') / count(*) AS read_rate
FROM first f JOIN latest l USING (comm_id) GROUP BY 1, 2
