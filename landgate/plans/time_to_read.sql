-- Hours from first send to first read per channel of the message's latest state.
WITH c AS (SELECT comm_id, file_id, nullif(trim(user_id), '') AS user_id, lower(trim(channel)) AS channel, event_at,
                  CASE strip_accents(lower(nfc_normalize(trim(estado))))
                       WHEN 'enviado' THEN 'Enviado' WHEN 'leido' THEN 'Leído' WHEN 'rebotado' THEN 'Rebotado'
                       WHEN 'fallido' THEN 'Fallido' END AS estado
           FROM communications),
latest AS (SELECT comm_id, channel FROM (
             SELECT *, row_number() OVER (PARTITION BY comm_id ORDER BY event_at IS NOT NULL DESC, event_at DESC,
                        (CASE estado WHEN 'Leído' THEN 4 WHEN 'Rebotado' THEN 3 WHEN 'Fallido' THEN 2
                         WHEN 'Enviado' THEN 1 ELSE 0 END) DESC, file_id DESC, estado DESC NULLS LAST,
                        user_id DESC NULLS LAST, channel DESC NULLS LAST) AS n FROM c) WHERE n = 1),
sent AS (SELECT comm_id, min(event_at) AS sent FROM c WHERE estado = 'Enviado' AND event_at IS NOT NULL GROUP BY 1),
rd AS (SELECT s.comm_id, s.sent, min(c.event_at) AS rd FROM sent s JOIN c USING (comm_id)
       WHERE c.estado = 'Leído' AND c.event_at >= s.sent GROUP BY 1, 2)
SELECT l.channel, count(*) AS n_read, avg((epoch_us(rd) - epoch_us(sent)) / 3600000000.0) AS mean_hours,
       max((epoch_us(rd) - epoch_us(sent)) / 3600000000.0) AS max_hours
FROM rd JOIN latest l USING (comm_id) GROUP BY 1
