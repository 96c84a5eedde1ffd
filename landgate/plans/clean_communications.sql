-- Every message row normalised: trimmed ids, canonical state, parsed day, channel, subject.
WITH c AS (SELECT *, trim(fecha) AS f FROM communications),
d AS (SELECT *, CASE WHEN regexp_full_match(f, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(f, '%Y-%m-%d') AS DATE)
                     WHEN regexp_full_match(f, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(f, '%d/%m/%Y') AS DATE)
                     WHEN regexp_full_match(f, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
                       THEN CAST(try_strptime(f, '%Y-%m-%dT%H:%M:%SZ') AS DATE) END AS fecha_day
      FROM c)
SELECT comm_id, file_id, nullif(trim(user_id), '') AS user_id,
       CASE strip_accents(lower(nfc_normalize(trim(estado))))
            WHEN 'enviado' THEN 'Enviado' WHEN 'leido' THEN 'Leído' WHEN 'rebotado' THEN 'Rebotado'
            WHEN 'fallido' THEN 'Fallido' END AS estado,
       fecha_day, fecha_day IS NOT NULL AS fecha_ok, lower(trim(channel)) AS channel,
       regexp_replace(subject, '^[ \t]+|[ \t]+$', '', 'g') AS subject, timezone('UTC', event_at) AS event_at
FROM d
