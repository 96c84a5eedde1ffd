-- Message rows breaking at least one quality rule, with every rule they break.
WITH c AS (SELECT *, trim(fecha) AS f FROM communications),
d AS (SELECT *, CASE WHEN regexp_full_match(f, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(f, '%Y-%m-%d') AS DATE)
                     WHEN regexp_full_match(f, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(f, '%d/%m/%Y') AS DATE)
                     WHEN regexp_full_match(f, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
                       THEN CAST(try_strptime(f, '%Y-%m-%dT%H:%M:%SZ') AS DATE) END AS fecha_day
      FROM c),
p AS (SELECT comm_id, file_id, user_id, fecha, estado,
             list_filter([CASE WHEN nullif(trim(user_id), '') IS NULL THEN 'no_user' END,
                          CASE WHEN fecha_day IS NULL THEN 'bad_fecha' END,
                          CASE WHEN strip_accents(lower(nfc_normalize(trim(estado))))
                                    IN ('enviado', 'leido', 'rebotado', 'fallido') THEN NULL
                               ELSE 'unknown_estado' END,
                          CASE WHEN event_at IS NULL THEN 'no_event_time' END,
                          CASE WHEN coalesce(lower(trim(channel)) IN ('email', 'sms', 'push', 'whatsapp'), false)
                               THEN NULL ELSE 'unknown_channel' END], lambda x: x IS NOT NULL) AS problems
      FROM d)
SELECT * FROM p WHERE len(problems) > 0
