-- Latest states from files landed before 2026-12-01 merged with the latest states from later files.
WITH f AS (SELECT DISTINCT ON (file_id) file_id, updated_at FROM landed_files),
c AS (SELECT comm_id, file_id, nullif(trim(user_id), '') AS user_id, lower(trim(channel)) AS channel, event_at,
             CASE strip_accents(lower(nfc_normalize(trim(estado))))
                  WHEN 'enviado' THEN 'Enviado' WHEN 'leido' THEN 'Leído' WHEN 'rebotado' THEN 'Rebotado'
                  WHEN 'fallido' THEN 'Fallido' END AS estado,
             f.updated_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00' AS src
      FROM communications JOIN f USING (file_id)),
r AS (SELECT *, min(user_id) OVER (PARTITION BY src, comm_id) AS min_user,
             row_number() OVER (PARTITION BY src, comm_id ORDER BY event_at IS NOT NULL DESC, event_at DESC,
                                (CASE estado WHEN 'Leído' THEN 4 WHEN 'Rebotado' THEN 3 WHEN 'Fallido' THEN 2
                                 WHEN 'Enviado' THEN 1 ELSE 0 END) DESC, file_id DESC, estado DESC NULLS LAST,
                                user_id DESC NULLS LAST, channel DESC NULLS LAST) AS n
      FROM c),
s AS (SELECT src, comm_id, estado, event_at, file_id, coalesce(user_id, min_user) AS user_id, channel FROM r WHERE n = 1),
m AS (SELECT *, row_number() OVER (PARTITION BY comm_id ORDER BY src DESC) AS k FROM s)
SELECT comm_id, estado, timezone('UTC', event_at) AS event_at, file_id, user_id, channel FROM m WHERE k = 1
