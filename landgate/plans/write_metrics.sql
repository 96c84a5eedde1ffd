-- Rows written by an overwrite (files landed before 2026-12-01), an append (the rest) and a delete of 'Fallido' rows.
WITH f AS (SELECT DISTINCT ON (file_id) file_id, updated_at FROM landed_files),
r AS (SELECT coalesce(f.updated_at < TIMESTAMPTZ '2026-12-01 00:00:00+00', false) AS early,
             strip_accents(lower(nfc_normalize(trim(c.estado)))) = 'fallido' AS doomed
      FROM communications c LEFT JOIN f USING (file_id))
SELECT 'overwrite' AS step, count(*) FILTER (WHERE early) AS num_output_rows, 0 AS num_deleted_rows,
       count(*) FILTER (WHERE early) AS num_rows FROM r
UNION ALL
SELECT 'append', count(*) FILTER (WHERE NOT early), 0, count(*) FROM r
UNION ALL
SELECT 'delete', 0, count(*) FILTER (WHERE coalesce(doomed, false)), count(*) - count(*) FILTER (WHERE coalesce(doomed, false)) FROM r
