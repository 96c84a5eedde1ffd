-- Uris listed under two or more file ids, with the current generation.
WITH f AS (SELECT DISTINCT ON (file_id) * FROM landed_files)
SELECT uri, count(*) AS n_generations,
       arg_max(file_id, [generation, epoch_us(updated_at), file_id]) AS current_file_id,
       timezone('UTC', min(updated_at)) AS first_seen, timezone('UTC', max(updated_at)) AS last_modified,
       list_sort(list(file_id)) AS file_ids
FROM f GROUP BY uri HAVING count(*) >= 2
