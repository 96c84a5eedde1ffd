-- File ids the listing returned more than once, and whether all copies agree.
SELECT file_id, count(*) AS n_rows,
       count(DISTINCT (file_id, flow_id, uri, size_bytes, updated_at, generation, listed_at, content_type)) = 1
         AS identical
FROM landed_files GROUP BY file_id HAVING count(*) > 1
