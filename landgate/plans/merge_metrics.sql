-- Updated, inserted and total keys of merging each flow's messages landed from 2026-12-01 into its earlier ones.
WITH f AS (SELECT DISTINCT ON (file_id) file_id, flow_id, updated_at FROM landed_files),
k AS (SELECT fl.entity, c.comm_id, bool_or(f.updated_at < TIMESTAMPTZ '2026-12-01 00:00:00+00') AS in_t,
             bool_or(f.updated_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00') AS in_s
      FROM communications c JOIN f USING (file_id) JOIN flows fl USING (flow_id) GROUP BY 1, 2)
SELECT entity, count(*) FILTER (WHERE in_t AND in_s) AS num_rows_updated,
       count(*) FILTER (WHERE in_s AND NOT in_t) AS num_rows_inserted, count(*) AS num_rows
FROM k GROUP BY 1
