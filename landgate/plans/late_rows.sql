-- Rows per flow and landing day, late rows (over 48 hours) and the greatest lateness.
WITH f AS (SELECT DISTINCT ON (file_id) file_id, flow_id, updated_at FROM landed_files),
j AS (SELECT fl.entity, f.updated_at, c.event_at,
             (epoch_us(f.updated_at) - epoch_us(c.event_at)) / 3600000000.0 AS late
      FROM communications c JOIN f USING (file_id) JOIN flows fl USING (flow_id))
SELECT entity, CAST(timezone('UTC', updated_at) AS DATE) AS landing_day, count(*) AS n_rows,
       count(*) FILTER (WHERE late > 48) AS n_late, max(late) AS max_lateness_hours
FROM j GROUP BY 1, 2
