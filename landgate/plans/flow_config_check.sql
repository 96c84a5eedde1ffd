-- Each flow's configuration against what lands for it: error folder, files, separator, trigger.
WITH f AS (SELECT DISTINCT ON (file_id) * FROM landed_files),
s AS (SELECT * FROM f WHERE NOT (ends_with(uri, '/') OR regexp_extract(uri, '[^/]*$') = '_SUCCESS')),
n AS (SELECT flow_id, count(*) AS n_files FROM s GROUP BY flow_id),
h AS (SELECT s.flow_id, bool_or(contains(regexp_replace(regexp_replace(l.line, '\r$', ''), '^\x{FEFF}', ''),
                                         coalesce(fl.read_options['sep'], ','))) AS sep_seen
      FROM s JOIN csv_lines l ON l.file_id = s.file_id AND l.line_no = 1 JOIN flows fl USING (flow_id)
      WHERE fl.source_format = 'csv' GROUP BY s.flow_id),
p AS (SELECT fl.entity, coalesce(n.n_files, 0) AS n_files,
             list_filter([CASE WHEN fl.error_path IS NULL THEN 'no_error_path' END,
                          CASE WHEN coalesce(n.n_files, 0) = 0 THEN 'no_files' END,
                          CASE WHEN fl.source_format = 'csv' AND h.sep_seen = false THEN 'separator_mismatch' END,
                          CASE WHEN fl.trigger NOT IN ('batch', 'available_now', 'processing_time_60s')
                               THEN 'unknown_trigger' END], lambda x: x IS NOT NULL) AS problems
      FROM flows fl LEFT JOIN n USING (flow_id) LEFT JOIN h USING (flow_id))
SELECT entity, n_files, problems, len(problems) = 0 AS ok FROM p
