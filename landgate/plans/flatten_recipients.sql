-- One row per version-2 message row and tag, recipient fields as plain columns.
WITH f AS (SELECT DISTINCT ON (file_id) file_id, flow_id FROM landed_files),
r AS (SELECT c.* FROM communications c JOIN f USING (file_id) JOIN flows fl USING (flow_id) WHERE fl.contract_id = 2)
SELECT comm_id, file_id, recipient.name AS recipient_name, recipient.address.country AS country,
       recipient.address.postal AS postal,
       CASE WHEN len(tags) > 0 THEN tags[g.i] END AS tag,
       CASE WHEN len(tags) > 0 THEN CAST(g.i - 1 AS INTEGER) END AS tag_pos
FROM r, LATERAL (SELECT unnest(range(1, greatest(coalesce(len(r.tags), 0), 1) + 1)) AS i) g
