-- Tag occurrences and distinct messages per version-2 flow, recipient country and tag.
WITH f AS (SELECT DISTINCT ON (file_id) file_id, flow_id FROM landed_files),
r AS (SELECT fl.entity, c.comm_id, c.recipient.address.country AS country, unnest(c.tags) AS tag
      FROM communications c JOIN f USING (file_id) JOIN flows fl USING (flow_id) WHERE fl.contract_id = 2)
SELECT entity, country, tag, count(*) AS n_tags, count(DISTINCT comm_id) AS n_messages FROM r GROUP BY 1, 2, 3
