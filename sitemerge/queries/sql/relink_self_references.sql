-- Every link within a table that a site row decides.
SELECT d.entity, d.target_id, d.column_name, c.link AS old_value, d.new_value
FROM decided_links d
LEFT JOIN self_links c ON c.site = 'central' AND c.entity = d.entity AND c.id = d.target_id AND c.column_name = d.column_name
