-- The verification counts of the section, per site.
SELECT site,
       (SELECT count(*) FROM site_person_address r WHERE r.site = s.site AND r.voided = 0) AS addresses_attempted,
       (SELECT count(*) FROM merged_person_address r WHERE r.source_site = s.site AND r.uuid_action <> 'kept') AS conflicts_resolved,
       (SELECT count(*) FROM merged_person_address
        WHERE person_id IN (SELECT target_id FROM person_map m WHERE m.site = s.site)) AS merged_addresses,
       (SELECT count(DISTINCT person_id) FROM merged_person_address
        WHERE person_id IN (SELECT target_id FROM person_map m WHERE m.site = s.site)) AS persons_with_addresses
FROM (SELECT DISTINCT site FROM site_person) s
