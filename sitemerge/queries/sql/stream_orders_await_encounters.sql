-- Each site order, released if its encounter was typed in within 30 days of it.
SELECT o.site, o.order_id, if(e.id IS NULL, 'held', 'released') AS state, e.uuid AS encounter_uuid
FROM site_clinical_order o
LEFT JOIN site_encounter e ON e.site = o.site AND e.id = o.encounter_id
    AND o.date_created BETWEEN e.date_created - INTERVAL 720 HOURS AND e.date_created + INTERVAL 720 HOURS
