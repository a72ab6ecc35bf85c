-- The result shows no text, so it is that of an exact merge of tables whose compared texts are all tidied.
WITH {each table: given_$name AS (FROM $name)}
FROM (
    WITH {each table:
        $name AS (
            SELECT COLUMNS(lambda c: c NOT SIMILAR TO 'uuid|source_system_uuid|system_id|address1|city_village|postal_code|roles'),
                   lower(rtrim(COLUMNS('^(uuid|source_system_uuid|system_id|address1|city_village|postal_code)$'), ' ')),
                   list_transform(roles, lambda role: lower(rtrim(role, ' '))) AS roles
            FROM (FROM given_$name UNION ALL BY NAME SELECT '' AS uuid, [''] AS roles WHERE false)
        )},
    {merged_database},
    placed (entity, id, location_id) AS (
        {for encounter visit obs patient_identifier patient_program:
            SELECT '$name', id, coalesce(location_id, (
                SELECT min(location_id) FROM facility WHERE lower(rtrim(name, ' ')) = 'velmora road dispensary'))
            FROM merged_$name}
        UNION ALL SELECT 'patient_appointment', id, location_id FROM merged_patient_appointment
    ),
    parents (entity, id, parent_id) AS (
        {for encounter visit_attribute: SELECT '$name', id, visit_id FROM merged_$name}
        UNION ALL {for encounter_provider clinical_order order_group obs: SELECT '$name', id, encounter_id FROM merged_$name}
    )
    SELECT entity, source_site AS site, source_id, id AS target_id, coalesce(uuid_action <> 'kept', false) AS uuid_replaced,
           location_id, parent_id, if(entity = 'users', coalesce(roles, 0), NULL) AS role_count
    FROM merged_rows
    LEFT JOIN (SELECT entity, target_id AS id, uuid_action FROM final_uuids) USING (entity, id)
    LEFT JOIN placed USING (entity, id)
    LEFT JOIN parents USING (entity, id)
    LEFT JOIN (SELECT 'users' AS entity, user_id AS id, count(*) AS roles FROM merged_grants GROUP BY ALL) USING (entity, id)
    WHERE source_id IS NOT NULL
)
