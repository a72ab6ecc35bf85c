-- Central after a merge of all sites, before locations are filled in: merged_<entity> and <entity>_map.
-- Added rows have source_site and source_id. folded_before holds the persons that earlier months folded.

sections(position, section, entities) AS (VALUES
    (1, 'persons', ['person', 'person_name', 'person_address']),
    (2, 'users', ['users', 'user_role']),
    (3, 'providers', ['provider', 'provider_attribute']),
    (4, 'patients', ['patient']),
    (5, 'programs', ['patient_program', 'patient_identifier']),
    (6, 'appointments', ['patient_appointment', 'appointment_provider', 'appointment_audit']),
    (7, 'visits', ['visit', 'visit_attribute']),
    (8, 'encounters', ['encounter', 'encounter_provider']),
    (9, 'orders_obs', ['clinical_order', 'drug_order', 'order_group', 'obs']),
    (10, 'linked_records', ['relationship', 'patient_contact', 'client_trace', 'risk_score', 'lab_manifest', 'lab_manifest_order']),
    (11, 'locations', [])
),

-- Persons
numbered_person AS (
    SELECT *, (SELECT coalesce(max(id), 0) FROM central_person) + row_number() OVER (ORDER BY site, id) AS target_id
    FROM site_person s
    WHERE voided = 0 AND NOT EXISTS (SELECT 1 FROM central_person c WHERE c.origin_site = s.site AND c.person_id2 = s.id)
),
stored_copies AS (
    SELECT site, source_id, min(id) AS first_id, max(id) AS last_id
    FROM (SELECT origin_site AS site, person_id2 AS source_id, id FROM central_person
          UNION ALL SELECT site, id, target_id FROM numbered_person)
    GROUP BY ALL
),
person_copies AS (
    SELECT site, source_id, coalesce(a.new_id, first_id) AS first_id, coalesce(b.new_id, last_id) AS last_id
    FROM stored_copies LEFT JOIN folded_before a ON a.old_id = first_id LEFT JOIN folded_before b ON b.old_id = last_id
),
person_map AS (
    SELECT s.site, s.id AS source_id, c.last_id AS target_id, s.uuid AS source_uuid
    FROM site_person s JOIN person_copies c ON c.site = s.site AND c.source_id = s.id
),

-- Names and addresses
central_details AS (SELECT * FROM central_person_name UNION ALL SELECT * FROM central_person_address),
numbered_details AS (
    SELECT s.* REPLACE (p.target_id AS person_id),
           (SELECT coalesce(max(id), 0) FROM central_details c WHERE c.entity = s.entity)
               + row_number() OVER (PARTITION BY s.entity ORDER BY s.site, s.id) AS target_id
    FROM (SELECT * FROM site_person_name UNION ALL SELECT * FROM site_person_address) s
    JOIN person_map p ON p.site = s.site AND p.source_id = s.person_id
    WHERE s.voided = 0 AND NOT EXISTS (
        SELECT 1 FROM central_details c WHERE c.entity = s.entity AND c.uuid = s.uuid AND c.person_id = p.target_id)
),

-- The uuids that added persons, names and addresses end up with
uuid_actions AS (
    SELECT entity, target_id, uuid, md5(concat_ws('|', entity, target_id, site, id, uuid)) AS digest,
           CASE WHEN uuid IS NOT NULL AND row_number() OVER (PARTITION BY entity, uuid ORDER BY target_id) > 1 THEN 'uuid_clash'
                WHEN held THEN 'uuid_clash'
                WHEN same_address THEN 'same_address'
                ELSE 'kept' END AS uuid_action
    FROM (
        SELECT 'person' AS entity, site, id, target_id, uuid,
               uuid IN (SELECT uuid FROM central_person) AS held, false AS same_address
        FROM numbered_person
        UNION ALL
        SELECT entity, site, id, target_id, uuid,
               EXISTS (SELECT 1 FROM central_details c WHERE c.entity = n.entity AND c.uuid = n.uuid),
               entity = 'person_address' AND EXISTS (
                   SELECT 1 FROM central_person_address c
                   WHERE c.person_id = n.person_id
                     AND c.address1 IS NOT DISTINCT FROM n.address1
                     AND c.city_village IS NOT DISTINCT FROM n.city_village
                     AND c.postal_code IS NOT DISTINCT FROM n.postal_code)
        FROM numbered_details n
    )
),
final_uuids AS (
    SELECT entity, target_id, uuid_action,
           if(uuid_action = 'kept', uuid,
              concat_ws('-', digest[1:8], digest[9:12], '3' || digest[14:16], '8' || digest[18:20], digest[21:32])) AS uuid
    FROM uuid_actions
),
merged_person AS (
    SELECT * FROM central_person
    UNION ALL BY NAME
    SELECT n.* EXCLUDE (target_id)
               REPLACE (n.target_id AS id, n.target_id AS person_id, 'central' AS site, n.site AS origin_site,
                        n.id AS person_id2, u.uuid AS uuid),
           n.site AS source_site, n.id AS source_id, u.uuid_action
    FROM numbered_person n JOIN final_uuids u ON u.entity = 'person' AND u.target_id = n.target_id
),
merged_details AS (
    SELECT * FROM central_details
    UNION ALL BY NAME
    SELECT n.* EXCLUDE (target_id) REPLACE (n.target_id AS id, n.target_id AS row_id, 'central' AS site, u.uuid AS uuid),
           n.site AS source_site, n.id AS source_id, u.uuid_action
    FROM numbered_details n JOIN final_uuids u ON u.entity = n.entity AND u.target_id = n.target_id
),
merged_person_name AS (SELECT * FROM merged_details WHERE entity = 'person_name'),
merged_person_address AS (SELECT * FROM merged_details WHERE entity = 'person_address'),

-- Users; their roles are kept apart, as grants
candidate_users AS (
    SELECT s.* REPLACE (p.target_id AS person_id)
    FROM site_users s JOIN person_map p ON p.site = s.site AND p.source_id = s.person_id
    WHERE s.retired = 0 AND s.system_id <> 'admin' AND s.system_id <> 'daemon'
),
{merge_by_uuid users into merged_users},
account_map AS (
    SELECT s.site, s.id AS source_id, coalesce(a.target_id, m.target_id) AS target_id, s.uuid AS source_uuid,
           a.target_id IS NOT NULL AS added
    FROM candidate_users s
    LEFT JOIN added_users a ON a.site = s.site AND a.id = s.id
    LEFT JOIN users_map m ON m.site = s.site AND m.source_id = s.id
),
all_grants AS (
    SELECT DISTINCT * FROM (SELECT site, id, system_id, unnest(roles) AS role FROM all_users) WHERE role IS NOT NULL
),
carried_grants AS (
    SELECT * FROM (
        SELECT g.site, g.id AS source_id, g.role,
               coalesce(own.target_id, (
                   SELECT arg_min(m.target_id, m.source_id)
                   FROM account_map m JOIN site_users u ON u.site = m.site AND u.id = m.source_id
                   WHERE u.site = g.site AND u.system_id = g.system_id)) AS target_id
        FROM all_grants g LEFT JOIN account_map own ON own.site = g.site AND own.source_id = g.id
        WHERE g.site <> 'central'
    ) WHERE target_id IS NOT NULL
),
merged_grants AS (
    SELECT id AS user_id, role FROM all_grants WHERE site = 'central' UNION SELECT target_id, role FROM carried_grants
),

-- Providers
candidate_provider AS (
    SELECT s.* REPLACE (c.first_id AS person_id, coalesce(s.creator, 1) AS creator)
    FROM site_provider s LEFT JOIN person_copies c ON c.site = s.site AND c.source_id = s.person_id
    WHERE s.retired = 0
),
{merge_by_uuid provider into merged_provider},
candidate_provider_attribute AS (
    SELECT s.* REPLACE (d.target_id AS provider_id, coalesce(s.creator, 1) AS creator)
    FROM site_provider_attribute s JOIN provider_map d ON d.site = s.site AND d.source_id = s.provider_id
    WHERE s.voided = 0
),
{merge_by_uuid provider_attribute into merged_provider_attribute},

-- Patients
patient_map AS (
    SELECT s.site, s.id AS source_id, c.first_id AS target_id
    FROM site_patient s JOIN person_copies c ON c.site = s.site AND c.source_id = s.id
    WHERE s.voided = 0
),
merged_patient AS (
    SELECT * FROM central_patient
    UNION ALL BY NAME
    SELECT s.* REPLACE (
               p.target_id AS id, p.target_id AS patient_id, 'central' AS site,
               if(EXISTS (SELECT 1 FROM account_map u WHERE u.site = s.site AND u.target_id = s.creator), s.creator, 1) AS creator),
           s.site AS source_site, s.id AS source_id
    FROM site_patient s JOIN patient_map p ON p.site = s.site AND p.source_id = s.id
    WHERE p.target_id NOT IN (SELECT id FROM central_patient)
    QUALIFY row_number() OVER (PARTITION BY p.target_id ORDER BY s.site, s.id) = 1
),

-- Programs and identifiers
candidate_patient_program AS (
    SELECT s.* REPLACE (p.target_id AS patient_id, coalesce(s.creator, 1) AS creator)
    FROM site_patient_program s JOIN patient_map p ON p.site = s.site AND p.source_id = s.patient_id
),
{merge_by_uuid patient_program into merged_patient_program},
candidate_patient_identifier AS (
    SELECT s.* REPLACE (p.target_id AS patient_id, g.target_id AS patient_program_id, coalesce(s.creator, 1) AS creator)
    FROM site_patient_identifier s
    JOIN patient_map p ON p.site = s.site AND p.source_id = s.patient_id
    LEFT JOIN patient_program_map g ON g.site = s.site AND g.source_id = s.patient_program_id
),
{merge_by_uuid patient_identifier into merged_patient_identifier},

-- Appointments
candidate_patient_appointment AS (
    SELECT s.* REPLACE (p.target_id AS patient_id, d.target_id AS provider_id, NULL::TIMESTAMP AS date_honored,
                        NULL::BIGINT AS related_appointment_id, coalesce(s.creator, 1) AS creator)
    FROM site_patient_appointment s
    JOIN patient_map p ON p.site = s.site AND p.source_id = s.patient_id
    LEFT JOIN provider_map d ON d.site = s.site AND d.source_id = s.provider_id
),
{merge_by_uuid patient_appointment into unlinked_patient_appointment},
candidate_appointment_provider AS (
    SELECT s.* REPLACE (a.target_id AS appointment_id, d.target_id AS provider_id, coalesce(s.creator, 1) AS creator)
    FROM site_appointment_provider s
    JOIN patient_appointment_map a ON a.site = s.site AND a.source_id = s.appointment_id
    SEMI JOIN site_provider known ON known.site = s.site AND known.id = s.provider_id
    LEFT JOIN provider_map d ON d.site = s.site AND d.source_id = s.provider_id
),
{merge_by_uuid appointment_provider into merged_appointment_provider},
candidate_appointment_audit AS (
    SELECT s.* REPLACE (a.target_id AS appointment_id, coalesce(s.creator, 1) AS creator)
    FROM site_appointment_audit s JOIN patient_appointment_map a ON a.site = s.site AND a.source_id = s.appointment_id
),
{merge_by_uuid appointment_audit into merged_appointment_audit},

-- Visits
candidate_visit AS (
    SELECT s.* REPLACE (p.target_id AS patient_id, coalesce(s.creator, 1) AS creator)
    FROM site_visit s JOIN patient_map p ON p.site = s.site AND p.source_id = s.patient_id
),
{merge_by_uuid visit into merged_visit},
candidate_visit_attribute AS (
    SELECT s.* REPLACE (v.target_id AS visit_id, coalesce(s.creator, 1) AS creator)
    FROM site_visit_attribute s JOIN visit_map v ON v.site = s.site AND v.source_id = s.visit_id
),
{merge_by_uuid visit_attribute into merged_visit_attribute},

-- Encounters
candidate_encounter AS (
    SELECT s.* REPLACE (p.target_id AS patient_id, v.target_id AS visit_id, coalesce(s.creator, 1) AS creator)
    FROM site_encounter s
    JOIN patient_map p ON p.site = s.site AND p.source_id = s.patient_id
    LEFT JOIN visit_map v ON v.site = s.site AND v.source_id = s.visit_id
),
{merge_by_uuid encounter into merged_encounter},
candidate_encounter_provider AS (
    SELECT s.* REPLACE (e.target_id AS encounter_id, d.target_id AS provider_id, coalesce(s.creator, 1) AS creator)
    FROM site_encounter_provider s
    JOIN encounter_map e ON e.site = s.site AND e.source_id = s.encounter_id
    SEMI JOIN site_provider known ON known.site = s.site AND known.id = s.provider_id
    LEFT JOIN provider_map d ON d.site = s.site AND d.source_id = s.provider_id
),
{merge_by_uuid encounter_provider into merged_encounter_provider},

-- Orders, order groups and observations
candidate_clinical_order AS (
    SELECT s.* REPLACE (p.target_id AS patient_id, e.target_id AS encounter_id, d.target_id AS orderer,
                        NULL::BIGINT AS order_group_id, NULL::BIGINT AS previous_order_id,
                        if(false, s.drug_order, NULL) AS drug_order, coalesce(s.creator, 1) AS creator)
    FROM site_clinical_order s
    JOIN patient_map p ON p.site = s.site AND p.source_id = s.patient_id
    JOIN encounter_map e ON e.site = s.site AND e.source_id = s.encounter_id
    LEFT JOIN provider_map d ON d.site = s.site AND d.source_id = s.orderer
),
{merge_by_uuid clinical_order into unlinked_clinical_order},
candidate_order_group AS (
    SELECT s.* REPLACE (p.target_id AS patient_id, e.target_id AS encounter_id, NULL::BIGINT AS parent_order_group,
                        NULL::BIGINT AS previous_order_group, coalesce(s.creator, 1) AS creator)
    FROM site_order_group s
    JOIN patient_map p ON p.site = s.site AND p.source_id = s.patient_id
    JOIN encounter_map e ON e.site = s.site AND e.source_id = s.encounter_id
),
{merge_by_uuid order_group into unlinked_order_group},
candidate_obs AS (
    SELECT s.* REPLACE (p.target_id AS person_id, e.target_id AS encounter_id, o.target_id AS order_id,
                        NULL::BIGINT AS obs_group_id, NULL::BIGINT AS previous_version, coalesce(s.creator, 1) AS creator)
    FROM site_obs s
    JOIN patient_map p ON p.site = s.site AND p.source_id = s.person_id
    LEFT JOIN encounter_map e ON e.site = s.site AND e.source_id = s.encounter_id
    LEFT JOIN clinical_order_map o ON o.site = s.site AND o.source_id = s.order_id
),
{merge_by_uuid obs into unlinked_obs},
attached_details AS (
    SELECT m.target_id, s.site, s.id AS source_id, s.drug_order
    FROM site_clinical_order s JOIN clinical_order_map m ON m.site = s.site AND m.source_id = s.id
    WHERE s.drug_order IS NOT NULL
      AND m.target_id NOT IN (SELECT id FROM central_clinical_order WHERE drug_order IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY m.target_id ORDER BY s.site, s.id) = 1
),

-- Links within a table
self_links AS (
    SELECT 'patient_appointment' AS entity, site, id, 'related_appointment_id' AS column_name,
           related_appointment_id AS link, related_appointment_id IS NOT NULL AS deciding
    FROM all_patient_appointment
    UNION ALL SELECT 'clinical_order', site, id, 'previous_order_id', previous_order_id, previous_order_id IS NOT NULL
    FROM all_clinical_order
    UNION ALL SELECT 'obs', site, id, 'obs_group_id', obs_group_id, obs_group_id IS NOT NULL FROM all_obs
    UNION ALL SELECT 'obs', site, id, 'previous_version', previous_version, previous_version IS NOT NULL FROM all_obs
    UNION ALL SELECT 'order_group', site, id, unnest(['parent_order_group', 'previous_order_group']),
                     unnest([parent_order_group, previous_order_group]),
                     coalesce(parent_order_group, previous_order_group) IS NOT NULL
    FROM all_order_group
),
self_link_maps AS (
    SELECT 'patient_appointment' AS entity, * FROM patient_appointment_map
    UNION ALL SELECT 'clinical_order', * FROM clinical_order_map
    UNION ALL SELECT 'obs', * FROM obs_map
    UNION ALL SELECT 'order_group', * FROM order_group_map
),
decided_links AS (
    SELECT s.entity, own.target_id, s.column_name, other.target_id AS new_value
    FROM self_links s
    JOIN self_link_maps own ON own.entity = s.entity AND own.site = s.site AND own.source_id = s.id
    LEFT JOIN self_link_maps other ON other.entity = s.entity AND other.site = s.site AND other.source_id = s.link
    WHERE s.deciding
    QUALIFY row_number() OVER (PARTITION BY s.entity, own.target_id, s.column_name ORDER BY s.site, s.id) = 1
),
merged_patient_appointment AS (
    SELECT r.* REPLACE (if(d.target_id IS NULL, r.related_appointment_id, d.new_value) AS related_appointment_id)
    FROM unlinked_patient_appointment r
    LEFT JOIN decided_links d ON d.target_id = r.id AND d.column_name = 'related_appointment_id'
),
merged_clinical_order AS (
    SELECT r.* REPLACE (if(d.target_id IS NULL, r.previous_order_id, d.new_value) AS previous_order_id,
                        if(a.target_id IS NULL, r.drug_order, a.drug_order) AS drug_order)
    FROM unlinked_clinical_order r
    LEFT JOIN decided_links d ON d.target_id = r.id AND d.column_name = 'previous_order_id'
    LEFT JOIN attached_details a ON a.target_id = r.id
),
merged_order_group AS (
    SELECT r.* REPLACE (if(a.target_id IS NULL, r.parent_order_group, a.new_value) AS parent_order_group,
                        if(b.target_id IS NULL, r.previous_order_group, b.new_value) AS previous_order_group)
    FROM unlinked_order_group r
    LEFT JOIN decided_links a ON a.target_id = r.id AND a.column_name = 'parent_order_group'
    LEFT JOIN decided_links b ON b.target_id = r.id AND b.column_name = 'previous_order_group'
),
merged_obs AS (
    SELECT r.* REPLACE (if(a.target_id IS NULL, r.obs_group_id, a.new_value) AS obs_group_id,
                        if(b.target_id IS NULL, r.previous_version, b.new_value) AS previous_version)
    FROM unlinked_obs r
    LEFT JOIN decided_links a ON a.target_id = r.id AND a.column_name = 'obs_group_id'
    LEFT JOIN decided_links b ON b.target_id = r.id AND b.column_name = 'previous_version'
),

-- Linked records
candidate_relationship AS (
    SELECT s.* REPLACE (a.target_id AS person_a, b.target_id AS person_b, coalesce(s.creator, 1) AS creator)
    FROM site_relationship s
    JOIN patient_map a ON a.site = s.site AND a.source_id = s.person_a
    JOIN patient_map b ON b.site = s.site AND b.source_id = s.person_b
),
{merge_by_uuid relationship into merged_relationship},
candidate_patient_contact AS (
    SELECT s.* REPLACE (r.target_id AS patient_related_to, p.target_id AS patient_id, o.target_id AS obs_group_id)
    FROM site_patient_contact s
    JOIN patient_map r ON r.site = s.site AND r.source_id = s.patient_related_to
    LEFT JOIN patient_map p ON p.site = s.site AND p.source_id = s.patient_id
    LEFT JOIN obs_map o ON o.site = s.site AND o.source_id = s.obs_group_id
),
{merge_by_uuid patient_contact into merged_patient_contact},
candidate_client_trace AS (
    SELECT s.* REPLACE (c.target_id AS client_id)
    FROM site_client_trace s JOIN patient_contact_map c ON c.site = s.site AND c.source_id = s.client_id
),
{merge_by_uuid client_trace into merged_client_trace},
added_risk_score AS (
    SELECT s.* REPLACE (p.target_id AS patient_id, coalesce(s.creator, 1) AS creator),
           (SELECT coalesce(max(id), 0) FROM central_risk_score) + row_number() OVER (ORDER BY s.site, s.id) AS target_id
    FROM site_risk_score s JOIN patient_map p ON p.site = s.site AND p.source_id = s.patient_id
    ANTI JOIN central_risk_score c ON c.source_system_uuid = s.source_system_uuid AND c.patient_id = p.target_id
),
merged_risk_score AS (
    SELECT * FROM central_risk_score
    UNION ALL BY NAME
    SELECT * EXCLUDE (target_id) REPLACE (target_id AS id, target_id AS row_id, 'central' AS site),
           site AS source_site, id AS source_id
    FROM added_risk_score
),
candidate_lab_manifest AS (SELECT * REPLACE (coalesce(creator, 1) AS creator) FROM site_lab_manifest),
{merge_by_uuid lab_manifest into merged_lab_manifest},
candidate_lab_manifest_order AS (
    SELECT s.* REPLACE (m.target_id AS manifest_id, o.target_id AS order_id)
    FROM site_lab_manifest_order s
    JOIN lab_manifest_map m ON m.site = s.site AND m.source_id = s.manifest_id
    SEMI JOIN site_clinical_order known ON known.site = s.site AND known.id = s.order_id
    LEFT JOIN clinical_order_map o ON o.site = s.site AND o.source_id = s.order_id
),
{merge_by_uuid lab_manifest_order into merged_lab_manifest_order},

-- The keys of all merged rows
merged_rows AS (
    SELECT 'person' AS entity, id, source_site, source_id FROM merged_person
    UNION ALL SELECT entity, id, source_site, source_id FROM merged_details
    UNION ALL SELECT entity, id, source_site, source_id FROM merged_users
    UNION ALL SELECT entity, id, source_site, source_id FROM merged_provider
    UNION ALL SELECT entity, id, source_site, source_id FROM merged_provider_attribute
    UNION ALL SELECT 'patient', id, source_site, source_id FROM merged_patient
    UNION ALL SELECT entity, id, source_site, source_id FROM merged_patient_program
    UNION ALL SELECT entity, id, source_site, source_id FROM merged_patient_identifier
    UNION ALL SELECT 'patient_appointment', id, source_site, source_id FROM unlinked_patient_appointment
    UNION ALL SELECT entity, id, source_site, source_id FROM merged_appointment_provider
    UNION ALL SELECT entity, id, source_site, source_id FROM merged_appointment_audit
    UNION ALL SELECT 'visit', id, source_site, source_id FROM merged_visit
    UNION ALL SELECT entity, id, source_site, source_id FROM merged_visit_attribute
    UNION ALL SELECT 'encounter', id, source_site, source_id FROM merged_encounter
    UNION ALL SELECT entity, id, source_site, source_id FROM merged_encounter_provider
    UNION ALL SELECT 'clinical_order', id, source_site, source_id FROM unlinked_clinical_order
    UNION ALL SELECT entity, id, source_site, source_id FROM unlinked_order_group
    UNION ALL SELECT 'obs', id, source_site, source_id FROM unlinked_obs
    UNION ALL SELECT entity, id, source_site, source_id FROM merged_relationship
    UNION ALL SELECT entity, id, source_site, source_id FROM merged_patient_contact
    UNION ALL SELECT entity, id, source_site, source_id FROM merged_client_trace
    UNION ALL SELECT entity, id, source_site, source_id FROM merged_risk_score
    UNION ALL SELECT entity, id, source_site, source_id FROM merged_lab_manifest
    UNION ALL SELECT entity, id, source_site, source_id FROM merged_lab_manifest_order
),

-- For comparing the sites with central as given: the person map by origin, and the rows of all charts
given_person_map AS (
    SELECT s.site, s.id AS source_id, max(c.id) AS target_id
    FROM site_person s JOIN central_person c ON c.origin_site = s.site AND c.person_id2 = s.id
    GROUP BY s.site, s.id
),
chart_rows AS (
    SELECT 'visit' AS entity, 'visit' AS table_name, 'patient_id' AS grouping_column, site, id, patient_id AS owner, uuid
    FROM all_visit
    UNION ALL SELECT 'encounter', 'encounter', 'patient_id', site, id, patient_id, uuid FROM all_encounter
    UNION ALL SELECT 'clinical_order', 'orders', 'patient_id', site, id, patient_id, uuid FROM all_clinical_order
    UNION ALL SELECT 'obs', 'obs', 'person_id', site, id, person_id, uuid FROM all_obs
    UNION ALL SELECT entity, entity, 'patient_id', site, id, patient_id, uuid FROM all_patient_program
),

-- The validation findings against central as 'given' and as 'merged'
central_counts AS (
    SELECT central_as, table_name, m.site, m.source_id AS owner, count(*) AS dest_count
    FROM (
        SELECT 'given' AS central_as, table_name, owner FROM chart_rows WHERE site = 'central'
        UNION ALL SELECT 'given', 'person', id FROM central_person
        UNION ALL SELECT 'given', 'patient', id FROM central_patient
        UNION ALL SELECT 'merged', 'person', id FROM merged_person
        UNION ALL SELECT 'merged', 'patient', id FROM merged_patient
        UNION ALL SELECT 'merged', 'visit', patient_id FROM merged_visit
        UNION ALL SELECT 'merged', 'encounter', patient_id FROM merged_encounter
        UNION ALL SELECT 'merged', 'orders', patient_id FROM unlinked_clinical_order
        UNION ALL SELECT 'merged', 'obs', person_id FROM unlinked_obs
        UNION ALL SELECT 'merged', 'patient_program', patient_id FROM merged_patient_program
    ) c
    JOIN (SELECT 'given' AS central_as, * FROM given_person_map
          UNION ALL SELECT 'merged', site, source_id, target_id FROM person_map) m USING (central_as)
    WHERE m.target_id = c.owner
    GROUP BY ALL
),
site_counts AS (
    SELECT site, table_name, grouping_column, owner, count(*) AS source_count FROM chart_rows WHERE site <> 'central' GROUP BY ALL
),
site_totals AS (
    SELECT site, 'person' AS table_name, count(*) FILTER (voided = 0) AS source_count FROM site_person GROUP BY site
    UNION ALL
    SELECT site, 'patient', (SELECT count(*) FROM site_patient p WHERE p.site = s.site AND p.voided = 0)
    FROM (SELECT DISTINCT site FROM site_person) s
),
findings AS (
    SELECT central_as, site, table_name, grouping_column, source_count, dest_count,
           dest_count - source_count AS discrepancy, notes,
           ['✗ Missing in destination', '✓ Match', '⚠ Extra in destination'][sign(dest_count - source_count) + 2] AS status
    FROM (
        SELECT central_as, site, table_name, NULL::VARCHAR AS grouping_column, source_count,
               coalesce(sum(dest_count), 0)::BIGINT AS dest_count, 'Total ' || table_name || ' records' AS notes
        FROM (SELECT unnest(['given', 'merged']) AS central_as, * FROM site_totals)
        LEFT JOIN central_counts USING (central_as, table_name, site)
        GROUP BY central_as, site, table_name, source_count
        UNION ALL
        SELECT central_as, site, table_name, grouping_column, source_count,
               coalesce(dest_count, 0), 'For ' || grouping_column || ': ' || owner
        FROM (SELECT unnest(['given', 'merged']) AS central_as, * FROM site_counts)
        LEFT JOIN central_counts USING (central_as, table_name, site, owner)
        WHERE source_count IS DISTINCT FROM dest_count
    )
)
