-- One line per live merged patient.
SELECT p.patient_id, (SELECT origin_site FROM merged_person r WHERE r.id = p.id) AS origin_site,
       (SELECT count(*) FROM merged_visit r WHERE r.patient_id = p.id AND r.voided = 0) AS visits,
       (SELECT count(*) FROM merged_encounter r WHERE r.patient_id = p.id AND r.voided = 0) AS encounters,
       (SELECT count(*) FROM unlinked_clinical_order r WHERE r.patient_id = p.id AND r.voided = 0) AS clinical_orders,
       (SELECT count(*) FROM unlinked_obs r WHERE r.person_id = p.id AND r.voided = 0) AS observations,
       (SELECT min(encounter_datetime) FROM merged_encounter r WHERE r.patient_id = p.id AND r.voided = 0) AS first_encounter,
       (SELECT max(encounter_datetime) FROM merged_encounter r WHERE r.patient_id = p.id AND r.voided = 0) AS last_encounter,
       latest.concept_id AS last_concept_id, latest.value_numeric AS last_value
FROM merged_patient p
LEFT JOIN (
    SELECT * FROM unlinked_obs
    WHERE voided = 0 AND obs_datetime IS NOT NULL AND value_numeric IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY obs_datetime DESC, id DESC) = 1
) latest ON latest.person_id = p.id
WHERE p.voided = 0
