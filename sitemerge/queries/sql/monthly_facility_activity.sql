-- The live merged encounters per location and month.
SELECT location_id, month_start, name AS facility_name, encounters, added_encounters, patients
FROM (
    SELECT place AS location_id, date_trunc('month', encounter_datetime)::DATE AS month_start, count(*) AS encounters,
           count(source_id) AS added_encounters, count(DISTINCT patient_id) AS patients
    FROM (SELECT *, coalesce(location_id, (SELECT min(location_id) FROM facility WHERE name = 'Velmora Road Dispensary')) AS place
          FROM merged_encounter)
    WHERE voided = 0 AND encounter_datetime IS NOT NULL
    GROUP BY place, month_start
) LEFT JOIN facility USING (location_id)
