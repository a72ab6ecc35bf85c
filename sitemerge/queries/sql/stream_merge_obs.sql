-- The added observations. Their ids are these when all rows arrive in one batch.
SELECT uuid, (SELECT coalesce(max(id), 0) FROM central_obs) + row_number() OVER (ORDER BY site, id) AS target_id,
       site, id AS source_id, person_id, concept_id, obs_datetime
FROM added_obs
WHERE uuid IS NOT NULL
