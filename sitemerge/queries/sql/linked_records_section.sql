-- The verification counts of the section, per site.
SELECT site,
       (SELECT count(*) FROM site_relationship r WHERE r.site = s.site) AS source_relationships,
       (SELECT count(*) FROM relationship_map r WHERE r.site = s.site) AS migrated_relationships,
       (SELECT count(*) FROM site_patient_contact r WHERE r.site = s.site) AS source_contacts,
       (SELECT count(*) FROM patient_contact_map r WHERE r.site = s.site) AS migrated_contacts,
       (SELECT count(*) FROM site_client_trace r WHERE r.site = s.site) AS source_traces,
       (SELECT count(*) FROM patient_contact_map m JOIN merged_client_trace c ON c.client_id = m.target_id
        WHERE m.site = s.site) AS migrated_traces,
       (SELECT count(*) FROM site_risk_score r WHERE r.site = s.site) AS source_risk_scores,
       (SELECT count(*) FROM patient_map m JOIN merged_risk_score c ON c.patient_id = m.target_id
        WHERE m.site = s.site) AS migrated_risk_scores,
       (SELECT count(*) FROM site_lab_manifest r WHERE r.site = s.site) AS source_manifests,
       (SELECT count(*) FROM merged_lab_manifest) AS migrated_manifests,
       (SELECT count(*) FROM site_lab_manifest_order r WHERE r.site = s.site) AS source_manifest_orders,
       (SELECT count(*) FROM merged_lab_manifest_order) AS migrated_manifest_orders
FROM (SELECT site FROM site_relationship UNION SELECT site FROM site_patient_contact UNION
      SELECT site FROM site_client_trace UNION SELECT site FROM site_risk_score UNION
      SELECT site FROM site_lab_manifest UNION SELECT site FROM site_lab_manifest_order) s
