-- The prescription details that merged orders get.
SELECT target_id AS order_id, site, source_id, drug_order.drug_inventory_id, drug_order.dose, drug_order.quantity,
       drug_order.duration, drug_order.dosing_instructions
FROM attached_details
