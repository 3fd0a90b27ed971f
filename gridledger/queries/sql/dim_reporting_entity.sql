SELECT dense_rank() OVER (ORDER BY reporting_entity_key) AS reporting_entity_id,
       reporting_entity_key,
       min(reporting_entity) AS reporting_entity
FROM clean_facilities
WHERE reporting_entity_key <> ''
GROUP BY reporting_entity_key
