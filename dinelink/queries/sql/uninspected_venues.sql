SELECT meta_osm_id, v.name, v.type, v.com_code, count(accepted) AS rejected_pairs
FROM $distinct_venues v LEFT JOIN $pairs USING (meta_osm_id)
GROUP BY ALL
HAVING bool_or(accepted) IS NOT TRUE
