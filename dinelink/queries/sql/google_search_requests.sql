SELECT DISTINCT
    meta_osm_id,
    array_to_string([coalesce(part, 'None') FOR part IN parts], ' ') AS text_query,
    coalesce(array_to_string([part FOR part IN parts IF part <> ''], ' '), '') AS clean_query
FROM (SELECT meta_osm_id, [osm_name, adresse_2_ua, code_postal, com_name] AS parts FROM $matched_restaurants)
