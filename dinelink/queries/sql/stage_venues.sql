SELECT
    name, type, operator, brand, cuisine, vegetarian, vegan, opening_hours, wheelchair, delivery, takeaway,
    drive_through, internet_access, capacity, stars, smoking, wikidata, siret, phone, website, facebook,
    meta_geo_point, meta_osm_id
FROM $staged_venues_with_raw
