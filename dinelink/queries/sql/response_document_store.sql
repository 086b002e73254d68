SELECT endpoint, meta_osm_id, response FROM $newest_answers
