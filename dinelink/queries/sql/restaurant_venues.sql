SELECT *, $cleaned_name AS clean_name FROM $stage_venues WHERE type IN ('restaurant', 'fast_food')
