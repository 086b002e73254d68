WITH inspections AS $inspection_export_load
FROM $restaurant_mart_build
