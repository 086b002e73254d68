-- Each restaurant inspection with whether it is in a nearby pair, and in an accepted one.
SELECT i.*, outcomes.matched IS NOT NULL AS near_venue, outcomes.matched IS TRUE AS matched
FROM $restaurant_inspections i
LEFT JOIN (SELECT inspection, bool_or(accepted) AS matched FROM $pairs GROUP BY inspection) outcomes
    ON inspection IS NOT DISTINCT FROM i
