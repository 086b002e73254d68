SELECT clean_name, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM $restaurant_inspections
WHERE clean_name <> ''
GROUP BY clean_name
QUALIFY estimated_rows >= 0.0015 * total_rows
