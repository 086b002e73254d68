SELECT siret, name, com_code, grade, last_date, (DATE '2025-06-16' - last_date - 90)::INTEGER AS days_overdue
FROM $establishment_status
WHERE grade BETWEEN 3 AND 5 AND days_overdue > 0
