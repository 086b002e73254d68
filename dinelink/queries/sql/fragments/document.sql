-- `response` if it is a well-formed JSON object, else null.
CASE WHEN json_valid(response) THEN CASE WHEN json_type(response) = 'OBJECT' THEN response END END
