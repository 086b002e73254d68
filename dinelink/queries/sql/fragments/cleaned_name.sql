-- The clean form of `name`.
regexp_replace(
    lower(regexp_replace(strip_accents(name), '[^A-Za-z0-9]', '', 'g')), 'sarl|sas|eurl|scs|scop|scic', '', 'g'
)
