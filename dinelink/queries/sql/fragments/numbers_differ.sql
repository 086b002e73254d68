-- Whether the clean names of `a` and `b` both have digits, and not the same ones.
coalesce(
    nullif(regexp_replace(a.clean_name, '[^0-9]', '', 'g'), '')
    <> nullif(regexp_replace(b.clean_name, '[^0-9]', '', 'g'), ''),
    false
)
