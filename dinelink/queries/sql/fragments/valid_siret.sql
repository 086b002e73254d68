-- Whether `siret` is valid.
regexp_full_match(siret, '[0-9]{14}') AND siret <> '00000000000000'
