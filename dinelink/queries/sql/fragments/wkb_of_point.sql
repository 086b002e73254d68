-- The point `p` as little-endian WKB.
unhex('0101000000' || array_to_string(
    list_reverse(regexp_extract_all(hex(p.lat::BIT::BLOB) || hex(p.lon::BIT::BLOB), '..')), ''
))
