-- The point in `wkb`, or null.
list_transform(
    [CASE
        WHEN octet_length(wkb) = 21 AND hex(wkb) LIKE '0000000001%'
            THEN {lon: wkb[6:13]::BIT::DOUBLE, lat: wkb[14:21]::BIT::DOUBLE}
        WHEN octet_length(wkb) = 21 AND hex(wkb) LIKE '0101000000%' THEN {
            lon: unhex(array_to_string(list_reverse(regexp_extract_all(hex(wkb[6:13]), '..')), ''))::BIT::DOUBLE,
            lat: unhex(array_to_string(list_reverse(regexp_extract_all(hex(wkb[14:21]), '..')), ''))::BIT::DOUBLE
        }
    END],
    lambda p: CASE WHEN abs(p.lon) <= 180 AND abs(p.lat) <= 90 THEN {lon: p.lon + 0.0, lat: p.lat + 0.0} END
)[1]
