-- The great-circle distance between `a` and `b`, which have `lon` and `lat`.
list_transform(
    [pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)],
    lambda h: 2 * 6371010 * atan2(sqrt(h), sqrt(abs(1 - h)))
)[1]
