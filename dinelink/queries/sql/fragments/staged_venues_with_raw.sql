-- Every staged venue with its `raw` row.
SELECT
    * REPLACE (
        raw.capacity AS capacity,
        CASE WHEN regexp_full_match(stars, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(stars AS DOUBLE)) THEN TRY_CAST(stars AS DOUBLE) END AS stars,
        CASE WHEN regexp_full_match(meta_osm_id, '[+-]?[0-9]+') THEN TRY_CAST(meta_osm_id AS BIGINT) END AS meta_osm_id
    ),
    $point_of_wkb AS meta_geo_point
FROM (
    SELECT
        regexp_replace(
            COLUMNS(lambda c: c NOT LIKE 'meta%' OR c IN ('meta_osm_id', 'meta_code_com'))::VARCHAR, $padding, '', 'g'
        ),
        meta_geo_point AS wkb,
        venues AS raw
    FROM venues
)
