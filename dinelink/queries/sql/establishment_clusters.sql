WITH RECURSIVE
ties (one, other) AS (
    SELECT ['siret', siret], ['venue', meta_osm_id::VARCHAR] FROM $establishment_venue_links
    UNION ALL
    SELECT ['venue', first_id::VARCHAR], ['venue', second_id::VARCHAR] FROM $duplicate_venue_pairs
),
both_ways AS (FROM ties UNION ALL SELECT other, one FROM ties),
reached (node, venue_id) AS (
    SELECT one, one[2]::BIGINT FROM both_ways WHERE one[1] = 'venue'
    UNION
    SELECT other, venue_id FROM reached JOIN both_ways ON node = one
)
SELECT
    node[1] AS node_type,
    node[2] AS node_id,
    cluster_id,
    count(*) FILTER (node[1] = 'siret') OVER (PARTITION BY cluster_id) AS cluster_sirets,
    count(*) FILTER (node[1] = 'venue') OVER (PARTITION BY cluster_id) AS cluster_venues
FROM (SELECT node, min(venue_id) AS cluster_id FROM reached GROUP BY node)
