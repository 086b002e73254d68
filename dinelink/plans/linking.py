"""Record linkage between SIRETs and OSM IDs: links implied by the match rule, and candidates it misses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    count_if,
    lit,
    posexplode,
    substring_index,
    when,
)

from dinelink.functions.geo import haversine_distance_m
from dinelink.functions.hygiene import is_valid_siret
from dinelink.functions.text import edit_distance, null_if_empty, numbers_differ
from dinelink.operators.assignment import greedy_matching
from dinelink.operators.components import connected_components
from dinelink.operators.density import density_clusters
from dinelink.operators.distance_join import distance_join, fine_grid_cell
from dinelink.operators.nearest import nearest_neighbours
from dinelink.operators.range_sum import sum_weights_within_radius
from dinelink.operators.ranking import Desc, first_per_key
from dinelink.operators.salting import lookup_join, with_group_totals
from dinelink.operators.trigram_join import trigram_join
from dinelink.plans.directory import (
    prepare_establishments_for_join,
    location,
    prepare_venues_for_join,
)
from dinelink.plans.matching import MART_RULE
from dinelink.sources.scratch import materialized


def establishment_venue_links(accepted_pairs: DataFrame) -> DataFrame:
    """Aggregate accepted pairs into one link per valid SIRET and venue ID, keeping the best match evidence."""
    return (
        accepted_pairs.filter(
            col("meta_osm_id").isNotNull() & is_valid_siret(col("alimconfiance_siret"))
        )
        .groupBy(col("alimconfiance_siret").alias("siret"), "meta_osm_id")
        .agg(
            bool_or(col("osm_siret").eqNullSafe(col("alimconfiance_siret"))).alias(
                "same_siret"
            ),
            F.min(edit_distance("osm_clean_name", "alimconfiance_clean_name")).alias(
                "name_distance"
            ),
            F.min("metres").alias("metres"),
        )
    )


def with_link_counts(links: DataFrame) -> DataFrame:
    """Add link counts per SIRET and per venue. A count above one indicates an ambiguous link."""
    with_siret_counts = with_group_totals(links, ["siret"], venues_of_siret=count("*"))
    counts_by_venue = links.groupBy("meta_osm_id").agg(
        count("*").alias("sirets_of_venue")
    )
    return lookup_join(
        with_siret_counts, counts_by_venue, ["meta_osm_id"], key_source=links
    ).select(*links.columns, "venues_of_siret", "sirets_of_venue")


def one_to_one_matches(links: DataFrame) -> DataFrame:
    """Select links greedily by match quality, using each SIRET and venue at most once."""
    order_by = [~col("same_siret"), "name_distance", F.round(col("metres") * 100)]
    return greedy_matching(links, "siret", "meta_osm_id", order_by)


def ownership_changes(links: DataFrame, establishments: DataFrame) -> DataFrame:
    """Find establishments last inspected at a venue before its current establishment was first inspected.

    Each establishment is assigned to its best-matching venue, ranked by SIRET, then name, then distance. The current
    establishment is the most recently inspected. Names with different numbers count as neighbours, not successors.
    """
    links_cm = links.withColumn("centimetres", F.round(col("metres") * 100)).drop(
        "metres"
    )
    best_links = first_per_key(
        links_cm,
        ["siret"],
        [Desc("same_siret"), "name_distance", "centimetres", "meta_osm_id"],
    )
    status = establishments.select(
        "siret", "first_date", "last_date", "grade", "clean_name"
    ).dropna(subset="last_date")
    history = materialized(
        best_links.select("siret", "meta_osm_id").join(status, "siret")
    )

    current = first_per_key(history, ["meta_osm_id"], [Desc("last_date")]).drop(
        "last_date"
    )
    former_cols = [
        col(name).alias(f"former_{name}")
        for name in ("siret", "last_date", "grade", "clean_name")
    ]
    is_change = (col("former_last_date") < col("first_date")) & ~numbers_differ(
        "former_clean_name", "clean_name"
    )
    changes = lookup_join(
        history.select("meta_osm_id", *former_cols), current, ["meta_osm_id"]
    ).filter(is_change)
    return changes.drop("former_clean_name", "clean_name")


def duplicate_venue_pairs(
    venues: DataFrame, radius_m: float = MART_RULE.radius_m
) -> DataFrame:
    """Find pairs of distinct venues within `radius_m` that share a cleaned name or SIRET.

    The shared value acts as a blocking key in the join, so nearby venues that share neither are never compared.
    """
    keyed = _explode_blocking_keys(venues)
    first, second = (
        keyed.toDF(f"{side}_id", f"{side}_point", f"{side}_traits", "trait", "value")
        for side in ("first", "second")
    )
    same_name, same_siret = (
        (col("first_traits")[i] == col("second_traits")[i]).eqNullSafe(True)
        for i in (0, 1)
    )
    matched_on_name = col("trait") == 0
    return (
        distance_join(
            first,
            second,
            "first_point",
            "second_point",
            radius_m,
            on=["trait", "value"],
        )
        .filter((col("first_id") < col("second_id")) & (matched_on_name | ~same_name))
        .select(
            "first_id",
            "second_id",
            same_name.alias("same_name"),
            same_siret.alias("same_siret"),
            "metres",
        )
    )


def establishment_clusters(
    links: DataFrame, venues: DataFrame, radius_m: float = MART_RULE.radius_m
) -> DataFrame:
    """Cluster linked SIRETs and venues into connected components, using links and duplicate pairs as edges."""

    def build_node_id(node_type: str, column: str) -> Column:
        return concat(lit(f"{node_type}:"), col(column).cast("string")).alias(column)

    edges = links.select(
        build_node_id("venue", "meta_osm_id"), build_node_id("siret", "siret")
    ).union(
        _build_duplicate_edges(venues, radius_m).select(
            build_node_id("venue", "first_id"), build_node_id("venue", "second_id")
        )
    )
    members = connected_components(edges, "meta_osm_id", "siret").select(
        substring_index("node", ":", 1).alias("node_type"),
        substring_index("node", ":", -1).alias("node_id"),
        "component",
    )
    is_venue = col("node_type") == "venue"
    return with_group_totals(
        members,
        ["component"],
        cluster_id=F.min(when(is_venue, col("node_id").cast("long"))),
        cluster_sirets=count_if(~is_venue),
        cluster_venues=count_if(is_venue),
    ).drop("component")


def nearest_venues(
    establishments: DataFrame, venues: DataFrame, k: int = 3, radius_m: float = 500.0
) -> DataFrame:
    """Return the `k` nearest venues to each inspected establishment, regardless of name, for manual review."""
    origins = prepare_establishments_for_join(establishments).select(
        "siret", "clean_name", "point"
    )
    targets = prepare_venues_for_join(venues).select(
        "meta_osm_id", "venue_clean_name", "venue_point"
    )
    return nearest_neighbours(
        origins, targets, "point", "venue_point", "meta_osm_id", k, radius_m
    ).select("siret", "neighbour_rank", "meta_osm_id", "metres", _name_distance())


def distant_siret_matches(
    establishments: DataFrame, venues: DataFrame, radius_m: float = MART_RULE.radius_m
) -> DataFrame:
    """Find same-SIRET establishments and venues that the mart can't match due to missing or distant coordinates."""
    siret_venues = materialized(
        prepare_venues_for_join(venues)
        .withColumnRenamed("venue_siret", "siret")
        .dropna(subset="siret")
    )
    return (
        lookup_join(
            siret_venues, prepare_establishments_for_join(establishments), ["siret"]
        )
        .select(
            "siret",
            "meta_osm_id",
            haversine_distance_m(col("point"), col("venue_point")).alias("metres"),
            _name_distance(),
            (col("com_code") == col("venue_com_code"))
            .eqNullSafe(True)
            .alias("same_town"),
        )
        .filter(col("metres").isNull() | (col("metres") > radius_m))
    )


def similar_name_links(
    establishments: DataFrame,
    venues: DataFrame,
    links: DataFrame,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Fuzzy-match unlinked establishment names to venue names in the same town by trigram similarity."""
    unlinked = establishments.join(
        links.select("siret").distinct(), "siret", "left_anti"
    )
    return trigram_join(
        unlinked.select("com_code", col("clean_name").alias("inspection_name")),
        venues.select("com_code", col("clean_name").alias("venue_name")),
        "inspection_name",
        "venue_name",
        ["com_code"],
        min_similarity,
    )


def dining_districts(
    venues: DataFrame, radius_m: float = 50.0, min_neighbours: int = 5
) -> DataFrame:
    """Find dense venue clusters (restaurant streets, markets, food courts), where distance is weak match evidence."""
    points = venues.select("meta_osm_id", location().alias("point"))
    clustered = density_clusters(
        points, "meta_osm_id", "point", radius_m, min_neighbours
    )
    return clustered.select(
        "meta_osm_id", "neighbours", "is_core", col("cluster").alias("district_id")
    )


def _explode_blocking_keys(venues: DataFrame) -> DataFrame:
    """Explode geolocated venues into one row per non-empty blocking key: cleaned name (`trait` 0) or SIRET (1)."""
    keys = array(null_if_empty("clean_name"), null_if_empty("siret"))
    geolocated = materialized(
        venues.select(
            "meta_osm_id", location().alias("point"), keys.alias("traits")
        ).dropna()
    )
    return geolocated.select("*", posexplode("traits").alias("trait", "value")).filter(
        col("value").isNotNull()
    )


def _build_duplicate_edges(venues: DataFrame, radius_m: float) -> DataFrame:
    """Build a sparse edge list with the same connected components as `duplicate_venue_pairs`.

    Venues sharing a blocking key within a grid cell are all duplicates, so each is linked only to the group's leader
    (lowest ID). Neighbouring cells are linked through their leaders. Bounding boxes determine which cells are in range.
    """
    with_cells = _explode_blocking_keys(venues).withColumn(
        "patch", fine_grid_cell(col("point"), radius_m)
    )
    with_leaders = with_group_totals(
        with_cells, ["trait", "value", "patch"], leader=F.min("meta_osm_id")
    )
    with_leaders = materialized(with_leaders.drop("traits", "patch"))
    points = materialized(
        with_leaders.select("leader", "point", "trait", "value").distinct()
    )
    targets = points.toDF("other_leader", "target", "trait", "value").withColumn(
        "weight", lit(1)
    )
    neighbours = sum_weights_within_radius(
        points, targets, "point", radius_m, by=["other_leader"], on=["trait", "value"]
    )
    edges = neighbours.select("leader", "other_leader").union(
        with_leaders.select("leader", "meta_osm_id")
    )
    return (
        edges.toDF("first_id", "second_id")
        .filter(col("first_id") < col("second_id"))
        .distinct()
    )


def _name_distance() -> Column:
    return edit_distance("clean_name", "venue_clean_name").alias("name_distance")
