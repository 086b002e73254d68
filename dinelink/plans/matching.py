"""Record linkage between inspected restaurants and OpenStreetMap venues.

The two sources have no common join key. An inspection-venue pair is a candidate if it is within the match radius,
and is accepted if the normalised names are similar or the sirets are equal.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_min,
    array_repeat,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    count,
    exists,
    explode,
    flatten,
    getbit,
    least,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from dinelink.functions.hygiene import GRADE_COLUMN
from dinelink.functions.text import (
    clean_name,
    edit_distance,
    full_address,
    within_edit_distance,
)
from dinelink.functions.wkb import point_to_wkb
from dinelink.operators.distance_join import GridJoin
from dinelink.operators.frames import prevent_filter_pushdown, union_by_name
from dinelink.operators.ranking import Desc, first_per_key, build_sort_struct
from dinelink.operators.salting import salted_join
from dinelink.session import built_once
from dinelink.sources.scratch import materialize_all, materialized

# Values that identify a restaurant in each source.
RESTAURANT_CATEGORY = "Restaurants"
RESTAURANT_TYPES = ("restaurant", "fast_food")

# Output columns for pairs and matches.
PAIR_COLUMNS = """
    osm_name osm_clean_name osm_siret geo_osm geopandas_osm
    alimconfiance_name alimconfiance_clean_name alimconfiance_siret geo_alimconfiance geopandas_alimconfiance
    distance_name_label type stars synthese_eval_sanit app_code_synthese_eval_sanit meta_osm_id
    adresse_2_ua code_postal libelle_commune date_inspection reg_name dep_name com_name full_address
""".split()
MATCH_COLUMNS = [*PAIR_COLUMNS, "nb_inspections", "inspections_dict"]
MATCH_KEY = ["alimconfiance_name", "geopandas_osm", "osm_name"]

# Source column names mapped to their names in the pair schema.
INSPECTION_COLUMN_MAPPING = {
    "app_libelle_etablissement": "alimconfiance_name",
    "clean_name": "alimconfiance_clean_name",
    "siret": "alimconfiance_siret",
    "geores": "geo_alimconfiance",
}
VENUE_COLUMN_MAPPING = {
    "name": "osm_name",
    "clean_name": "osm_clean_name",
    "siret": "osm_siret",
    "meta_geo_point": "geo_osm",
}
PAIRED_VENUE_COLUMNS = (*VENUE_COLUMN_MAPPING, "type", "stars", "meta_osm_id")

# Venue threshold for a dense cell in the distance join. Even a food court is far below it.
CROWDED_VENUES = 200

# Sets of editions are stored as bitmasks in a non-negative 64-bit integer.
MAX_EDITIONS = 63

_RESTAURANT_KEY = ("alimconfiance_name", "geo_osm", "osm_name")
_LATEST_FIRST = [Desc("date_inspection")]


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching an inspection to a venue. The mart uses the defaults.

    `min_name_length` excludes shorter clean names from name matching; without it, any two names of up to
    `max_edits` characters match. `keep_unnamed` lets an unnamed venue match by siret, and an unnamed inspection
    match every venue within the radius.
    """

    radius_m: float = 30.0
    max_edits: int = 3
    min_name_length: int = 0
    keep_unnamed: bool = False

    def accepts(self) -> Column:
        """Return the match predicate for rows of `weighted_pairs` or `nearby_pairs`. It is never null."""
        clean_names = ("osm_clean_name", "alimconfiance_clean_name")
        similar_names = within_edit_distance(*clean_names, self.max_edits)
        if self.min_name_length:
            similar_names &= least(*map(length, clean_names)) >= self.min_name_length
        is_match = (col("osm_siret") == col("alimconfiance_siret")) | similar_names
        if self.keep_unnamed:
            return col("alimconfiance_name").isNull() | is_match.eqNullSafe(True)
        return (
            col("alimconfiance_name").isNotNull()
            & col("osm_name").isNotNull()
            & is_match.eqNullSafe(True)
        )


MART_RULE = MatchRule()


def inspection_model() -> tuple[Column, dict[str, Column]]:
    """Return the restaurant filter and the columns to add for staged inspections."""
    added_columns = {
        "clean_name": clean_name("app_libelle_etablissement"),
        "full_address": _full_address(),
    }
    return col("filtre") == RESTAURANT_CATEGORY, added_columns


def venue_model() -> tuple[Column, dict[str, Column]]:
    """Return the restaurant filter and the columns to add for staged venues."""
    return col("type").isin(*RESTAURANT_TYPES), {"clean_name": clean_name("name")}


def restaurant_inspections(
    staged_inspections: DataFrame, keep_repeats: bool = False
) -> DataFrame:
    """Return deduplicated restaurant inspections with a clean name and a full address.

    When duplicates can't affect the result, set `keep_repeats` to skip deduplication, which reads and shuffles
    all columns.
    """
    is_restaurant, added_columns = inspection_model()
    restaurants = staged_inspections.where(is_restaurant)
    return (restaurants if keep_repeats else restaurants.distinct()).withColumns(
        added_columns
    )


def restaurant_venues(staged_venues: DataFrame) -> DataFrame:
    """Return restaurant and fast food venues with a clean name, keeping duplicates."""
    is_restaurant, added_columns = venue_model()
    return staged_venues.where(is_restaurant).withColumns(added_columns)


def nearby_pairs(
    inspections: DataFrame, venues: DataFrame, radius_m: float = MART_RULE.radius_m
) -> DataFrame:
    """Join each restaurant inspection to every restaurant venue within `radius_m`, regardless of name."""
    return (
        _join_within_radius(inspections, venues, radius_m)
        .withColumns(derived_columns())
        .select(*PAIR_COLUMNS)
    )


def weighted_pairs(
    inspections: DataFrame, venues: DataFrame, radius_m: float = MART_RULE.radius_m
) -> DataFrame:
    """Return nearby pairs for aggregation, with duplicate venue rows joined once and counted in `venue_copies`.

    Includes the distance in `metres` and all columns of `inspections`.
    """
    return _join_within_radius(inspections, _count_venue_copies(venues), radius_m)


def distinct_pairs(
    inspections: DataFrame, venues: DataFrame, radius_m: float = MART_RULE.radius_m
) -> DataFrame:
    """Return deduplicated weighted pairs for rule evaluation, each with the number of nearby `pairs` it represents.

    Match rules depend only on name, siret and point, so inspections are grouped by those before the join.
    """
    inspection_counts = materialized(
        inspections.groupBy(*INSPECTION_COLUMN_MAPPING).agg(
            count("*").alias("inspection_copies")
        )
    )
    pair_count = col("inspection_copies") * col("venue_copies")
    return weighted_pairs(inspection_counts, venues, radius_m).withColumn(
        "pairs", pair_count
    )


def accepted_pairs(
    inspections: DataFrame, venues: DataFrame, rule: MatchRule = MART_RULE
) -> DataFrame:
    """Return the weighted pairs that satisfy `rule`."""
    return union_by_name(
        _find_candidate_pairs(inspections, _count_venue_copies(venues), rule)
    ).where(rule.accepts())


def latest_accepted_pairs(accepted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the given source `columns` of `matched_restaurants` from the accepted pairs alone.

    Uses only the tie-breakers needed to make those columns deterministic, so the others are pruned from the scan.
    """
    detail_columns = _detail_columns()
    prefix_length = (
        max(
            (detail_columns.index(name) for name in columns if name in detail_columns),
            default=0,
        )
        + 1
    )
    return first_per_key(
        accepted.select(*_RESTAURANT_KEY, *detail_columns[:prefix_length]),
        _RESTAURANT_KEY,
        _LATEST_FIRST,
    ).select(*columns)


def matched_restaurants(
    inspections: DataFrame, venues: DataFrame, rule: MatchRule = MART_RULE
) -> DataFrame:
    """Return the latest accepted pair per inspection name, venue name and venue point.

    Ties are broken by the smallest venue id, then siret, then the other columns. `nb_inspections` and
    `inspections_dict` cover all nearby pairs in the group, accepted or not.
    """
    # The join scans each input for its count, sparse cells and hot cells. Materialize to clean it only once.
    join_inputs = materialize_all(
        inspections.select(*_paired_inspection_columns()), _count_venue_copies(venues)
    )
    visits = _aggregate_visits(_find_candidate_pairs(*join_inputs, rule), rule)
    groups = visits.groupBy("sort_prefix", *_RESTAURANT_KEY).agg(
        F.min("latest").alias("latest"),
        collect_list(struct("date_inspection", GRADE_COLUMN, "pairs")).alias("visits"),
    )
    return _build_match_rows(groups)


def match_restaurants_by_edition(
    staged_editions: Sequence[tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Compute `matched_restaurants` for several editions, each a (staged inspections, staged venues) tuple.

    Each match has a bitmask of the `editions` it appears in, with bit 0 for the first. Rows shared across editions
    are cleaned, joined and evaluated once. A DataFrame used by several editions is also read only once.
    """
    num_editions = len(staged_editions)
    if not 1 <= num_editions <= MAX_EDITIONS:
        raise ValueError(
            f"between 1 and {MAX_EDITIONS} editions can be matched together, not {num_editions}"
        )
    editions = col("editions")
    pair_dfs = [
        pairs.withColumn("editions", editions.bitwiseAND(col("venue_editions"))).where(
            editions != 0
        )
        for pairs in _find_candidate_pairs(
            *_get_restaurants_by_edition(staged_editions), MART_RULE
        )
    ]
    visits_agg = collect_list(
        struct("date_inspection", GRADE_COLUMN, "pairs", "latest", editions)
    ).alias("visits")

    def find_editions_with_same_visits(edition: Column) -> Column:
        def intersect_masks(acc: Column, mask: Column) -> Column:
            return acc.bitwiseAND(
                when(getbit(mask, edition) == 1, mask).otherwise(bitwise_not(mask))
            )

        return aggregate(
            "visits.editions", lit(2**num_editions - 1).cast("long"), intersect_masks
        )

    edition_masks = array_distinct(
        transform(
            sequence(lit(0), lit(num_editions - 1)), find_editions_with_same_visits
        )
    )
    groups = (
        _aggregate_visits(pair_dfs, MART_RULE, "editions")
        .groupBy("sort_prefix", *_RESTAURANT_KEY)
        .agg(visits_agg)
        .where(exists("visits", lambda visit: visit["latest"].isNotNull()))
        .withColumn("editions", explode(edition_masks))
        .withColumn(
            "visits",
            F.filter(
                "visits", lambda visit: visit["editions"].bitwiseAND(editions) != 0
            ),
        )
        .withColumn("latest", array_min("visits.latest"))
    )
    return _build_match_rows(prevent_filter_pushdown(groups, "latest"), "editions")


def _with_edition_mask(tables: Sequence[DataFrame]) -> DataFrame:
    """Union the distinct DataFrames, adding an `editions` bitmask of each one's positions in `tables`."""
    masks = {
        table: sum(1 << index for index, other in enumerate(tables) if other is table)
        for table in tables
    }
    return union_by_name(
        table.withColumn("editions", lit(mask).cast("long"))
        for table, mask in masks.items()
    )


def _get_restaurants_by_edition(
    staged_editions: Sequence[tuple[DataFrame, DataFrame]],
) -> list[DataFrame]:
    """Return deduplicated restaurant inspections with their `editions` and venue counts with their `venue_editions`."""
    inspections, venues = map(_with_edition_mask, zip(*staged_editions))
    (inspection_filter, inspection_exprs), (venue_filter, venue_exprs) = (
        inspection_model(),
        venue_model(),
    )
    inspection_keys = [name for name in inspections.columns if name != "editions"]
    venue_keys = [name for name in PAIRED_VENUE_COLUMNS if name not in venue_exprs]
    inspections = (
        inspections.where(inspection_filter)
        .groupBy(*inspection_keys)
        .agg(bit_or("editions").alias("editions"))
    )
    venues = (
        venues.where(venue_filter)
        .groupBy(*venue_keys, "editions")
        .agg(count("*").alias("venue_copies"))
        .groupBy(*venue_keys, "venue_copies")
        .agg(bit_or("editions").alias("venue_editions"))
    )
    return materialize_all(
        inspections.withColumns(inspection_exprs).select(
            *_paired_inspection_columns(), "editions"
        ),
        venues.withColumns(venue_exprs),
    )


def _aggregate_visits(
    pair_dfs: Sequence[DataFrame], rule: MatchRule, *extra_columns: str
) -> DataFrame:
    """Convert candidate pairs to `pairs` counts by group, date and grade, each with its `latest` accepted pair.

    Pairs from dense cells are pre-aggregated to keep each group's collected array small under skew.
    Sparse cells already have few pairs per group, so they skip that shuffle.
    """
    sparse_df, *dense_dfs = pair_dfs
    latest = when(
        rule.accepts(), build_sort_struct(sparse_df, _detail_columns(), _LATEST_FIRST)
    )
    # Sort-based aggregation is much faster with a leading numeric hash than with leading string keys.
    visit_keys = [
        xxhash64(*_RESTAURANT_KEY).alias("sort_prefix"),
        *_RESTAURANT_KEY,
        "date_inspection",
        GRADE_COLUMN,
        *extra_columns,
    ]
    agg_exprs = F.sum("venue_copies").alias("pairs"), F.min(latest).alias("latest")
    visits = sparse_df.select(
        *visit_keys, col("venue_copies").alias("pairs"), latest.alias("latest")
    )
    return (
        visits.union(union_by_name(dense_dfs).groupBy(*visit_keys).agg(*agg_exprs))
        if dense_dfs
        else visits
    )


def _build_match_rows(groups: DataFrame, *extra_columns: str) -> DataFrame:
    """Build a match row for each group that has a `latest` accepted pair, with inspection history from `visits`."""
    pair_count = aggregate(
        "visits", lit(0).cast("long"), lambda acc, visit: acc + visit["pairs"]
    )
    history = sort_array(flatten(transform("visits", _format_history_entries)))
    return (
        groups.where(col("latest").isNotNull())
        .select(
            *_RESTAURANT_KEY,
            *(f"latest.{name}" for name in _detail_columns()),
            "visits",
            *extra_columns,
        )
        .withColumns(
            {
                **derived_columns(),
                "nb_inspections": pair_count,
                "inspections_dict": history,
            }
        )
        .select(*MATCH_COLUMNS, *extra_columns)
    )


def _find_candidate_pairs(
    inspections: DataFrame, venue_counts: DataFrame, rule: MatchRule
) -> list[DataFrame]:
    """Return DataFrames of weighted pairs that fully cover every group with an accepted pair.

    The first DataFrame has no hot cells. Most inspections have few venues within the radius, so generating all
    their pairs is cheapest. In dense cells, nearly all of those pairs would be shuffled only to be discarded.
    """
    left, right = _sides(inspections, venue_counts)
    grid_join = _build_grid_join(left, right, rule.radius_m)
    density_split = grid_join.crowds(CROWDED_VENUES)
    if density_split is None:
        return grid_join.pair_parts()
    pair_dfs = _build_grid_join(left, density_split.outside, rule.radius_m).pair_parts()
    return [
        *pair_dfs,
        _find_accepted_group_pairs(
            density_split.left_nearby, density_split.inside, rule
        ).select(*pair_dfs[0].columns),
    ]


def _find_accepted_group_pairs(
    left: DataFrame, right: DataFrame, rule: MatchRule
) -> DataFrame:
    """Find the groups with an accepted pair, then get all their pairs by adding the inspection name to the join key.

    Match rules depend only on name, siret and point, so inspections are deduplicated on those before evaluation.
    """
    # Wrap the join keys in structs for null-safe name comparison.
    venue_key = struct("geo_osm", "osm_name")
    inspection_key = struct("alimconfiance_name")
    distinct_inputs = (
        left.select(*INSPECTION_COLUMN_MAPPING.values()).distinct(),
        right.select(*VENUE_COLUMN_MAPPING.values()).distinct(),
    )
    accepted = (
        _build_grid_join(*distinct_inputs, rule.radius_m).pairs().where(rule.accepts())
    )
    groups = materialized(
        accepted.select(
            venue_key.alias("venue"), inspection_key.alias("inspected")
        ).distinct()
    )
    matched_venues = materialized(
        salted_join(right.withColumn("venue", venue_key), groups, on=["venue"])
    )
    return _build_grid_join(
        left.withColumn("inspected", inspection_key),
        matched_venues,
        rule.radius_m,
        ["inspected"],
    ).pairs()


def _count_venue_copies(venues: DataFrame) -> DataFrame:
    return venues.groupBy(*PAIRED_VENUE_COLUMNS).agg(count("*").alias("venue_copies"))


def _join_within_radius(
    inspections: DataFrame, venues: DataFrame, radius_m: float
) -> DataFrame:
    return _build_grid_join(*_sides(inspections, venues), radius_m).pairs()


def _sides(inspections: DataFrame, venues: DataFrame) -> tuple[DataFrame, DataFrame]:
    return inspections.withColumnsRenamed(
        INSPECTION_COLUMN_MAPPING
    ), venues.withColumnsRenamed(VENUE_COLUMN_MAPPING)


def _build_grid_join(
    left: DataFrame, right: DataFrame, radius_m: float, on: Sequence[str] = ()
) -> GridJoin:
    return GridJoin(left, right, "geo_alimconfiance", "geo_osm", radius_m, on)


@built_once
def derived_columns() -> Mapping[str, Column]:
    """Return expressions for the derived output columns. They are added last to keep them out of the shuffles."""
    return {
        "geopandas_osm": point_to_wkb(col("geo_osm")),
        "geopandas_alimconfiance": point_to_wkb(col("geo_alimconfiance")),
        "distance_name_label": edit_distance(
            "osm_clean_name", "alimconfiance_clean_name"
        ),
        "full_address": _full_address(),
    }


def _detail_columns() -> list[str]:
    """Return the source columns that can vary within a group, in the order used to rank its pairs."""
    sort_columns = dict.fromkeys(
        ["date_inspection", "meta_osm_id", "alimconfiance_siret", *PAIR_COLUMNS]
    )
    return [
        name
        for name in sort_columns
        if name not in _RESTAURANT_KEY and name not in derived_columns()
    ]


def _paired_inspection_columns() -> list[str]:
    """Return the inspection columns needed to build a match."""
    excluded_columns = {
        *INSPECTION_COLUMN_MAPPING.values(),
        *VENUE_COLUMN_MAPPING.values(),
        *PAIRED_VENUE_COLUMNS,
    }
    return [
        *INSPECTION_COLUMN_MAPPING,
        *(name for name in _detail_columns() if name not in excluded_columns),
    ]


def _full_address() -> Column:
    return full_address("adresse_2_ua", "code_postal", "libelle_commune")


def _format_history_entries(visit: Column) -> Column:
    entry = struct(
        *(visit[name].alias(name) for name in ("date_inspection", GRADE_COLUMN))
    )
    entry_json = to_json(entry, {"ignoreNullFields": "false"})
    return array_repeat(entry_json, visit["pairs"].cast("int"))
