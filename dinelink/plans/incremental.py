"""Incremental matching: recompute matches only where the inputs have changed.

A match depends only on the venue rows at its point and the inspections within the match radius. Matches are therefore
recomputed only at venue points that changed or that lie within the radius of a changed inspection point.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, xxhash64

from dinelink.operators.merging import compute_row_changes
from dinelink.operators.range_sum import sum_weights_within_radius
from dinelink.operators.salting import lookup_join
from dinelink.plans.matching import (
    MART_RULE,
    MATCH_KEY,
    MatchRule,
    matched_restaurants,
    restaurant_inspections,
    restaurant_venues,
)
from dinelink.sources.scratch import materialize_all, materialized

_MATCHED_VENUE_COLUMNS = (
    "name",
    "siret",
    "type",
    "stars",
    "meta_osm_id",
    "meta_geo_point",
)


def match_changes(
    old_matches: DataFrame,
    old_inspections: DataFrame,
    old_venues: DataFrame,
    inspections: DataFrame,
    venues: DataFrame,
    rule: MatchRule = MART_RULE,
) -> DataFrame:
    """Compute the row changes that bring `old_matches` up to date with the new staged tables."""
    old_venues, venues = (
        df.select(*_MATCHED_VENUE_COLUMNS) for df in (old_venues, venues)
    )
    inspection_points, venue_points = materialize_all(
        _detect_changes_by_point(old_inspections, inspections, "geores"),
        _detect_changes_by_point(old_venues, venues, "meta_geo_point"),
    )

    points_near_changes = _filter_within_radius(
        venue_points, inspection_points.filter("changed"), rule.radius_m
    )
    affected_points = materialized(
        points_near_changes.union(
            venue_points.filter("changed").drop("changed")
        ).distinct()
    )
    candidate_points = materialized(
        _filter_within_radius(inspection_points, affected_points, rule.radius_m)
    )

    inspections, venues = materialize_all(
        lookup_join(inspections, candidate_points, ["geores"], "left_semi"),
        lookup_join(venues, affected_points, ["meta_geo_point"], "left_semi"),
    )
    new_matches = matched_restaurants(
        restaurant_inspections(inspections), restaurant_venues(venues), rule
    )
    stale_matches = lookup_join(
        old_matches, affected_points.toDF("geo_osm"), ["geo_osm"], "left_semi"
    )
    return compute_row_changes(
        stale_matches.select(*old_matches.columns), new_matches, MATCH_KEY
    )


def _detect_changes_by_point(
    old: DataFrame, new: DataFrame, point_col: str
) -> DataFrame:
    """Return each point in either table with a `changed` flag. Only sums of 64-bit row hashes are shuffled."""
    # xxhash64 skips nulls, so include null flags to detect a value moving to an adjacent column.
    row_hash = xxhash64(*old.columns, *(isnull(name) for name in old.columns)).cast(
        "decimal(20, 0)"
    )
    hashes = old.select(point_col, (-row_hash).alias("hash")).union(
        new.select(point_col, row_hash)
    )
    return (
        hashes.filter(col(point_col).isNotNull())
        .groupBy(point_col)
        .agg((F.sum("hash") != 0).alias("changed"))
    )


def _filter_within_radius(
    points: DataFrame, targets: DataFrame, radius_m: float
) -> DataFrame:
    """Filter distinct `points` to those within `radius_m` of any target. Each input's first column is the point."""
    point_col = points.columns[0]
    weighted_targets = targets.select(targets.columns[0], lit(1)).toDF(
        "target", "weight"
    )
    return sum_weights_within_radius(
        points.select(point_col), weighted_targets, point_col, radius_m
    ).select(point_col)
