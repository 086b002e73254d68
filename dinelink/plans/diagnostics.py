"""Match quality diagnostics: unmatched records, coverage by area, failure reasons and threshold sensitivity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    grouping,
    isnotnull,
    length,
    levenshtein,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from dinelink.functions.geo import haversine_distance_m, point, point_to_wkt
from dinelink.functions.hygiene import GRADE_COLUMN, is_valid_siret
from dinelink.functions.text import null_if_empty, within_edit_distance
from dinelink.functions.wkb import point_to_wkb
from dinelink.operators.distance_join import distance_join
from dinelink.operators.frames import (
    prevent_filter_pushdown,
    create_single_row_df,
    union_by_name,
)
from dinelink.operators.ranking import Desc, first_per_key
from dinelink.operators.salting import lookup_join, salted_join
from dinelink.plans.directory import (
    prepare_establishments_for_join,
    location,
    prepare_venues_for_join,
)
from dinelink.plans.matching import (
    INSPECTION_COLUMN_MAPPING,
    MART_RULE,
    MatchRule,
    distinct_pairs,
)
from dinelink.sources.scratch import materialize_all, materialized


def unmatched_inspections(
    inspections: DataFrame, venues: DataFrame, rule: MatchRule = MART_RULE
) -> DataFrame:
    """Return restaurant inspections with no accepted match, each labelled with the first applicable reason."""
    reason = (
        when(col("geores").isNull(), "no_point")
        .when(col("app_libelle_etablissement").isNull(), "no_name")
        .when(~col("near_venue"), "no_venue_nearby")
        .otherwise("no_agreement")
    )
    output_cols = [
        "app_libelle_etablissement",
        "siret",
        "date_inspection",
        GRADE_COLUMN,
        "full_address",
        "com_code",
    ]
    unmatched = _with_match_outcomes(inspections, venues, rule, output_cols).filter(
        ~col("matched")
    )
    return unmatched.select(*output_cols, reason.alias("reason"))


def match_coverage_by_area(
    inspections: DataFrame, venues: DataFrame, rule: MatchRule = MART_RULE
) -> DataFrame:
    """Count inspections with coordinates, a nearby venue and a match, by department, by region and overall."""
    level = when(grouping("reg_code") == 1, "all").when(
        grouping("dep_code") == 1, "region"
    )
    stages = {
        "inspection_rows": lit(True),
        "located": col("geores").isNotNull(),
        "near_venue": col("near_venue"),
        "matched_rows": col("matched"),
    }
    counts = [
        F.sum(when(condition, col("inspection_rows")).otherwise(0))
        for condition in stages.values()
    ]
    # Spark's rollup emits no grand total for empty input, so always add a zero-count placeholder row.
    placeholder = create_single_row_df(inspections.sparkSession, inspection_rows=0)
    outcomes = _with_match_outcomes(inspections, venues, rule, ["reg_code", "dep_code"])
    return (
        union_by_name([outcomes.withColumn("inspection_rows", lit(1)), placeholder])
        .rollup("reg_code", "dep_code")
        .agg(
            level.otherwise("department").alias("area_level"),
            *(n.alias(name) for n, name in zip(counts, stages)),
        )
        .filter((col("inspection_rows") > 0) | (col("area_level") == "all"))
        .select("area_level", "reg_code", "dep_code", *stages)
        .withColumn("match_rate", try_divide("matched_rows", "inspection_rows"))
    )


def uninspected_venues(
    directory: DataFrame, pairs: DataFrame, rule: MatchRule = MART_RULE
) -> DataFrame:
    """Return deduplicated venues with no accepted match in the distinct `pairs`, with their rejected pair counts."""
    venue_stats = pairs.groupBy("meta_osm_id").agg(
        bool_or(rule.accepts()).alias("inspected"),
        F.sum("pairs").alias("rejected_pairs"),
    )
    return (
        directory.join(venue_stats, "meta_osm_id", "left")
        .fillna({"inspected": False, "rejected_pairs": 0})
        .filter(~col("inspected"))
        .select("meta_osm_id", "name", "type", "com_code", "rejected_pairs")
    )


def match_rule_breakdown(pairs: DataFrame) -> DataFrame:
    """Aggregate the distinct `pairs` by name similarity category and SIRET agreement."""
    clean_names = ("osm_clean_name", "alimconfiance_clean_name")
    name_evidence = (
        when(col("osm_name").isNull() | col("alimconfiance_name").isNull(), "missing")
        .when(greatest(*map(length, clean_names)) <= MART_RULE.max_edits, "short")
        .when(col("osm_clean_name") == col("alimconfiance_clean_name"), "equal")
        .when(within_edit_distance(*clean_names, MART_RULE.max_edits), "close")
        .otherwise("far")
    )
    same_siret = col("osm_siret") == col("alimconfiance_siret")
    siret_evidence = (
        when(same_siret, "equal").when(~same_siret, "different").otherwise("missing")
    )
    siret_only_match = (col("name_evidence") == "far") & (
        col("siret_evidence") == "equal"
    )
    return (
        pairs.groupBy(
            name_evidence.alias("name_evidence"), siret_evidence.alias("siret_evidence")
        )
        .agg(
            F.sum("pairs").alias("pairs"),
            (F.sum(col("metres") * col("pairs")) / F.sum("pairs")).alias("mean_metres"),
        )
        .withColumn(
            "accepted",
            col("name_evidence").isin("short", "equal", "close") | siret_only_match,
        )
    )


def match_threshold_sweep(
    establishments: DataFrame,
    venues: DataFrame,
    radii_m: Sequence[int] = (10, 20, 30, 50, 100),
    max_edits: int = 5,
) -> DataFrame:
    """Compute name-matching precision and recall per radius and edit threshold, with equal SIRETs as ground truth.

    The join runs once, at the loosest thresholds. Pairs are bucketed by distance (rounded up to the metre) and edit
    distance, and this small histogram is then summed for each threshold combination.
    """
    left = (
        prepare_establishments_for_join(establishments)
        .select("siret", "clean_name", "point")
        .dropna()
    )
    right = prepare_venues_for_join(venues).select(
        "venue_siret", "venue_clean_name", "venue_point"
    )
    left, right = materialize_all(
        left, right.dropna(subset=["venue_clean_name", "venue_point"])
    )
    true_pairs = (
        right.groupBy(col("venue_siret").alias("siret"))
        .count()
        .join(left, "siret", "left_semi")
    )

    same_siret = col("siret") == col("venue_siret")
    edits_or_minus_one = levenshtein("clean_name", "venue_clean_name", max_edits)
    histogram = (
        distance_join(left, right, "point", "venue_point", max(radii_m))
        .groupBy(ceil("metres").alias("radius"), edits_or_minus_one.alias("edits"))
        .agg(
            count("*").alias("pairs"),
            count_if(same_siret).alias("confirmed"),
            count_if(~same_siret & is_valid_siret(col("venue_siret"))).alias(
                "contradicted"
            ),
        )
    )
    placeholder = create_single_row_df(
        venues.sparkSession,
        radius=min(radii_m),
        edits=0,
        pairs=0,
        confirmed=0,
        contradicted=0,
    )
    return (
        union_by_name([histogram, placeholder])
        .withColumn("radius_m", explode(lit(list(radii_m))))
        .withColumn("max_edits", explode(lit(list(range(max_edits + 1)))))
        .filter(
            (col("radius") <= col("radius_m"))
            & col("edits").between(0, col("max_edits"))
        )
        .groupBy("radius_m", "max_edits")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("pairs", "confirmed", "contradicted")
            )
        )
        .withColumn(
            "match_precision",
            try_divide("confirmed", col("confirmed") + col("contradicted")),
        )
        .withColumn(
            "match_recall",
            try_divide("confirmed", true_pairs.agg(F.sum("count")).scalar()),
        )
    )


def geocode_error(
    inspections: DataFrame, venues: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute per-region percentiles of the distance between inspections and venues with the same SIRET.

    Percentiles are approximated with a mergeable sketch whose relative rank error is at most 1/10,000.
    """
    has_siret = is_valid_siret(col("siret"))
    geocoded = inspections.filter(has_siret & col("geores").isNotNull()).select(
        "siret", "reg_code", "geores"
    )
    venue_points = (
        venues.filter(has_siret).select("siret", location().alias("point")).dropna()
    )
    distance_m = haversine_distance_m(col("geores"), col("point"))
    percentiles = percentile_approx(
        distance_m, [percent / 100 for percent in percents], 10_000
    )
    return (
        salted_join(*materialize_all(geocoded, venue_points), on=["siret"])
        .groupBy("reg_code")
        .agg(
            count("*").alias("pairs"),
            map_from_arrays(lit(list(percents)), percentiles).alias("percentiles"),
        )
        .select("*", explode("percentiles").alias("percent", "metres"))
        .select("reg_code", "percent", "pairs", "metres")
    )


def common_names(inspections: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return cleaned names found in at least `min_share` of inspections, e.g. chains, which are weak match evidence.

    The counts are exact. A sketch would not help here, since deduplicating the inspections already requires
    a much wider shuffle than counting their names.
    """
    named_inspections = inspections.filter(col("clean_name") != "")
    counts = materialized(
        named_inspections.groupBy("clean_name").agg(count("*").alias("estimated_rows"))
    )
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_rows")).scalar()
    )
    return with_total.filter(col("estimated_rows") >= min_share * col("total_rows"))


def inspection_points(staged_inspections: DataFrame) -> DataFrame:
    """Return distinct inspection points as WKT and WKB. Many SIRETs at one point indicate a geocoding failure."""
    coords = col("geores")
    return (
        staged_inspections.filter(coords.isNotNull())
        .groupBy("geores")
        .agg(
            count("*").alias("inspection_rows"),
            count_distinct(null_if_empty("siret")).alias("sirets"),
        )
        .withColumns({"wkt": point_to_wkt(coords), "wkb": point_to_wkb(coords)})
        .select("geores.*", "wkt", "wkb", "inspection_rows", "sirets")
    )


def suspect_points(
    inspections: DataFrame,
    venues: DataFrame,
    town_radius_m: float = 20_000,
    max_addresses: int = 40,
) -> DataFrame:
    """Return inspection points with likely geocoding errors, per town, labelled with a `suspicion`.

    The label is 'zero' for (0, 0); 'swapped' for a point outside its town that falls inside when longitude and
    latitude are swapped; 'outside_town' for any other point outside; and 'shared' for a point with more than
    `max_addresses` addresses. A town's centre is approximated by the 0.01-degree grid cell with the most venues.
    """
    cell = point(floor(col("lon") * 100) / 100, floor(col("lat") * 100) / 100).alias(
        "centre"
    )
    cell_counts = (
        venues.select("com_code", cell).dropna().groupBy("com_code", "centre").count()
    )
    centres = first_per_key(cell_counts, ["com_code"], [Desc("count")]).drop("count")
    points = materialized(
        inspections.filter(col("geores").isNotNull())
        .groupBy("com_code", "geores")
        .agg(
            count("*").alias("inspection_rows"),
            count_distinct("adresse_2_ua").alias("addresses"),
        )
    )
    coords, centre = col("geores"), col("centre")
    outside = haversine_distance_m(coords, centre) > town_radius_m
    suspicion = (
        when((coords["lon"] == 0) & (coords["lat"] == 0), "zero")
        .when(
            outside
            & (
                haversine_distance_m(point(coords["lat"], coords["lon"]), centre)
                <= town_radius_m
            ),
            "swapped",
        )
        .when(outside, "outside_town")
        .when(col("addresses") > max_addresses, "shared")
    )
    classified = lookup_join(points, centres, ["com_code"], "left").withColumn(
        "suspicion", suspicion
    )
    return (
        prevent_filter_pushdown(classified, "suspicion")
        .filter(col("suspicion").isNotNull())
        .select("com_code", "geores.*", "inspection_rows", "addresses", "suspicion")
    )


def _with_match_outcomes(
    inspections: DataFrame, venues: DataFrame, rule: MatchRule, columns: Sequence[str]
) -> DataFrame:
    """Return each inspection's name, SIRET, point and `columns`, with `near_venue` and `matched` flags."""
    df = materialized(
        inspections.select(*dict.fromkeys([*INSPECTION_COLUMN_MAPPING, *columns]))
    )
    # Join on a struct so that the name and SIRET comparisons are null-safe.
    join_key = struct(
        *(
            col(pair_col).alias(name)
            for name, pair_col in INSPECTION_COLUMN_MAPPING.items()
        )
    )
    outcomes = (
        distinct_pairs(df, venues, rule.radius_m)
        .groupBy(join_key.alias("judged_as"))
        .agg(bool_or(rule.accepts()).alias("accepted"))
    )
    joined = lookup_join(
        df.withColumn("judged_as", struct(*INSPECTION_COLUMN_MAPPING)),
        outcomes,
        ["judged_as"],
        "left",
    )
    return joined.withColumns(
        {
            "near_venue": isnotnull("accepted"),
            "matched": col("accepted").eqNullSafe(True),
        }
    )
