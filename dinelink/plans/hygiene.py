"""Hygiene grade aggregations by time, area, brand and map tile."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lead,
    lit,
    lower,
    month,
    split,
    when,
    year,
)

from dinelink.functions.geo import map_tile
from dinelink.functions.hygiene import (
    GRADE_COLUMN,
    is_valid_grade,
    is_poor_grade,
    is_valid_siret,
)
from dinelink.functions.text import trimmed
from dinelink.functions.times import month_start
from dinelink.operators.salting import lookup_join
from dinelink.plans.matching import RESTAURANT_CATEGORY
from dinelink.plans.staging import staged_inspection_values

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error of 0.8%.
_HLL_PRECISION_BITS = 14
_MAX_MERCATOR_LATITUDE = 85


def graded_visits(inspections: DataFrame) -> DataFrame:
    """Return the worst `grade` for each valid SIRET and inspection date.

    The result has at most one row per SIRET per day, which bounds the size of windows partitioned by SIRET.
    """
    is_valid = (
        is_valid_siret(col("siret"))
        & col("date_inspection").isNotNull()
        & is_valid_grade(col(GRADE_COLUMN))
    )
    return (
        inspections.filter(is_valid)
        .groupBy("siret", "date_inspection")
        .agg(F.max(GRADE_COLUMN).alias("grade"))
    )


def grade_transitions(inspections: DataFrame) -> DataFrame:
    """Compute the frequency of each grade transition between consecutive visits and its mean interval in days."""
    siret_window = Window.partitionBy("siret").orderBy("date_inspection")
    transitions = graded_visits(inspections).select(
        col("grade").alias("from_grade"),
        lead("grade").over(siret_window).alias("to_grade"),
        datediff(lead("date_inspection").over(siret_window), "date_inspection").alias(
            "days"
        ),
    )
    share = col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_grade")
    )
    return (
        transitions.filter(col("to_grade").isNotNull())
        .groupBy("from_grade", "to_grade")
        .agg(count("*").alias("transitions"), avg("days").alias("mean_days"))
        .select(
            "from_grade", "to_grade", "transitions", share.alias("share"), "mean_days"
        )
    )


def overdue_reinspections(
    establishments: DataFrame, run_date: date, allowed_days: int = 90
) -> DataFrame:
    """Return establishments whose latest grade is poor and more than `allowed_days` old."""
    elapsed_days = datediff(lit(run_date), "last_date")
    return establishments.filter(
        is_poor_grade(col("grade")) & (elapsed_days > allowed_days)
    ).select(
        "siret",
        "name",
        "com_code",
        "grade",
        "last_date",
        (elapsed_days - allowed_days).alias("days_overdue"),
    )


def hygiene_by_area_and_month(inspections: DataFrame) -> DataFrame:
    """Aggregate graded inspections by department and month, with a rolling three-calendar-month poor grade share."""
    grade, siret = col(GRADE_COLUMN), col("siret")
    month_index = year("month_start") * 12 + month("month_start")
    window_3m = Window.partitionBy("dep_code").orderBy(month_index).rangeBetween(-2, 0)
    return (
        inspections.filter(col("date_inspection").isNotNull() & is_valid_grade(grade))
        .groupBy("dep_code", month_start(col("date_inspection")).alias("month_start"))
        .agg(
            count("*").alias("inspection_rows"),
            count_distinct(when(is_valid_siret(siret), siret)).alias("establishments"),
            count_if(is_poor_grade(grade)).alias("poor_rows"),
            avg(grade).alias("mean_grade"),
        )
        .withColumn(
            "poor_share_3m",
            F.sum("poor_rows").over(window_3m)
            / F.sum("inspection_rows").over(window_3m),
        )
    )


def hygiene_by_brand_and_cuisine(
    links: DataFrame, establishments: DataFrame, venues: DataFrame
) -> DataFrame:
    """Aggregate the latest grades of linked establishments by brand and by cuisine, counting each once per group."""
    tags_by_dimension = create_map(
        lit("brand"), array("brand"), lit("cuisine"), split("cuisine", ";")
    )
    grades = establishments.filter(is_valid_grade(col("grade"))).select(
        "siret", "grade"
    )
    graded_links = lookup_join(links, grades, ["siret"])
    return (
        lookup_join(
            graded_links,
            venues.select("meta_osm_id", "brand", "cuisine"),
            ["meta_osm_id"],
            key_source=links,
        )
        .select("siret", "grade", explode(tags_by_dimension).alias("dimension", "tags"))
        .withColumn("tag", explode("tags"))
        .select("dimension", lower(trimmed("tag")).alias("tag"), "siret", "grade")
        .filter(col("tag") != "")
        .distinct()
        .groupBy("dimension", "tag")
        .agg(
            count("*").alias("establishments"),
            count_if(is_poor_grade(col("grade"))).alias("poor_establishments"),
            avg("grade").alias("mean_grade"),
        )
    )


def hygiene_map_tiles(
    matches: DataFrame, zoom_levels: Sequence[int] = (6, 10, 14)
) -> DataFrame:
    """Aggregate matched restaurants and their grades by Web Mercator tile at each zoom level."""
    grade = col(GRADE_COLUMN)
    tile_x, tile_y = map_tile(col("geo_osm"), col("zoom"))
    return (
        matches.filter(F.abs("geo_osm.lat") <= _MAX_MERCATOR_LATITUDE)
        .withColumn("zoom", explode(lit(list(zoom_levels))))
        .groupBy("zoom", tile_x.alias("tile_x"), tile_y.alias("tile_y"))
        .agg(
            count("*").alias("restaurants"),
            count_if(is_valid_grade(grade)).alias("graded"),
            count_if(is_poor_grade(grade)).alias("poor"),
            avg(when(is_valid_grade(grade), grade)).alias("mean_grade"),
        )
    )


def establishment_counts(raw_inspections: DataFrame) -> DataFrame:
    """Estimate distinct restaurant counts by region and month, plus a total per region (null `month_start`).

    Only HyperLogLog sketches are shuffled, and each region's total is the union of its monthly sketches.
    """
    exprs = staged_inspection_values()
    is_eligible = (
        (col("filtre") == RESTAURANT_CATEGORY)
        & is_valid_siret(col("siret"))
        & col("date_inspection").isNotNull()
    )
    sketch = hll_union_agg("sirets")
    # Union the sketch with itself, because the estimate of an unmerged sketch depends on insertion order.
    estimate = hll_sketch_estimate(hll_union(sketch, sketch))
    return (
        raw_inspections.withColumns(
            {
                name: exprs[name]
                for name in ("filtre", "siret", "reg_code", "date_inspection")
            }
        )
        .filter(is_eligible)
        .groupBy("reg_code", month_start(col("date_inspection")).alias("month"))
        .agg(
            hll_sketch_agg("siret", _HLL_PRECISION_BITS).alias("sirets"),
            count("*").alias("rows"),
        )
        .withColumn("month_start", explode(array("month", lit(None))))
        .groupBy("reg_code", "month_start")
        .agg(estimate.alias("establishments"), F.sum("rows").alias("export_rows"))
    )
