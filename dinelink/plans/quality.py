"""Data quality rules and violation reports for the inspection and venue staging tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from dinelink.functions.hygiene import BEST_GRADE, GRADE_COLUMN, WORST_GRADE
from dinelink.functions.text import trimmed
from dinelink.functions.wkb import point_from_wkb
from dinelink.operators.expectations import (
    RangeRule,
    LengthRule,
    MinRowsRule,
    PointTypeRule,
    Rule,
    ValueRule,
    evaluate_rules,
)
from dinelink.plans.staging import staged_inspection_values, staged_venue_values

# Minimum row counts for a complete national export.
MIN_INSPECTION_ROWS = 40_000
MIN_VENUE_ROWS = 100_000

INSPECTION_RULES = (
    MinRowsRule(MIN_INSPECTION_ROWS),
    LengthRule("code_postal", 5),
    RangeRule(GRADE_COLUMN, BEST_GRADE, WORST_GRADE),
    PointTypeRule("geores"),
)
VENUE_RULES = (
    MinRowsRule(MIN_VENUE_ROWS),
    RangeRule("stars", 0, 5),
    PointTypeRule("meta_geo_point"),
)


def staging_quality_report(
    staged_inspections: DataFrame, staged_venues: DataFrame
) -> DataFrame:
    """Evaluate the seven quality rules and return one row per rule, whether it passes or fails."""
    inspection_results = evaluate_rules(
        staged_inspections, "stage_inspections", INSPECTION_RULES
    )
    return inspection_results.union(
        evaluate_rules(staged_venues, "stage_venues", VENUE_RULES)
    )


def failing_values(raw_inspections: DataFrame, raw_venues: DataFrame) -> DataFrame:
    """Count each raw value that violates a rule, or that staging fails to parse and silently converts to null."""
    inspection_exprs = {
        **staged_inspection_values(),
        "geores": point_from_wkb(col("geores")),
    }
    venue_exprs = {
        **staged_venue_values(),
        "meta_geo_point": point_from_wkb(col("meta_geo_point")),
    }
    inspection_violations = _find_violations(
        raw_inspections, inspection_exprs, INSPECTION_RULES, ["geores"]
    )
    venue_violations = _find_violations(
        raw_venues, venue_exprs, VENUE_RULES, ["meta_geo_point", "stars", "meta_osm_id"]
    )
    return (
        inspection_violations.withColumn("table_name", lit("stage_inspections"))
        .union(venue_violations.withColumn("table_name", lit("stage_venues")))
        .groupBy("table_name", "column_name", "rule_name", "bad_value")
        .agg(count("*").alias("failing"))
    )


def _find_violations(
    raw: DataFrame,
    staging_exprs: Mapping[str, Column],
    rules: Sequence[Rule],
    parsed_columns: Sequence[str],
) -> DataFrame:
    """Return one row per raw row and failed check, using a single scan."""
    raw_types = dict(raw.dtypes)
    checks = [
        (rule.column, rule.name, rule.broken_by(staging_exprs[rule.column]))
        for rule in rules
        if isinstance(rule, ValueRule)
    ]
    checks += [
        (name, "unreadable", staging_exprs[name].isNull() & col(name).isNotNull())
        for name in parsed_columns
    ]
    flagged = raw.withColumns(
        {
            f"_fails_{index}": is_invalid
            for index, (_, _, is_invalid) in enumerate(checks)
        }
    )

    def build_violation(index: int, column: str, rule_name: str) -> Column:
        bad_value = (
            F.hex(column)
            if raw_types[column] == "binary"
            else trimmed(col(column).cast("string"))
        )
        fields = [
            lit(column).alias("column_name"),
            lit(rule_name).alias("rule_name"),
            bad_value.alias("bad_value"),
        ]
        return when(col(f"_fails_{index}"), struct(*fields))

    violations = [
        build_violation(index, column, rule_name)
        for index, (column, rule_name, _) in enumerate(checks)
    ]
    return flagged.select(inline(array(*violations))).filter(
        col("rule_name").isNotNull()
    )
