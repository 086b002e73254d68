"""Match quality diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from dinelink.plans import diagnostics, linking
from dinelink.plans.matching import distinct_pairs
from dinelink.queries.inputs import Inputs


def unmatched_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restaurant inspections with no matching venue, and the reason for each."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.unmatched_inspections(inputs.inspections, inputs.venues)


def uninspected_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OSM restaurants with no matching hygiene inspection."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.uninspected_venues(
        inputs.distinct_venues, distinct_pairs(inputs.inspections, inputs.venues)
    )


def match_coverage_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the restaurant inspections that pass each matching stage, by department, by region and overall."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.match_coverage_by_area(inputs.inspections, inputs.venues)


def match_rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down nearby pairs by the match condition they satisfy, showing how often name and SIRET disagree."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.match_rule_breakdown(
        distinct_pairs(inputs.inspections, inputs.venues)
    )


def match_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for 30 radius and name threshold settings, with equal SIRETs as ground truth."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.match_threshold_sweep(
        inputs.establishments, inputs.distinct_venues
    )


def inspection_point_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct inspection point as coordinates, WKT and WKB, with its establishment count."""
    return diagnostics.inspection_points(Inputs(spark, data_dir).staged_inspections)


def suspect_inspection_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inspection points that can't match correctly: zero, swapped, out-of-town or town-default coordinates."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.suspect_points(inputs.inspections, inputs.distinct_venues)


def approx_geocode_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distance between inspections and same-SIRET venues per region, to assess the match radius."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.geocode_error(inputs.inspections, inputs.distinct_venues)


def approx_common_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find normalized names, such as chain names, that are too frequent to be strong evidence of a match."""
    return diagnostics.common_names(Inputs(spark, data_dir).inspections)


def dining_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense areas (restaurant streets, markets, food courts) where distance matching is least reliable."""
    return linking.dining_districts(Inputs(spark, data_dir).distinct_venues)
