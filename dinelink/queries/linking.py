"""Establishment and venue directories, and record linkage between them."""

from pyspark.sql import DataFrame, SparkSession

from dinelink.learning import match_scores
from dinelink.plans import linking
from dinelink.queries.inputs import Inputs


def distinct_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current record for each restaurant venue id."""
    return Inputs(spark, data_dir).distinct_venues


def establishment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per inspected restaurant establishment, with its latest grade, name and location."""
    return Inputs(spark, data_dir).establishments


def establishment_venue_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SIRET-to-venue crosswalk produced by the match rule, with match evidence and ambiguity counts."""
    return linking.with_link_counts(Inputs(spark, data_dir).links)


def one_to_one_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the links to at most one venue per establishment and at most one establishment per venue."""
    return linking.one_to_one_matches(Inputs(spark, data_dir).links)


def ownership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find venues that changed ownership, so their inspection history includes a previous establishment's grades."""
    inputs = Inputs(spark, data_dir)
    return linking.ownership_changes(inputs.links, inputs.establishments)


def duplicate_venue_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restaurants that are duplicated in OSM under different ids."""
    return linking.duplicate_venue_pairs(Inputs(spark, data_dir).distinct_venues)


def establishment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SIRETs and venue ids into connected components, using links and duplicate pairs as edges."""
    inputs = Inputs(spark, data_dir)
    return linking.establishment_clusters(inputs.links, inputs.distinct_venues)


def nearest_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest OSM restaurants within 500 metres of each inspected establishment."""
    inputs = Inputs(spark, data_dir)
    return linking.nearest_venues(inputs.establishments, inputs.distinct_venues)


def distant_siret_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find establishments that share a venue's SIRET but are excluded from the mart by missing or bad coordinates."""
    inputs = Inputs(spark, data_dir)
    return linking.distant_siret_matches(inputs.establishments, inputs.distinct_venues)


def approx_name_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match establishments missed by distance matching to similarly named venues in the same town."""
    inputs = Inputs(spark, data_dir)
    return linking.similar_name_links(
        inputs.establishments, inputs.distinct_venues, inputs.links
    )


def learned_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the match probability for each establishment-venue pair within 100 metres."""
    inputs = Inputs(spark, data_dir)
    return match_scores.train(
        inputs.warehouse(), inputs.establishments, inputs.distinct_venues
    )
