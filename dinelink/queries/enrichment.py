"""Enrichment queries: candidates, requests and responses for the rating APIs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dinelink.endpoints import GOOGLE_SEARCH, TRIPADVISOR_SEARCH
from dinelink.plans import answers, candidates, logs
from dinelink.queries.inputs import DEFAULT_RUN_DATE, Inputs
from dinelink.sources.scratch import materialized


def google_candidates(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    quota: int = GOOGLE_SEARCH.monthly_quota,
) -> DataFrame:
    """Build the table of mart rows to look up next on Google, lowest ids first, within the monthly quota."""
    inputs = Inputs(spark, data_dir)
    batch = candidates.google_candidates(
        _build_mart_inputs(inputs), inputs.raw("google_responses"), run_date, quota
    )
    return inputs.stored("mart", "google_candidates", batch)


def tripadvisor_candidates(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    quota: int = TRIPADVISOR_SEARCH.monthly_quota,
) -> DataFrame:
    """Build the table of mart rows to look up next on Tripadvisor, lowest ids first, within the monthly quota."""
    inputs = Inputs(spark, data_dir)
    searches = inputs.raw("tripadvisor_searches")
    batch = candidates.tripadvisor_candidates(
        _build_mart_inputs(inputs), searches, run_date, quota
    )
    return inputs.stored("mart", "tripadvisor_candidates", batch)


def distinct_venue_candidates(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    quota: int = TRIPADVISOR_SEARCH.monthly_quota,
) -> DataFrame:
    """Select distinct venues to look up on Tripadvisor, limited by the lower remaining quota of its two logs."""
    inputs = Inputs(spark, data_dir)
    log_dfs = [inputs.raw("tripadvisor_searches"), inputs.raw("tripadvisor_details")]
    return candidates.distinct_venue_candidates(
        inputs.matches("meta_osm_id", "osm_name"), log_dfs, run_date, quota
    )


def refetch_schedule(
    spark: SparkSession, data_dir: str, quota: int = GOOGLE_SEARCH.monthly_quota
) -> DataFrame:
    """Schedule every matched venue into an upcoming monthly Google run, stalest first."""
    inputs = Inputs(spark, data_dir)
    return candidates.refetch_schedule(
        inputs.matches("meta_osm_id"), inputs.raw("google_responses"), quota
    )


def google_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Google search text for each matched restaurant."""
    matches = Inputs(spark, data_dir).matches(
        "meta_osm_id", *candidates.GOOGLE_SEARCH_PARTS
    )
    return candidates.google_search_requests(matches)


def tripadvisor_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Tripadvisor location search query string for each matched restaurant."""
    return candidates.tripadvisor_search_requests(
        Inputs(spark, data_dir).matches("meta_osm_id", "osm_name", "geo_osm")
    )


def tripadvisor_detail_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first result of each logged Tripadvisor search, for the follow-up details request."""
    return logs.detail_requests(Inputs(spark, data_dir).raw("tripadvisor_searches"))


def monthly_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of venues fetched and the remaining quota per log and month."""
    return logs.monthly_quota_usage(Inputs(spark, data_dir).logs())


def landed_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed API calls eligible for ingestion per endpoint and day, with rejection reasons for the rest."""
    return logs.call_outcomes(Inputs(spark, data_dir).raw("api_replies"))


def google_places_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every place in the logged Google responses into typed columns."""
    return answers.google_places(Inputs(spark, data_dir).raw("google_responses"))


def tripadvisor_details_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the logged Tripadvisor details responses into typed columns."""
    return answers.tripadvisor_details(
        Inputs(spark, data_dir).raw("tripadvisor_details")
    )


def google_rating_extraction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged Google responses whose staged rating or count doesn't belong to the first place returned."""
    return answers.rating_extraction_audit(
        Inputs(spark, data_dir).raw("google_responses")
    )


def google_place_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the place Google returned matches the requested venue, and whether it has closed."""
    inputs = Inputs(spark, data_dir)
    return answers.place_verification(
        inputs.distinct_venues, inputs.raw("google_responses")
    )


def verified_google_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's Google rating from the matching place, regardless of its position in the results."""
    inputs = Inputs(spark, data_dir)
    return answers.verified_google_ratings(
        inputs.distinct_venues, inputs.raw("google_responses")
    )


def tripadvisor_misfiled_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged details that match no search for their venue, such as those carried over from the previous venue."""
    inputs = Inputs(spark, data_dir)
    return answers.find_misattributed_details(
        inputs.raw("tripadvisor_searches"), inputs.raw("tripadvisor_details")
    )


def _build_mart_inputs(inputs: Inputs) -> candidates.MartInputs:
    """Build the mart inputs, materializing only the match columns needed in the candidate output."""
    matches = materialized(inputs.matches(*candidates.GOOGLE_CANDIDATE_COLUMNS))
    return candidates.MartInputs(
        matches, inputs.raw("google_responses"), inputs.raw("tripadvisor_details")
    )
