"""Read and write the API response logs and the document store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, when
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dinelink import schemas
from dinelink.endpoints import ENDPOINT_NAMES, ENDPOINTS, Endpoint
from dinelink.operators.frames import union_by_name
from dinelink.operators.salting import lookup_join
from dinelink.plans.logs import union_logs, get_latest_responses, rejection_reason
from dinelink.sources.documents import read_documents, write_documents
from dinelink.sources.files import Folder
from dinelink.sources.scratch import materialized
from dinelink.sources.sinks import append_new, get_min_max
from dinelink.sources.table import Table
from dinelink.sources.warehouse import Warehouse

# Besides the three required columns, each log row has two lineage columns: the source call and the run that appended
# it. Each log therefore tracks which calls it has already ingested. Both columns are null in imported rows.
STORED_LOG_SCHEMA = StructType(
    [
        *schemas.RESPONSE_LOG,
        StructField("call_id", LongType()),
        StructField("appended_by", StringType()),
    ]
)

_REJECTED = "refused"
_REJECTED_CALLS_SCHEMA = StructType(
    [*schemas.API_REPLIES, StructField("reason", StringType())]
)


def get_or_create_log_table(warehouse: Warehouse, endpoint: Endpoint) -> Table:
    """Return the endpoint's log table, creating an empty one if it doesn't exist."""
    table = warehouse.table("raw", endpoint.log)
    table.create_if_missing(STORED_LOG_SCHEMA)
    return table


def read_logs(
    warehouse: Warehouse, endpoints: Sequence[Endpoint] = ENDPOINTS
) -> DataFrame:
    """Return the union of the endpoints' logs, with each row tagged by endpoint."""
    return union_logs(
        {
            endpoint: get_or_create_log_table(warehouse, endpoint).read()
            for endpoint in endpoints
        }
    )


def build_call_range_filter(replies: DataFrame) -> Column:
    """Build a min/max predicate on `call_id` that covers every call in `replies`."""
    return col("call_id").between(*get_min_max(replies, "call_id"))


def append_calls(
    warehouse: Warehouse,
    endpoint: Endpoint,
    calls: DataFrame,
    run: str,
    range_filter: Column,
) -> None:
    """Append usable calls to the endpoint's log, skipping those already logged.

    `range_filter` must cover the ids of `calls`; see `build_call_range_filter`.
    """
    log_rows = calls.withColumn("appended_by", lit(run)).select(
        *STORED_LOG_SCHEMA.names
    )
    append_new(
        get_or_create_log_table(warehouse, endpoint),
        log_rows,
        ["call_id"],
        range_filter,
    )


def get_destination_tables(warehouse: Warehouse) -> dict[str, Table]:
    """Return the tables a landed call can be routed to: each endpoint's log and the rejected calls table."""
    rejected_table = warehouse.table("reports", "refused_calls")
    rejected_table.create_if_missing(_REJECTED_CALLS_SCHEMA)
    return {
        endpoint.name: get_or_create_log_table(warehouse, endpoint)
        for endpoint in ENDPOINTS
    } | {_REJECTED: rejected_table}


def classify_new_calls(replies: DataFrame, known_calls: DataFrame) -> DataFrame:
    """Return one row per call not in `known_calls`, with its `destination` and any rejection `reason`.

    New calls are identified first from the id column alone, so the bodies of known calls are never read or parsed.
    """
    known_ids = known_calls.select("call_id").filter(build_call_range_filter(replies))
    new_ids = materialized(
        replies.select("call_id").distinct().join(known_ids, "call_id", "left_anti")
    )
    new_calls = (
        replies.filter(build_call_range_filter(new_ids))
        .dropDuplicates(["call_id"])
        .join(new_ids, "call_id", "left_semi")
    )
    destination = when(col("reason").isNull(), col("endpoint")).otherwise(_REJECTED)
    return new_calls.withColumn("reason", rejection_reason()).withColumn(
        "destination", destination
    )


def ingest_replies(warehouse: Warehouse, replies: DataFrame) -> None:
    """Append usable calls to their logs and quarantine the rest in `reports/refused_calls` with a reason.

    Each call is stored exactly once, even after duplicate deliveries or an interrupted attempt. New calls are
    classified and written in one pass, partitioned by destination, and each partition is then committed to its table.
    """
    tables = get_destination_tables(warehouse)
    versions = {name: table.current() for name, table in tables.items()}
    known_calls = union_by_name(
        table.read(versions[name]).select("call_id") for name, table in tables.items()
    )
    classified_calls = classify_new_calls(replies, known_calls).withColumn(
        "appended_by", lit("ingest")
    )

    output_folder = warehouse.folder(f"runs/{Folder.draft_name()}")
    classified_calls.write.partitionBy("destination").parquet(output_folder.path)
    for partition_name in output_folder.names("destination=*"):
        name = partition_name.removeprefix("destination=")
        tables[name].adopt(output_folder, partition_name, versions[name])


def read_rows_appended_by_run(
    warehouse: Warehouse, endpoint: Endpoint, run: str
) -> DataFrame:
    """Return the log rows appended by `run`, across all of its attempts."""
    return (
        get_or_create_log_table(warehouse, endpoint)
        .read()
        .filter(col("appended_by") == run)
    )


def store_documents(
    warehouse: Warehouse,
    endpoints: Sequence[Endpoint] = ENDPOINTS,
    run: str | None = None,
) -> None:
    """Write each venue's latest response to the document store, limited to the venues fetched by `run` if given."""

    def read_latest_responses(endpoint: Endpoint) -> DataFrame:
        log = get_or_create_log_table(warehouse, endpoint).read()
        if run:
            fetched_ids = materialized(
                read_rows_appended_by_run(warehouse, endpoint, run)
                .select("meta_osm_id")
                .distinct()
            )
            log = lookup_join(log, fetched_ids, ["meta_osm_id"], "left_semi")
        return get_latest_responses(log)

    responses = union_logs(
        {endpoint: read_latest_responses(endpoint) for endpoint in endpoints}
    )
    write_documents(_get_document_folders(warehouse), responses)


def read_stored_documents(warehouse: Warehouse) -> DataFrame:
    """Return `endpoint`, `meta_osm_id` and `response` for every document file, including externally written ones."""
    files = read_documents(_get_document_folders(warehouse))
    return files.select(
        "endpoint",
        "meta_osm_id",
        make_valid_utf8(col("content").cast("string")).alias("response"),
    )


def _get_document_folders(warehouse: Warehouse) -> dict[str, Folder]:
    return {
        name: Folder(warehouse.spark, warehouse.documents.path_of(name))
        for name in ENDPOINT_NAMES
    }
