"""Backfill the response logs with responses that were written to a document folder but never logged."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, is_valid_utf8, lit, make_valid_utf8, sha2, when

from dinelink.endpoints import Endpoint
from dinelink.functions.answers import is_json_object
from dinelink.jobs.logs import STORED_LOG_SCHEMA, get_or_create_log_table, read_logs
from dinelink.session import run_concurrently
from dinelink.sources.documents import read_documents
from dinelink.sources.files import Folder
from dinelink.sources.scratch import materialized
from dinelink.sources.sinks import append_new
from dinelink.sources.warehouse import Warehouse


def recover_documents(
    warehouse: Warehouse, folders: Mapping[Endpoint, Folder]
) -> DataFrame:
    """Append missing documents to their logs, dated by file modification time, and return each file's `outcome`.

    The outcome is 'bad_name' if the file name isn't a venue id, 'malformed' if the content isn't a UTF-8 JSON object,
    'logged' if the log already has that content for that id, and 'recovered' otherwise. The first two are reported in
    `reports/refused_documents`. Recovered documents count as logged on the next run, so the job is idempotent.
    """
    files = read_documents(
        {endpoint.name: folder for endpoint, folder in folders.items()}
    )
    join_keys = ["endpoint", "meta_osm_id", "digest"]
    logged_digests = (
        read_logs(warehouse, list(folders))
        .withColumn("digest", sha2("response", 256))
        .select(*join_keys)
        .distinct()
    )

    text = col("content").cast("string")
    outcome = (
        when(col("meta_osm_id").isNull(), "bad_name")
        .when(~is_valid_utf8(text) | ~is_json_object(text), "malformed")
        .when(col("is_logged"), "logged")
        .otherwise("recovered")
    )
    classified_files = materialized(
        files.withColumn("digest", sha2("content", 256))
        .join(logged_digests.withColumn("is_logged", lit(True)), join_keys, "left")
        .withColumns(
            {
                "response": make_valid_utf8(text),
                "outcome": outcome,
                "created_at": col("modified_at"),
            }
        )
        .select(
            "endpoint", "file_name", "meta_osm_id", "response", "outcome", "created_at"
        )
    )

    def backfill_log(endpoint: Endpoint) -> None:
        missing_rows = classified_files.filter(
            (col("endpoint") == endpoint.name) & (col("outcome") == "recovered")
        )
        lineage_columns = {
            "call_id": lit(None).cast("long"),
            "appended_by": lit("recovery"),
        }
        get_or_create_log_table(warehouse, endpoint).append(
            missing_rows.withColumns(lineage_columns).select(*STORED_LOG_SCHEMA.names)
        )

    rejected_files = classified_files.filter(
        col("outcome").isin("bad_name", "malformed")
    ).select("endpoint", "file_name", "outcome")
    write_report = partial(
        append_new,
        warehouse.table("reports", "refused_documents"),
        rejected_files,
        rejected_files.columns,
    )
    run_concurrently(
        warehouse.spark,
        write_report,
        *(partial(backfill_log, endpoint) for endpoint in folders)
    )
    return classified_files.drop("created_at")
