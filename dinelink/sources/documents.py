"""API responses stored as `<venue id>.json` files in one directory per endpoint, for single-venue lookups.

Files are listed, written and read on executors. A directory listing can't be parallelized, so one task lists the
file names, which are then repartitioned across the tasks that read the files.
"""

from collections.abc import Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract

from dinelink.session import register_module_by_value, get_shuffle_partitions
from dinelink.sources.files import Folder
from dinelink.sources.task_files import list_files, open_input_file, published

register_module_by_value(__name__)

_DOCUMENTS_PER_BATCH = 500


def write_documents(folders: Mapping[str, Folder], responses_df: DataFrame) -> None:
    """Write each `response` to `<meta_osm_id>.json` in the directory for its `endpoint`.

    `responses_df` must have one row per file. Each file is moved into place once complete, so task retries are
    idempotent and readers never see a partial document.
    """
    uris = {endpoint: folder.path for endpoint, folder in folders.items()}
    for folder in folders.values():
        folder.create_if_missing()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with published(
                    f"{uris[row['endpoint']]}/{row['meta_osm_id']}.json"
                ) as file:
                    file.write(row["response"].encode())
            yield batch.select(["endpoint"])

    written_df = responses_df.select("endpoint", "meta_osm_id", "response").mapInArrow(
        write_partition, "endpoint string"
    )
    written_df.write.format("noop").mode("append").save()


def read_documents(folders: Mapping[str, Folder]) -> DataFrame:
    """Read all files in each `endpoint` directory, including those written by other tools.

    Each row contains `file_name`, `meta_osm_id` (parsed from the file name, or null), `modified_at` (UTC) and the
    full binary `content`. A missing directory is treated as empty.
    """
    uris = {endpoint: folder.path for endpoint, folder in folders.items()}

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for endpoint in (
            list(uris)[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            files = list_files(uris[endpoint])
            while chunk := list(islice(files, 20 * _DOCUMENTS_PER_BATCH)):
                names, mtimes_us = zip(*chunk)
                columns = [
                    [endpoint] * len(chunk),
                    pa.array(names),
                    pa.array(mtimes_us, pa.timestamp("us")),
                ]
                yield pa.record_batch(columns, ["endpoint", "file_name", "modified_at"])

    def read_content(row: dict) -> bytes:
        with open_input_file(f"{uris[row['endpoint']]}/{row['file_name']}") as file:
            return file.read()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _DOCUMENTS_PER_BATCH):
                chunk = batch.slice(start, _DOCUMENTS_PER_BATCH)
                yield chunk.append_column(
                    "content",
                    pa.array(map(read_content, chunk.to_pylist()), pa.binary()),
                )

    endpoint_indices_df = next(iter(folders.values())).spark.range(
        len(uris), numPartitions=len(uris)
    )
    files_df = endpoint_indices_df.mapInArrow(
        list_partition, "endpoint string, file_name string, modified_at timestamp_ntz"
    )
    # Set the partition count explicitly: the listing is tiny compared with the files, so its size is a poor guide.
    documents_df = files_df.repartition(
        get_shuffle_partitions(files_df), "file_name"
    ).mapInArrow(read_partition, f"{files_df.schema.toDDL()}, content binary")
    return documents_df.withColumn(
        "meta_osm_id",
        regexp_extract("file_name", r"\A([+-]?[0-9]+)\.json\z", 1).try_cast("long"),
    )
