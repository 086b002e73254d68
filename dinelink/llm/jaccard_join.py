"""Jaccard similarity self-join of documents over word shingles, with Bayesian candidate pruning.

1. Deduplicate identical texts and compute a MinHash signature for each distinct text.
2. Bucket texts by signature band (LSH). Large buckets are split into blocks and each pair of blocks forms a tile,
   so a task holds at most two blocks regardless of bucket skew.
3. Within each tile, compare signatures incrementally and prune a pair as soon as it is very unlikely to reach the
   threshold. Each pair is evaluated only in its first matching band.
4. Fetch the texts of the remaining candidates and compute the exact Jaccard similarity of their shingle sets.

Pairs are never materialized as rows. A tile emits one row per text, with its link count and local component root.

Dense groups of near-duplicates skip pairwise comparison. Jaccard distance is a metric, so texts within half the
maximum distance of a center text (its "core") are all linked to each other and only need to be counted.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    signum,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from dinelink.llm.batches import apply_sliced_udf, iter_groups, iter_slices
from dinelink.llm.jaccard_tiles import (
    LINKS_SCHEMA,
    CANDIDATES_SCHEMA,
    ShingleSets,
    shortlist,
    verify,
)
from dinelink.llm.minhash import VALUE_TYPE, SimilarityConfig
from dinelink.operators.components import connected_components
from dinelink.operators.salting import join_groups, lookup_join, with_group_totals
from dinelink.session import get_shuffle_partitions
from dinelink.sources.scratch import materialized

TEXTS_PER_BLOCK = 512
_SHINGLES_PER_BLOCK = 500_000
_TILES_PER_BATCH = 200

# Broadcast the requested ids up to this limit to avoid shuffling the other documents.
_MAX_BROADCAST_IDS = 2_000_000


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    texts_per_block: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return each row's `doc_id`, cluster id (`class_id`) and number of other similar rows (`n_links`).

    A cluster is a connected component of the similarity graph, identified by its smallest `doc_id`. Comparison
    ignores case and whitespace. A text shorter than the shingle size is a single shingle, so it only matches equal
    texts; null text is treated as empty. Duplicate rows count as ordinary copies. The cluster id is null only if
    all ids in the cluster are null. Other columns are ignored.
    """
    doc_digests, clustered_texts = _cluster_texts(docs, config, texts_per_block)
    return lookup_join(doc_digests, clustered_texts, ["digest"]).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row with the smallest id per `cluster_near_duplicates` cluster, preserving all columns."""
    _, clustered_texts = _cluster_texts(docs, config, TEXTS_PER_BLOCK)
    return _join_representative_rows(docs, clustered_texts.where("leads_class")).select(
        "row.*"
    )


def _cluster_texts(
    docs: DataFrame, config: SimilarityConfig, texts_per_block: int
) -> tuple[DataFrame, DataFrame]:
    """Return the `doc_id` and `digest` of each row, and the cluster and link count of each distinct text."""
    docs = docs.select("doc_id", "text")
    sketch = apply_sliced_udf(
        "text", "struct<shingles:long,signature:binary>", lambda: config.signatures
    )
    doc_signatures = docs.select(
        "doc_id", _text_digest().alias("digest"), sketch.alias("sketch")
    )
    doc_signatures = materialized(doc_signatures.select("doc_id", "digest", "sketch.*"))
    texts = materialized(
        doc_signatures.groupBy("digest", "shingles", "signature")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("text_id", monotonically_increasing_id())
    )

    members = materialized(_find_shared_buckets(texts, config))
    cores = materialized(
        _find_cores(
            docs, texts, members.where(col("bucket_size") > texts_per_block), config
        )
    )
    tiles = _assign_tiles(
        texts,
        materialized(members.join(cores.drop("copies"), "text_id", "left")),
        texts_per_block,
    )
    prune = partial(shortlist, config, config.needed_matches())
    candidates = materialized(_apply_per_tile(tiles, prune, CANDIDATES_SCHEMA))

    with_texts = candidates.join(
        _fetch_texts(docs, texts, candidates.select("text_id").distinct()), "text_id"
    )
    links = materialized(
        _apply_per_tile(with_texts, partial(verify, config), LINKS_SCHEMA).union(
            _find_intra_core_links(cores)
        )
    )
    return doc_signatures.select("doc_id", "digest"), materialized(
        _assign_clusters(texts, links)
    )


def _text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256)).substr(1, 16)


def _join_representative_rows(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each text to one `row` of `docs` on digest and `first_id`. Including the id avoids skew from duplicates."""
    keyed_docs = docs.select(
        struct("doc_id").alias("id"),
        _text_digest().alias("digest"),
        struct("*").alias("row"),
    )
    keyed_texts = texts.withColumn("id", struct(col("first_id").alias("doc_id")))
    return keyed_texts.join(keyed_docs, ["id", "digest"]).dropDuplicates(
        ["id", "digest"]
    )


def _fetch_texts(docs: DataFrame, texts: DataFrame, requested: DataFrame) -> DataFrame:
    """Add the `text` and its number of `copies` to `requested`, which has one row per `text_id`."""
    with_keys = materialized(
        requested.join(
            texts.select("text_id", "digest", "first_id", "copies"), "text_id"
        )
    )
    if with_keys.count() <= _MAX_BROADCAST_IDS:
        id_hashes = broadcast(with_keys.select(xxhash64("first_id").alias("id_hash")))
        docs = docs.join(id_hashes, xxhash64("doc_id") == col("id_hash"), "left_semi")
    return _join_representative_rows(docs, with_keys).select(
        *requested.columns, "copies", "row.text"
    )


def _find_shared_buckets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return a row for each text and `band` whose `bucket` contains other texts, with the `bucket_size`.

    Near-duplicates share most of their buckets. Among buckets with identical members, only the one in the earliest
    band has pairs to evaluate.
    """
    band_bytes = config.band_values * np.dtype(VALUE_TYPE).itemsize
    band = explode(sequence(lit(0), lit(config.bands - 1)))
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    members = texts.withColumn("band", band).select(
        "text_id", "shingles", "band", bucket.alias("bucket")
    )
    members_hash = bit_xor(xxhash64("text_id")).alias("members")
    buckets = members.groupBy("bucket").agg(
        count("*").alias("bucket_size"), members_hash, F.min("band").alias("band")
    )
    by_membership = buckets.where(col("bucket_size") > 1).groupBy(
        "members", "bucket_size"
    )
    distinct_buckets = by_membership.agg(min_by("bucket", "band").alias("bucket")).drop(
        "members"
    )
    return join_groups(
        members, materialized(distinct_buckets), ["bucket"], "bucket_size"
    )


def _find_cores(
    docs: DataFrame,
    texts: DataFrame,
    large_buckets: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return members of large buckets within half the maximum distance of their center, with its id as `core`.

    A text's centrality is the total size of its large buckets. Its center is the most central text in any of them.
    """
    centrality = large_buckets.groupBy("text_id").agg(
        F.sum("bucket_size").alias("centrality")
    )
    most_central = F.max(struct("centrality", "text_id")).alias("centre")
    bucket_centers = materialized(
        large_buckets.join(centrality, "text_id").groupBy("bucket").agg(most_central)
    )
    if bucket_centers.isEmpty():
        return texts.select("text_id", "copies", col("text_id").alias("core")).limit(0)
    centers_by_text = lookup_join(large_buckets, bucket_centers, ["bucket"]).groupBy(
        "text_id"
    )
    members = materialized(
        _fetch_texts(
            docs, texts, centers_by_text.agg(F.max("centre")["text_id"].alias("core"))
        )
    )
    centers = (
        members.select("text_id", "text")
        .toDF("core", "centre")
        .join(members.select("core").distinct(), "core")
    )

    def filter_core_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group in (
            group for batch in batches for group in iter_groups([batch], "core")
        ):
            similarities = []
            for chunk in iter_slices(group["text"]):
                shingle_sets = ShingleSets(
                    pa.concat_arrays([chunk, group["centre"][:1]]), config.shingle_words
                )
                similarities.append(
                    shingle_sets.jaccard(len(chunk), np.arange(len(chunk)))
                )
            in_core = np.concatenate(similarities) > (1 + config.threshold) / 2
            yield group.select(["text_id", "copies", "core"]).filter(in_core)

    with_centers = lookup_join(
        members, materialized(centers), ["core"]
    ).sortWithinPartitions("core")
    return with_centers.mapInArrow(
        filter_core_members, "text_id long, copies long, core long"
    )


def _find_intra_core_links(cores: DataFrame) -> DataFrame:
    """Count the links between texts in the same core, using the output schema of `verify`."""
    totals = with_group_totals(
        cores, ["core"], root=F.min("text_id"), all_copies=F.sum("copies")
    )
    return totals.select(
        "text_id", "root", (col("all_copies") - col("copies")).alias("links")
    )


def _assign_tiles(
    texts: DataFrame, members: DataFrame, texts_per_block: int
) -> DataFrame:
    """Replicate bucket members to their tiles. `side` identifies the block within a tile, or is 0 if it has only one.

    A bucket's largest core gets dedicated blocks with negative indices, which are paired only with the other blocks.
    """
    load = greatest(
        count("*") / texts_per_block, F.sum("shingles") / _SHINGLES_PER_BLOCK
    )
    loads = members.groupBy("bucket", "core").agg(load.alias("load"))
    largest_core = F.max(when(col("core").isNotNull(), struct("load", "core")))
    layouts = loads.groupBy("bucket").agg(
        largest_core["core"].alias("largest_core"),
        ceil(largest_core["load"]).alias("core_blocks"),
        ceil(F.sum("load") - zeroifnull(largest_core["load"])).alias("blocks"),
    )

    in_largest_core = col("core").isNotNull() & (col("core") == col("largest_core"))
    id_hash = xxhash64("text_id")
    block = when(in_largest_core, -1 - pmod(id_hash, "core_blocks")).otherwise(
        pmod(id_hash, "blocks")
    )
    start_block = when(in_largest_core, 0).otherwise(-zeroifnull("core_blocks"))
    other_block = col("other_block")
    return (
        lookup_join(members, layouts.where(col("blocks") > 0), ["bucket"])
        .join(texts.select("text_id", "signature"), "text_id")
        .withColumn("other_block", explode(sequence(start_block, col("blocks") - 1)))
        .select(
            xxhash64(
                "bucket", least(block, other_block), greatest(block, other_block)
            ).alias("tile"),
            signum(block - other_block).cast("byte").alias("side"),
            coalesce("core", bitwise_not("text_id")).alias("core"),
            *("band", "text_id", "signature"),
        )
    )


def _apply_per_tile(
    df: DataFrame, func: Callable[[pa.RecordBatch], list | None], schema: pa.Schema
) -> DataFrame:
    """Apply `func`, which returns a list of columns or None, to each tile.

    Most tiles have only two or three rows, so they are sent to Python in batches. Even expensive tiles are small in
    bytes, so the partition count is fixed rather than left to adaptive query execution.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = filter(None, map(func, iter_groups(batches, "tile")))
        while chunk := list(islice(results, _TILES_PER_BATCH)):
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*chunk)], schema=schema
            )

    sorted_df = df.repartition(get_shuffle_partitions(df), "tile").sortWithinPartitions(
        "tile", "text_id"
    )
    return sorted_df.mapInArrow(process_partition, from_arrow_schema(schema))


def _assign_clusters(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Return each text's `digest`, `first_id`, `class_id`, `n_links` and cluster representative flag (`leads_class`)."""
    texts = texts.select("text_id", "digest", "first_id", "copies")
    components = connected_components(
        links.select("text_id", "root").distinct(), "text_id", "root"
    )
    members = texts.join(components.withColumnRenamed("node", "text_id"), "text_id")
    members = materialized(
        members.join(
            links.groupBy("text_id").agg(F.sum("links").alias("links")), "text_id"
        )
    )
    representatives = members.groupBy("component").agg(
        F.min(
            struct(col("first_id").isNull().alias("unnamed"), "first_id", "digest")
        ).alias("leader")
    )
    clusters = lookup_join(members, representatives, ["component"]).select(
        "text_id", "links", "leader"
    )
    return texts.join(clusters, "text_id", "left").select(
        "digest",
        "first_id",
        coalesce("leader.first_id", "first_id").alias("class_id"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        (coalesce("leader.digest", "digest") == col("digest")).alias("leads_class"),
    )
