"""Ready-made queries over a folder with documents.parquet, embeddings.parquet and pages.parquet."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from dinelink.llm import (
    bpe,
    jaccard_join,
    language_id,
    line_dedup,
    lm_scoring,
    mixing,
    permutation_index,
    secret_scan,
    warc,
)
from dinelink.sources.files import Folder
from dinelink.sources.scratch import scratch_path

# The default mix: weights assigned cyclically to the sources, and the mix size relative to the corpus.
MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), pack_ids=True
    ).select(
        "doc_id",
        (length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts by kind and a digest of the pattern-matched spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERN_KINDS),
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        count_spans("random"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, including repeats."""
    mix_df = mixing.mix(
        read_table(spark, data_dir, "documents"), MIX_WEIGHTS, MIX_SHARE
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, make the archives seekable, and read back a summary of each record.

    For a response, size and digest are computed from the payload. A revisit has no payload, so they come from its
    headers, which describe the payload of the page it refers to.
    """
    archives = warc.write_pages(
        read_table(spark, data_dir, "pages"),
        Folder(spark, scratch_path(spark, "archives")),
    )
    seekable_archives = warc.normalise(
        archives, Folder(spark, scratch_path(spark, "seekable-archives"))
    )
    fields = col("fields")
    is_response = fields["warc-type"] == "response"
    declared_length = col("http_fields")["content-length"].cast("long")
    declared_digest = substring_index(fields["warc-payload-digest"], ":", -1)
    return warc.read_records(warc.read_index(seekable_archives)).select(
        fields["page-id"].cast("long").alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(declared_length)
        .alias("payload_bytes"),
        when(is_response, sha2("payload", 256))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents and return per-document line counts and a digest of the kept text."""
    docs = read_table(spark, data_dir, "documents")
    cleaned_docs = line_dedup.apply_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs), counts=True
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return cleaned_docs.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every vector whose id is divisible by 100, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return permutation_index.build_index(vectors).search(
        vectors.filter(col("vec_id") % 100 == 0)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on six sevenths of the corpus."""
    return lm_scoring.score_documents(
        read_table(spark, data_dir, "documents"), _is_held_out(folds=7)
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(folds=4)
    )
    model = language_id.train(docs.filter(~col("held_out")))
    return docs.withColumn("predicted", model.predict("text")).select(
        "doc_id", "held_out", "predicted.*"
    )


def _is_held_out(folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)
