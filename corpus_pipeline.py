"""Convert raw documents to token IDs: filter by language, deduplicate lines and documents, mix sources, and tokenize.

Each stage takes a session, the previous stage's output, and the data directory. All stages except the last preserve
the input columns. The stages wrap operators from `dinelink.llm`, whose docstrings describe how nulls, duplicate rows
and ties are handled. Empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from dinelink.llm import bpe, jaccard_join, language_id, line_dedup, mixing
from dinelink.llm.queries import MIX_SHARE, MIX_WEIGHTS, read_table
from dinelink.session import build_session
from dinelink.sources.scratch import materialized, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled documents, then drop documents with no letters or a low score."""
    return language_id.filter_by_language_score(docs, language_id.train(docs))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, update `n_chars`, and drop documents left blank."""
    deduplicated_df = line_dedup.apply_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs)
    )
    return deduplicated_df.filter(col("text").rlike(r"\S")).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents with the default mixture weights, so each appears zero, one or two times."""
    return mixing.resample_documents(docs, mixing.mix(docs, MIX_WEIGHTS, MIX_SHARE))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token IDs and flag whether they decode back to the original text."""
    is_lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    n_tokens = size("token_ids").cast("long")
    return bpe.round_trip(docs).select(
        "doc_id",
        "lang",
        "source",
        n_tokens.alias("n_tokens"),
        "token_ids",
        is_lossless.alias("lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to documents.parquet, writing each result as Parquet under `spark.checkpoint.dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the token ids")
    options = parser.parse_args(argv)
    with scratch_scope(spark := build_session("corpus-pipeline")):
        run(spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
