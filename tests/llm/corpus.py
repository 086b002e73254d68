"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.rows import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    bucket copies count decoded digest doc held_out id ids keep line map mix n_links n_lines payload pattern
    permutation position rank refers_to row score secrets size text_hash text_id tile token_ids with.dot
""".split()


def documents(spark: SparkSession, rows: Iterable[tuple | dict]) -> DataFrame:
    """Build a documents DataFrame from rows of id and text, optionally followed by language and source."""
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("own") for name in CONFLICTING_COLUMN_NAMES})


def generate_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def shingles(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def run_duckdb_query(query: str, **tables: DataFrame) -> pa.Table:
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return connection.sql(query).to_arrow_table()
