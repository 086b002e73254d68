"""Remove boilerplate lines shared by many documents, such as menus and license notices, using only Spark built-ins.

Only line hashes are shuffled. They are range-partitioned and sorted by hash, document and position, so a very
frequent line spans several partitions instead of skewing one task, and first occurrences are found by comparing
adjacent rows. The result is a compressed bitmap per document, small enough to store alongside the corpus and apply
at read time.

Documents are keyed by id and text: duplicate rows count once and get the same result, and null is a valid id.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    btrim,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    get,
    lag,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from dinelink.sources.scratch import materialized

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_WHITESPACE = " \t\n\v\f\r"
_KEEP_ALL_MASK = -1


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Return `doc_id`, `text_hash` and the `keep` bitmap for each document with lines to drop.

    Text is split on line feeds; null or empty text is a single empty line. Lines are normalized by trimming ASCII
    whitespace and lowercasing A-Z. If a normalized line has at least `min_length` code points and appears in at
    least `min_documents` documents, all its occurrences are dropped. With `keep_first`, the first occurrence in the
    document with the smallest id is kept.

    A bitmap has one bit per line, set if the line is kept, packed into 64-bit words least significant bit first. It
    is run-length encoded as a list of (`skipped`, `bits`): a count of all-ones words, then one literal word. Any
    remaining words are implicitly all ones.
    """
    lines = materialized(
        _range_partition_lines(materialized(_hash_lines(docs, min_length)))
    )
    partial_counts = lines.groupBy("range", "line_hash").agg(
        count_if("first_in_document").alias("documents"),
        F.min("sequence").alias("first_sequence"),
    )
    line_window = Window.partitionBy("line_hash")
    frequent_lines = partial_counts.select(
        "range",
        "line_hash",
        F.sum("documents").over(line_window).alias("documents"),
        F.min("first_sequence").over(line_window).alias("first_sequence"),
    ).filter(col("documents") >= min_documents)

    dropped_lines = lines.join(frequent_lines, ["range", "line_hash"])
    if keep_first:
        dropped_lines = dropped_lines.filter(col("sequence") != col("first_sequence"))
    return _build_bitmaps_from_dropped(dropped_lines)


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, counts: bool = False
) -> DataFrame:
    """Return every row of `docs` with dropped lines removed from `text`. Null text and other columns are unchanged.

    If `counts` is set, add `n_lines` and `n_dropped`, replacing any existing columns with those names.
    """
    join_condition = col("doc.doc_id").eqNullSafe(col("map.doc_id")) & (
        xxhash64("doc.text") == col("map.text_hash")
    )
    text = col("doc.text")
    bitmap = col("map.keep")
    updated_columns = {
        "text": when(bitmap.isNull() | text.isNull(), text).otherwise(
            _filter_text_by_bitmap(text, bitmap)
        )
    }
    if counts:
        n_dropped = aggregate(
            bitmap, lit(0), lambda acc, word: acc + bit_count(bitwise_not(word["bits"]))
        )
        updated_columns["n_lines"] = size(_split_lines(text)).cast("long")
        updated_columns["n_dropped"] = coalesce(n_dropped, lit(0)).cast("long")

    columns = {
        name: col(f"doc.`{name.replace('`', '``')}`") for name in docs.columns
    } | updated_columns
    joined = docs.alias("doc").join(bitmaps.alias("map"), join_condition, "left")
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def _split_lines(text: Column | str) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    keyed_docs = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    lines = keyed_docs.select(
        *_DOCUMENT_KEY, posexplode(_split_lines("text")).alias("position", "line")
    )
    stripped = btrim("line", lit(_WHITESPACE))
    line_hash = unhex(md5(translate(stripped, ascii_uppercase, ascii_lowercase)))
    return lines.filter(length(stripped) >= min_length).select(
        line_hash.alias("line_hash"), *_DOCUMENT_KEY, "position"
    )


def _range_partition_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate line rows and add the partition id (`range`), a `sequence` in sort order, and `first_in_document`.

    The window reuses the range partitioning and sort order, so it needs no extra shuffle or sort.
    """
    occurrence_window = Window.partitionBy("line_hash", *_DOCUMENT_KEY).orderBy(
        "position"
    )
    return (
        lines.repartitionByRange("line_hash", *_DOCUMENT_KEY)
        .sortWithinPartitions("line_hash", *_DOCUMENT_KEY, "position")
        .withColumn("previous", lag("position").over(occurrence_window))
        .filter(~col("previous").eqNullSafe(col("position")))
        .select(
            *lines.columns,
            spark_partition_id().alias("range"),
            monotonically_increasing_id().alias("sequence"),
            col("previous").isNull().alias("first_in_document"),
        )
    )


def _build_bitmaps_from_dropped(dropped_lines: DataFrame) -> DataFrame:
    words = dropped_lines.groupBy(
        *_DOCUMENT_KEY, shiftright("position", 6).alias("number")
    ).agg(bitwise_not(bit_or(expr("shiftleft(1L, position % 64)"))).alias("bits"))
    words_by_doc = words.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(collect_list(struct("number", "bits"))).alias("words")
    )

    def encode_run(word: Column, index: Column) -> Column:
        run_start = coalesce(get("words", index - 1)["number"] + 1, lit(0))
        return struct(
            (word["number"] - run_start).alias("skipped"), word["bits"].alias("bits")
        )

    return words_by_doc.select(
        *_DOCUMENT_KEY, transform("words", encode_run).alias("keep")
    )


def _filter_text_by_bitmap(text: Column, bitmap: Column) -> Column:
    all_ones = lit(_KEEP_ALL_MASK).cast("long")
    runs = transform(
        bitmap,
        lambda run: array_append(array_repeat(all_ones, run["skipped"]), run["bits"]),
    )

    def filter_lines(words: Column) -> Column:
        def is_kept(_: Column, position: Column) -> Column:
            return (
                bit_get(
                    coalesce(get(words, shiftright(position, 6)), all_ones),
                    position % 64,
                )
                == 1
            )

        return F.filter(_split_lines(text), is_kept)

    # Pass the bitmap as a lambda argument so it is decoded once per document rather than once per line.
    return array_join(transform(array(flatten(runs)), filter_lines)[0], "\n")
