"""Approximate nearest neighbour search using a permutation index.

Nearby vectors rank a set of pivots in a similar order by distance. Each vector is represented by its nearest pivots,
in order, and is added to each pivot's posting list along with that pivot's position. A search scans the posting lists
of the query's nearest pivots, ranks candidates by Spearman's footrule, and reranks the top ones by exact distance.

Vectors with the same nearest pivot form a cell. Cells are ordered so that nearby ones are adjacent, then split into
equal-sized shards, so a large cell spans several shards. A query is routed only to the shards holding its nearest
cells. The number of cells to probe is calibrated against brute force: few for clustered vectors, most of them
otherwise. One task searches a shard for a bounded block of queries and emits only k rows per query.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from dinelink.llm.batches import counts_to_offsets, concat_ranges
from dinelink.llm.pivots import (
    NEIGHBOURS_SCHEMA,
    NEAR_CELLS_SCHEMA,
    IndexShard,
    order_by_nearest_neighbour,
    nearest_cells,
    iter_pivot_permutations,
    sample_farthest_points,
)
from dinelink.operators.salting import lookup_join
from dinelink.session import get_shuffle_partitions
from dinelink.sources.scratch import materialized

SAMPLE_PER_PIVOT = 4


@dataclass(frozen=True)
class PermutationIndex:
    """A vector index whose `entries` have `vec_id`, `embedding` and `permutation` (indices of the nearest `pivots`).

    `cell_sizes` holds, for each pivot, the number of entries whose permutation starts with it.
    """

    pivots: np.ndarray
    prefix_length: int
    entries: DataFrame
    cell_sizes: np.ndarray

    @property
    def size(self) -> int:
        return int(self.cell_sizes.sum())

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        probes: int | None = None,
        first_rerank: int = 200,
        vectors_per_shard: int = 8192,
        queries_per_block: int = 4096,
    ) -> DataFrame:
        """Return each query's approximate `k` nearest neighbours: `query_id`, 1-based `rank`, `vec_id` and `score`.

        The score is the Euclidean distance in double precision; ties go to the smaller id. `queries` are validated
        and deduplicated as in `build_index`, and a query never matches the vector with its own id.

        Each query probes the cells of its `probes` nearest pivots (default: `probes_needed`), plus further cells
        until it has `k` candidates. In each shard, the top `first_rerank` candidates by footrule are reranked by
        exact distance. The rerank depth then doubles until a doubling leaves the top `k` unchanged.
        """
        num_shards = max(math.ceil(self.size / vectors_per_shard), 1)
        shard_size = max(math.ceil(self.size / num_shards), 1)
        if probes is None:
            # With a single shard, the probe count has no effect on the search.
            probes = self.probes_needed(queries, k) if num_shards > 1 else 1
        query_entries = _build_index_entries(queries, self.pivots, self.prefix_length)
        query_entries = materialized(
            self._with_shards_to_visit(query_entries, probes, k, shard_size)
        )
        routed_queries = query_entries.withColumn("shard", explode("shards")).drop(
            "shards"
        )
        sharded_entries = self.entries.withColumn("shard", self._own_shard(shard_size))

        candidates = _search_shards(
            sharded_entries,
            routed_queries,
            queries_per_block,
            len(self.pivots),
            k,
            max(first_rerank, k),
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= k)

    def exact_search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Run `search` exhaustively over all vectors, giving the ground truth for `compute_recall`."""
        return self.search(queries, k, probes=len(self.pivots), first_rerank=self.size)

    def probes_needed(
        self,
        queries: DataFrame,
        k: int = 10,
        coverage: float = 0.98,
        sample_size: int = 128,
    ) -> int:
        """Estimate the minimum probe count that covers a `coverage` fraction of the true `k` nearest neighbours.

        Uses a deterministic sample of at most `sample_size` queries, which is collected to the driver and then
        compared with all vectors without shuffling them.
        """
        sample = (
            _deduplicate_vectors(queries, self.pivots)
            .orderBy(xxhash64("vec_id"))
            .limit(sample_size)
            .toArrow()
        )
        if not sample.num_rows or self.size <= k:
            return 1
        with_cells = self.entries.select(
            "vec_id", "embedding", _cell_id().alias("cell")
        )
        candidates = with_cells.mapInArrow(
            partial(nearest_cells, sample, k), from_arrow_schema(NEAR_CELLS_SCHEMA)
        )
        rank = row_number().over(
            Window.partitionBy("query").orderBy("squared_distance", "cell")
        )
        neighbours = (
            candidates.withColumn("rank", rank).where(col("rank") <= k).toArrow()
        )

        cell_ranks = np.argsort(
            np.concatenate(
                [
                    *iter_pivot_permutations(
                        self.pivots, sample["embedding"].combine_chunks()
                    )
                ]
            )
        )
        required_probes = (
            cell_ranks[neighbours["query"].to_numpy(), neighbours["cell"].to_numpy()]
            + 1
        )
        return int(np.quantile(required_probes, coverage, method="higher"))

    def _own_shard(self, vectors_per_shard: int) -> Column:
        """Return an entry's shard id. Its offset within its cell is a hash of its id, so dense clusters cause no skew."""
        cell_offsets = from_json(
            lit(str(counts_to_offsets(self.cell_sizes).tolist())), "array<long>"
        )
        start = get(cell_offsets, _cell_id())
        end = get(cell_offsets, _cell_id() + 1)
        return floor(
            (start + pmod(xxhash64("vec_id"), end - start)) / vectors_per_shard
        )

    def _with_shards_to_visit(
        self, queries: DataFrame, probes: int, k: int, vectors_per_shard: int
    ) -> DataFrame:
        cell_sizes = self.cell_sizes
        cell_offsets = counts_to_offsets(self.cell_sizes)
        first_shards = cell_offsets[:-1] // vectors_per_shard
        shard_counts = np.where(
            cell_sizes > 0,
            (cell_offsets[1:] - 1) // vectors_per_shard - first_shards + 1,
            0,
        )
        broadcast_pivots = queries.sparkSession.sparkContext.broadcast(self.pivots)

        def select_shards(permutation: np.ndarray) -> np.ndarray:
            cells = permutation[
                : max(
                    probes,
                    np.searchsorted(np.cumsum(cell_sizes[permutation]), k, "right") + 1,
                )
            ]
            return np.unique(concat_ranges(first_shards[cells], shard_counts[cells]))

        @arrow_udf("array<long>")
        def route_to_shards(embeddings: pa.Array) -> pa.Array:
            permutations = chain.from_iterable(
                iter_pivot_permutations(broadcast_pivots.value, embeddings)
            )
            return pa.array(map(select_shards, permutations), pa.list_(pa.int64()))

        return queries.withColumn("shards", route_to_shards("embedding"))


def build_index(
    vectors: DataFrame, pivots: int = 1024, prefix_length: int = 128, seed: int = 0
) -> PermutationIndex:
    """Build a permutation index from the `vec_id` and `embedding` of every valid row.

    Pivots are selected from a seeded sample of at most `SAMPLE_PER_PIVOT` rows per pivot, collected to the driver.
    A row is skipped if its id or vector is null, or if the vector is zero, has a null or non-finite component, or
    does not have the most common dimension. For duplicate ids, the smallest vector is kept. Other columns are ignored.
    """
    if not 0 < pivots <= np.iinfo(np.int16).max:
        raise ValueError("the number of pivots must be from 1 to 32767")
    pivot_vectors = order_by_nearest_neighbour(
        sample_farthest_points(
            _sample_vectors(vectors, pivots * SAMPLE_PER_PIVOT, seed), pivots
        )
    )
    prefix_length = min(prefix_length, len(pivot_vectors))
    entries = materialized(_build_index_entries(vectors, pivot_vectors, prefix_length))
    cell_counts = entries.groupBy(_cell_id().alias("cell")).count().toArrow()
    cell_sizes = np.zeros(len(pivot_vectors), np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return PermutationIndex(pivot_vectors, prefix_length, entries, cell_sizes)


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` neighbours present in `retrieved`, or 1 if `exact` is empty."""
    exact_count = exact.count()
    return (
        exact.join(retrieved, ["query_id", "vec_id"], "left_semi").count() / exact_count
        if exact_count
        else 1.0
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    non_null_vectors = vectors.select(col("vec_id").cast("long"), "embedding").dropna()
    return non_null_vectors.where(
        is_finite & exists("embedding", lambda value: value != 0)
    )


def _sample_vectors(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """Sample at most `count` valid vectors of the most common dimension."""
    valid_vectors = _filter_valid_vectors(vectors)
    length_counts = valid_vectors.groupBy(F.size("embedding").alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), "length").first()
    dimensions = most_common["length"] if most_common else 1
    sample = (
        valid_vectors.where(F.size("embedding") == dimensions)
        .orderBy(xxhash64(lit(seed), "vec_id"), "embedding")
        .limit(count)
        .toArrow()
    )
    return (
        sample["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, dimensions)
    )


def _deduplicate_vectors(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Return one valid vector per id, keeping only those with the same dimension as the pivots."""
    valid_vectors = (
        _filter_valid_vectors(vectors)
        .where(F.size("embedding") == pivots.shape[1])
        .where(lit(len(pivots) > 0))
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _build_index_entries(
    vectors: DataFrame, pivots: np.ndarray, prefix_length: int
) -> DataFrame:
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)

    @arrow_udf("array<smallint>")
    def find_nearest_pivots(embeddings: pa.Array) -> pa.Array:
        prefixes = [
            chunk[:, :prefix_length].astype(np.int16)
            for chunk in iter_pivot_permutations(broadcast_pivots.value, embeddings)
        ]
        offsets = np.arange(len(embeddings) + 1) * prefix_length
        return pa.ListArray.from_arrays(offsets, np.concatenate(prefixes).ravel())

    return _deduplicate_vectors(vectors, pivots).withColumn(
        "permutation", find_nearest_pivots("embedding")
    )


def _cell_id() -> Column:
    return get("permutation", 0).cast("int")


def _search_shards(
    entries: DataFrame,
    routed_queries: DataFrame,
    queries_per_block: int,
    pivot_count: int,
    k: int,
    first_rerank: int,
) -> DataFrame:
    """Find the `k` nearest `entries` in each `shard` for every query routed to it."""
    block_counts = routed_queries.groupBy("shard").agg(
        ceil(F.count("*") / queries_per_block).alias("blocks")
    )
    num_partitions = get_shuffle_partitions(entries)

    def group_by_tile(df: DataFrame, block: Column) -> GroupedData:
        """Group by (shard, block) tile, partitioning round-robin because hashing so few keys would cause skew."""
        with_blocks = lookup_join(df, block_counts, ["shard"]).withColumn(
            "block", block
        )
        partition_id = (
            (col("shard") * col("blocks") + col("block")) % num_partitions
        ).cast("int")
        partitioned = (
            with_blocks.withColumn("task", partition_id)
            .drop("blocks")
            .repartitionById(num_partitions, "task")
        )
        return partitioned.groupBy("task", "shard", "block")

    def search_tile(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not shard.num_rows or not query_block.num_rows:
            return NEIGHBOURS_SCHEMA.empty_table()
        return IndexShard(shard, pivot_count).search(query_block, k, first_rerank)

    all_block_ids = explode(sequence(lit(0), col("blocks") - 1))
    query_block_id = pmod(xxhash64("vec_id"), "blocks")
    tiles = group_by_tile(entries, all_block_ids).cogroup(
        group_by_tile(routed_queries, query_block_id)
    )
    return tiles.applyInArrow(search_tile, from_arrow_schema(NEIGHBOURS_SCHEMA))
