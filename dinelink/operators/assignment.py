"""Greedy one-to-one matching: in rank order, select each link whose endpoints are both unmatched.

The algorithm alternates between two exact steps. The first uses an aggregation to find links that rank best at both
endpoints, which are always selected. This resolves most links, but only one per iteration along a chain. The second
splits the remaining links into small connected components, which tasks scan in rank order.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from dinelink.operators.components import connected_components
from dinelink.operators.frames import union_by_name
from dinelink.operators.salting import lookup_join, with_group_totals
from dinelink.session import register_module_by_value
from dinelink.sources.scratch import materialized

register_module_by_value(__name__)

EDGES_PER_PASS = 200_000


def greedy_matching(
    links: DataFrame,
    left: str,
    right: str,
    order: Sequence[Column | str],
    links_per_walk: int = EDGES_PER_PASS,
) -> DataFrame:
    """Return the links selected by greedy matching, prioritized by ascending `order`, then `left`, then `right`.

    Endpoints must be non-null and each (`left`, `right`) pair must be unique.
    """
    edge_cols = {
        "_left": col(left),
        "_right": col(right),
        "_rank": struct(*order, left, right),
    }
    remaining_links = materialized(links.withColumns(edge_cols))
    matches = []
    for step in cycle(
        [
            _find_mutual_best_edges,
            partial(_match_components, links_per_walk=links_per_walk),
        ]
    ):
        matches.append(materialized(step(remaining_links)))
        remaining_links = materialized(
            _filter_unmatched_edges(remaining_links, matches[-1])
        )
        if remaining_links.isEmpty():
            break
    return union_by_name(matches).select(*links.columns)


def _find_mutual_best_edges(links: DataFrame) -> DataFrame:
    best_per_left = links.groupBy("_left").agg(
        min_by(struct(*links.columns), "_rank").alias("link")
    )
    best_per_right = links.groupBy("_right").agg(
        min_by("_left", "_rank").alias("_left")
    )
    return best_per_left.select("link.*").join(
        best_per_right, ["_left", "_right"], "left_semi"
    )


def _filter_unmatched_edges(links: DataFrame, matches: DataFrame) -> DataFrame:
    left_unmatched = lookup_join(links, matches.select("_left"), ["_left"], "left_anti")
    return lookup_join(
        left_unmatched,
        matches.select("_right"),
        ["_right"],
        "left_anti",
        key_source=links,
    )


def _match_components(links: DataFrame, links_per_walk: int) -> DataFrame:
    """Match greedily within each connected component, limiting large ones to about their top `links_per_walk` links.

    Whether a link is selected depends only on better-ranked links, so the rest can be deferred to the next iteration.
    To avoid a sort, the cutoff is the best rank in a hash-based sample of one in `links_per_walk` links.
    """
    left_node, right_node = (
        concat(lit(side), col(side).cast("string")) for side in ("_left", "_right")
    )
    components = connected_components(links, left_node, right_node).toDF(
        "_node", "_group"
    )
    component_links = materialized(
        lookup_join(links.withColumn("_node", left_node), components, ["_node"])
    )

    is_sampled = pmod(xxhash64("_left", "_right"), lit(links_per_walk)) == 0
    cutoff_rank = when(
        count("*") > links_per_walk, F.min(when(is_sampled, col("_rank")))
    )
    candidates = (
        with_group_totals(component_links, ["_group"], _stop=cutoff_rank)
        .filter(col("_stop").isNull() | (col("_rank") <= col("_stop")))
        .select("_group", *links.columns)
    )
    sorted_candidates = candidates.repartition("_group").sortWithinPartitions(
        "_group", "_rank"
    )
    return sorted_candidates.mapInArrow(_select_edges_greedily, candidates.schema).drop(
        "_group"
    )


def _select_edges_greedily(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_component = None
    matched_left = set()
    matched_right = set()
    for batch in batches:
        is_selected = []
        for component, left, right in zip(
            *(batch[name].to_pylist() for name in ("_group", "_left", "_right"))
        ):
            if component != current_component:
                current_component = component
                matched_left = set()
                matched_right = set()
            is_selected.append(left not in matched_left and right not in matched_right)
            if is_selected[-1]:
                matched_left.add(left)
                matched_right.add(right)
        yield batch.filter(pa.array(is_selected, pa.bool_()))
