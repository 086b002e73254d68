"""Check that results stay correct when some shuffle output is lost and recomputed, as after an executor failure."""

from pathlib import Path

import pytest

from dinelink.queries import all_queries, sql
from tests.support.awkward_tables import generate_edge_case_tables
from tests.support.comparing import assert_same_rows, connect_duckdb
from tests.support.losses import run_with_shuffle_loss
from tests.support.rows import write_tables


@pytest.mark.parametrize("name", ["nearby_pairs", "matched_restaurants"])
def test_shuffle_loss_does_not_drop_or_duplicate_salted_rows(
    spark, tmp_path, tiny_slices, name
):
    folder = write_tables(tmp_path, generate_edge_case_tables(seed=6))
    _, recomputed = run_with_shuffle_loss(
        spark, lambda: all_queries()[name](spark, folder), min_lost=9
    )
    assert_same_rows(
        recomputed,
        connect_duckdb(Path(folder)).sql(sql.statement(name)).to_arrow_table(),
    )
