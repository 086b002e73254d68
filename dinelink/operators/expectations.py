"""Data quality rules. All rules for a table are evaluated in a single aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
)

from dinelink.schemas import POINT


@dataclass(frozen=True)
class MinRowsRule:
    """Check that the table has at least `rows` rows."""

    name: ClassVar[str] = "min_rows"
    column: ClassVar[None] = None
    rows: int

    def failing(self, df: DataFrame) -> Column:
        return (count("*") < self.rows).cast("long")


@dataclass(frozen=True)
class PointTypeRule:
    """Check that the column has the `POINT` data type."""

    name: ClassVar[str] = "point_type"
    column: str

    def failing(self, df: DataFrame) -> Column:
        return lit(dict(df.dtypes).get(self.column) != POINT.simpleString()).cast(
            "long"
        )


@dataclass(frozen=True)
class ValueRule:
    """Base class for rules that validate each value in a column. Nulls pass."""

    name: ClassVar[str]
    column: str

    def broken_by(self, value: Column) -> Column:
        raise NotImplementedError

    def failing(self, df: DataFrame) -> Column:
        return count_if(self.broken_by(col(self.column)))


@dataclass(frozen=True)
class LengthRule(ValueRule):
    """Check that each string's length equals `characters`."""

    name: ClassVar[str] = "length"
    characters: int

    def broken_by(self, value: Column) -> Column:
        return length(value) != self.characters


@dataclass(frozen=True)
class RangeRule(ValueRule):
    """Check that each value is between `lowest` and `highest`, inclusive."""

    name: ClassVar[str] = "between"
    lowest: float
    highest: float

    def broken_by(self, value: Column) -> Column:
        return ~value.between(self.lowest, self.highest)


Rule = MinRowsRule | PointTypeRule | ValueRule


def evaluate_rules(df: DataFrame, table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """Return one result row per rule. `failing` is the number of invalid rows, or 0 or 1 for table-level rules."""
    rule_results = [
        struct(
            lit(rule.name).alias("rule_name"),
            lit(rule.column).cast("string").alias("column_name"),
            count("*").alias("row_count"),
            rule.failing(df).alias("failing"),
        )
        for rule in rules
    ]
    return (
        df.agg(array(*rule_results).alias("outcomes"))
        .select(lit(table_name).alias("table_name"), inline("outcomes"))
        .withColumn("passed", col("failing") == 0)
    )
