"""Parse OSM opening hours, such as 'Tu-Sa 12:00-14:00,19:00-01:00; Aug off', into weekly intervals.

Each string is a list of rules. A rule has optional weeks or months, then optional weekdays, then times or 'off'.
A later rule overrides earlier ones on the days it covers, unless it is appended with a comma. Unsupported syntax
(single dates, 'sunset', free text) is counted in `unread_rules` and never interpreted.

Sets of weekdays, weeks and months are stored as bitmasks, with bit 0 for the first.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode_outer,
    find_in_set,
    flatten,
    getbit,
    inline_outer,
    least,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    unhex,
    when,
)

from dinelink.functions.text import fold_case_and_accents
from dinelink.operators.salting import lookup_join
from dinelink.session import get_shuffle_partitions
from dinelink.sources.scratch import materialized

WEEKDAYS = "mo tu we th fr sa su".split()
MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
WEEKS = [str(number) for number in range(1, 54)]
MINUTES_PER_DAY = 24 * 60


def _range_list_pattern(item_pattern: str) -> str:
    range_pattern = f"(?:{item_pattern})(?:-(?:{item_pattern}))?"
    return f"{range_pattern}(?:,{range_pattern})*+"


_TIME_SPAN_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]\d-(?:[0-3]?\d|4[0-7]):[0-5]\d\+?"
_RULE_PATTERN = (
    rf"\A(,?) ?(?:week ({_range_list_pattern('5[0-3]|[1-4][0-9]|0?[1-9]')})\b|({_range_list_pattern('|'.join(MONTHS))})\b)?:? ?"
    rf"((?:(?:{_range_list_pattern('|'.join(WEEKDAYS))}|ph)\b,?)*+):? ?"
    rf"({_TIME_SPAN_PATTERN}(?:,{_TIME_SPAN_PATTERN})*+|24/7|open|off|closed)\z"
)
_RULE_GROUP_NAMES = ("comma", "weeks", "months", "days", "times")
_RULE_SEPARATOR = r" ?; ?|(?<=:\d\d|off|closed)(?=,[a-z])"


def parse_opening_intervals(venues: DataFrame) -> DataFrame:
    """Return the weekly intervals of each venue that has `opening_hours`, parsing each distinct string once.

    An interval falls on one `weekday` (1 is Monday) and runs from `opens_minute` (inclusive) to `closes_minute`
    (exclusive). It applies in the listed ISO `weeks` and `months`, where null means all. Hours past midnight become
    an interval on the next weekday flagged `after_midnight`, which keeps the previous day's weeks and months.
    A venue with no intervals keeps one row of nulls; `unread_rules` distinguishes closed from unparseable.
    """
    venues = materialized(
        venues.filter(col("opening_hours") != "").select("meta_osm_id", "opening_hours")
    )
    # A long string yields hundreds of rules and intervals. Key them by hash to avoid repeating it on every row.
    venues = venues.withColumn("text_key", unhex(sha2("opening_hours", 256)))
    distinct_hours = (
        venues.select("text_key", "opening_hours")
        .distinct()
        .repartition(get_shuffle_partitions(venues), "text_key")
    )
    calendar_columns = {
        name: when(
            col(name) != _full_mask(items), _mask_to_numbers(col(name), len(items))
        )
        for name, items in (("weeks", WEEKS), ("months", MONTHS))
    }
    return (
        lookup_join(
            venues.drop("opening_hours"),
            _parse_text_intervals(distinct_hours),
            ["text_key"],
        )
        .select(
            "meta_osm_id",
            inline_outer("intervals"),
            "closed_on_holidays",
            "unread_rules",
        )
        .withColumns(calendar_columns)
    )


def find_venues_open_at(
    intervals: DataFrame, local_time: datetime, is_holiday: bool = False
) -> DataFrame:
    """Return the distinct venues open at the given venue-local time, using `parse_opening_intervals` output."""

    def applies_on(day: datetime) -> Column:
        in_week = array_contains("weeks", day.isocalendar().week)
        return ~(
            in_week.eqNullSafe(False)
            | array_contains("months", day.month).eqNullSafe(False)
        )

    minute_of_day = local_time.hour * 60 + local_time.minute
    is_open = (
        (col("weekday") == local_time.isoweekday())
        & (col("opens_minute") <= minute_of_day)
        & (col("closes_minute") > minute_of_day)
        & when(
            col("after_midnight"), applies_on(local_time - timedelta(days=1))
        ).otherwise(applies_on(local_time))
        & ~(lit(is_holiday) & col("closed_on_holidays") & ~col("after_midnight"))
    )
    return intervals.filter(is_open).select("meta_osm_id").distinct()


def _parse_text_intervals(distinct_hours: DataFrame) -> DataFrame:
    """Return one row per `text_key` with an array of `intervals`, keeping weeks and months as bitmasks."""
    all_weeks = _full_mask(WEEKS)
    all_months = _full_mask(MONTHS)
    weeks = col("weeks")
    months = col("months")
    is_override = col("comma") == ""
    later_rules = Window.partitionBy("text_key", "weekday").orderBy(desc("position"))
    later_rules = later_rules.rowsBetween(Window.unboundedPreceding, -1)

    def clear_overridden_bits(mask: Column, other_mask_is_full: Column) -> Column:
        overridden_bits = bit_or(when(is_override & other_mask_is_full, mask)).over(
            later_rules
        )
        return mask.bitwiseAND(bitwise_not(coalesce(overridden_bits, lit(0))))

    is_active = (weeks != 0) & (months != 0) & col("weekday").isNotNull()
    return (
        _parse_rules(distinct_hours)
        .withColumn(
            "weekday", explode_outer(_mask_to_numbers(col("weekdays"), len(WEEKDAYS)))
        )
        .withColumns(
            {
                "weeks": clear_overridden_bits(weeks, months == all_months),
                "months": clear_overridden_bits(months, weeks == all_weeks),
            }
        )
        .groupBy("text_key")
        .agg(
            array_distinct(
                flatten(collect_list(when(is_active, _build_weekday_intervals())))
            ).alias("intervals"),
            max_by(
                size("spans") == 0, when(col("names_holidays"), col("position"))
            ).alias("holidays_off"),
            size(collect_set(when(col("spans").isNull(), col("position")))).alias(
                "unread_rules"
            ),
        )
        .select(
            "text_key",
            "intervals",
            col("holidays_off").eqNullSafe(True).alias("closed_on_holidays"),
            "unread_rules",
        )
    )


def _parse_rules(distinct_hours: DataFrame) -> DataFrame:
    """Return one row per rule. `spans` is empty for closures; `spans` and `weekdays` are null if parsing fails."""
    cleaned = regexp_replace(
        fold_case_and_accents("opening_hours"), r'(?U)(?:\s|"[^"]*")++', " "
    )
    text = trim(regexp_replace(cleaned, " ?([,-]) ?", "$1"))
    times, days = col("times"), col("days")
    spans = (
        when(times.isin("off", "closed"), array())
        .when(times.isin("24/7", "open"), array(lit("0:00-24:00")))
        .when(times != "", split(times, ","))
    )
    return (
        distinct_hours.select(
            "text_key",
            posexplode(split(text, _RULE_SEPARATOR)).alias("position", "rule"),
        )
        .filter((col("rule") != "") | (col("position") == 0))
        .withColumns(
            {
                name: regexp_extract("rule", _RULE_PATTERN, index)
                for index, name in enumerate(_RULE_GROUP_NAMES, 1)
            }
        )
        .select(
            "text_key",
            "position",
            "comma",
            _ranges_to_mask(regexp_replace("weeks", r"\b0", ""), WEEKS).alias("weeks"),
            _ranges_to_mask(col("months"), MONTHS).alias("months"),
            when(times != "", _ranges_to_mask(days, WEEKDAYS)).alias("weekdays"),
            days.contains("ph").alias("names_holidays"),
            spans.alias("spans"),
        )
    )


def _build_weekday_intervals() -> Column:
    """Build a rule's intervals for one weekday, splitting each span at midnight."""

    def build_interval(
        weekday: Column, opens: Column, closes: Column, after_midnight: bool
    ) -> Column:
        times = [opens.alias("opens_minute"), closes.alias("closes_minute")]
        fields = [
            weekday.alias("weekday"),
            *times,
            lit(after_midnight).alias("after_midnight"),
            "weeks",
            "months",
        ]
        return when(opens < closes, struct(*fields))

    def split_at_midnight(time_parts: Column) -> Column:
        opens = time_parts[0] * 60 + time_parts[1]
        closes = time_parts[2] * 60 + time_parts[3]
        closes = when(closes <= opens, closes + MINUTES_PER_DAY).otherwise(closes)
        return array(
            build_interval(
                col("weekday"), opens, least(closes, lit(MINUTES_PER_DAY)), False
            ),
            build_interval(
                col("weekday") % len(WEEKDAYS) + 1,
                lit(0),
                closes - MINUTES_PER_DAY,
                True,
            ),
        )

    parsed_spans = transform(
        "spans",
        lambda span: regexp_extract_all(span, lit(r"\d+"), 0).cast("array<int>"),
    )
    return array_compact(flatten(transform(parsed_spans, split_at_midnight)))


def _full_mask(items: list[str]) -> int:
    return 2 ** len(items) - 1


def _ranges_to_mask(ranges: Column, items: list[str]) -> Column:
    """Convert ranges such as 'mo,th-sa' or 'nov-feb' to a bitmask over `items`. An empty string selects all."""

    def add_range(acc: Column, span: Column) -> Column:
        first, last = (
            find_in_set(substring_index(span, "-", side), lit(",".join(items)))
            for side in (1, -1)
        )
        range_mask = F.pow(2, last).cast("long") - F.pow(2, first - 1).cast("long")
        wrapped_mask = when(first > last, range_mask + _full_mask(items)).otherwise(
            range_mask
        )
        return when(first > 0, acc.bitwiseOR(wrapped_mask)).otherwise(acc)

    mask = aggregate(split(ranges, ","), lit(0).cast("long"), add_range)
    return when(ranges == "", _full_mask(items)).otherwise(mask)


def _mask_to_numbers(mask: Column, num_bits: int) -> Column:
    return F.filter(
        sequence(lit(1), lit(num_bits)), lambda number: getbit(mask, number - 1) == 1
    )
