import re
from collections import defaultdict
from datetime import datetime

import pytest

from dinelink.plans.opening_hours import find_venues_open_at, parse_opening_intervals
from dinelink.queries.insights import venue_opening_intervals
from dinelink.sources.scratch import materialized
from tests.support.comparing import collect_sorted_tuples
from tests.support.plans import get_plan_text
from tests.support.rows import make_df

# Maps each opening_hours string to its expected weekly intervals: (weekday, opening hour, closing hour).
WEEKLY_CASES = {
    "Mo-Tu 12:00-14:30,19:00-22:00": [
        (1, 12, 14.5),
        (1, 19, 22),
        (2, 12, 14.5),
        (2, 19, 22),
    ],
    "Sa-Mo,We 8:00-9:00": [(1, 8, 9), (3, 8, 9), (6, 8, 9), (7, 8, 9)],
    "Su 18:00-02:00": [(1, 0, 2), (7, 18, 24)],
    "Fr 18:00-00:00; Sa 20:00-26:00": [(5, 18, 24), (6, 20, 24), (7, 0, 2)],
    "24/7; Tu-Sa off": [(1, 0, 24), (7, 0, 24)],
    "Mo-We 09:00-17:00; Tu 10:00-11:00; We closed": [(1, 9, 17), (2, 10, 11)],
    "Mo-Tu 09:00-12:00, Tu 14:00-15:00": [(1, 9, 12), (2, 9, 12), (2, 14, 15)],
    'mo , TU  09:00 - 10:00 "ring; wait" ;': [(1, 9, 10), (2, 9, 10)],
    "Mo 09:00-10:00; Su,PH off": [(1, 9, 10)],
    "Mo 09:00-10:00; Dec 25 off; Tu 25:00-26:00": [(1, 9, 10)],
    "sur réservation": [],
    "closed": [],
}
SEASONAL_CASES = [
    "Th 20:00-01:00; Aug off",
    "Nov-Feb Mo 09:00-10:00",
    "Mo 09:00-10:00; week 02-3,53 Mo 11:00-12:00",
]
TEXTS = [*WEEKLY_CASES, *SEASONAL_CASES]


@pytest.fixture(scope="module")
def intervals(spark):
    venues_df = make_df(
        spark, "meta_osm_id long, opening_hours string", enumerate([*TEXTS, "", None])
    )
    return materialized(parse_opening_intervals(venues_df))


@pytest.fixture(scope="module")
def by_text(intervals):
    rows_by_text = defaultdict(list)
    for row in intervals.orderBy("weekday", "opens_minute").collect():
        rows_by_text[TEXTS[row.meta_osm_id]].append(row)
    return dict(rows_by_text)


@pytest.mark.parametrize("text", WEEKLY_CASES)
def test_weekly_intervals(by_text, text):
    hours = [
        (row.weekday, row.opens_minute / 60, row.closes_minute / 60)
        for row in by_text[text]
        if row.weekday
    ]
    assert hours == WEEKLY_CASES[text]
    assert all(row.weeks is None and row.months is None for row in by_text[text])


def test_reports_unparsed_rules_and_holiday_closures(by_text):
    unparsed_counts = {
        text: rows[0].unread_rules
        for text, rows in by_text.items()
        if rows[0].unread_rules
    }
    assert unparsed_counts == {
        "sur réservation": 1,
        "Mo 09:00-10:00; Dec 25 off; Tu 25:00-26:00": 2,
    }
    assert [text for text, rows in by_text.items() if rows[0].closed_on_holidays] == [
        "Mo 09:00-10:00; Su,PH off"
    ]


def test_parses_week_and_month_selectors(by_text):
    no_august, winter, special_weeks = (by_text[text] for text in SEASONAL_CASES)
    assert [row.months for row in no_august] == [
        [1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 12]
    ] * 2
    assert [row.months for row in winter] == [[1, 2, 11, 12]]
    assert [row.weeks for row in special_weeks] == [[1, *range(4, 53)], [2, 3, 53]]


@pytest.mark.parametrize(
    "text, moment, is_holiday, is_open",
    [
        ("Th 20:00-01:00; Aug off", "2025-08-01T00:30", False, True),
        ("Th 20:00-01:00; Aug off", "2025-08-01T01:00", False, False),
        ("Th 20:00-01:00; Aug off", "2025-08-07T21:00", False, False),
        ("Mo 09:00-10:00; Su,PH off", "2025-07-07T09:00", False, True),
        ("Mo 09:00-10:00; Su,PH off", "2025-07-14T09:00", True, False),
    ],
)
def test_find_venues_open_at(intervals, text, moment, is_holiday, is_open):
    assert (
        (TEXTS.index(text),)
        in collect_sorted_tuples(
            find_venues_open_at(intervals, datetime.fromisoformat(moment), is_holiday)
        )
    ) == is_open


def test_parses_nearly_all_osm_opening_hours(spark, test_data):
    intervals_pdf = venue_opening_intervals(spark, str(test_data / "sf0.1")).toPandas()
    assert (intervals_pdf.groupby("meta_osm_id").unread_rules.max() == 0).mean() > 0.95
    parsed_pdf = intervals_pdf.dropna(subset="weekday")
    assert (
        (0 <= parsed_pdf.opens_minute)
        & (parsed_pdf.opens_minute < parsed_pdf.closes_minute)
        & (parsed_pdf.closes_minute <= 1440)
    ).all()


def test_long_text_is_not_duplicated_across_exploded_rows(spark):
    text = "; ".join(
        f"week {week} Mo-Su 12:00-14:00,19:00-22:00" for week in range(1, 54)
    )
    intervals_df = parse_opening_intervals(
        make_df(spark, "meta_osm_id long, opening_hours string", [(1, text), (2, text)])
    )
    plan = get_plan_text(intervals_df)
    assert not re.search(r"(Input|Output) .*opening_hours#.*weekday#", plan)
    assert plan.index("Generate") < plan.index("Join")
    assert collect_sorted_tuples(
        intervals_df, "meta_osm_id", "weeks", "weekday", "opens_minute"
    ) == [
        (venue_id, [week], weekday, hour * 60)
        for venue_id in (1, 2)
        for week in range(1, 54)
        for weekday in range(1, 8)
        for hour in (12, 19)
    ]
