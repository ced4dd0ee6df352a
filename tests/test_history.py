"""Tests for SCD Type 2 dimension versions and as-of joins."""

from datetime import date, datetime

from starwright.operators.history import build_daily_versions, join_version_as_of
from starwright.plans.history import students_as_of_delivery
from tests.support import make_df, collect_rows

CHANGES = [
    ("a", datetime(2016, 1, 1, 9), 7, 1.0),
    ("a", datetime(2016, 1, 1, 18), 2, 2.0),
    ("a", datetime(2016, 1, 1, 18), 2, 2.0),
    ("a", datetime(2016, 1, 3), 3, 2.0),
    ("a", datetime(2016, 1, 5), 4, 9.0),
    ("a", datetime(2016, 1, 5), 5, None),
    ("a", datetime(2016, 1, 6), 6, float("nan")),
    ("a", datetime(2016, 1, 8), 1, 2.0),
    ("b", datetime(2016, 1, 4), 8, None),
    (None, datetime(2016, 1, 1), 9, 3.0),
]


def january_date(day):
    return date(2016, 1, day)


def versions(spark):
    changes_df = make_df(
        spark, CHANGES, "name string, time timestamp_ntz, id long, figure double"
    )
    return build_daily_versions(changes_df, "name", ["figure"], "time", "id")


def test_new_version_starts_only_when_end_of_day_state_changes(spark):
    assert collect_rows(versions(spark)) == [
        ("a", january_date(1), january_date(5), 2, 2.0),
        ("a", january_date(5), january_date(8), 5, None),
        ("a", january_date(8), None, 1, 2.0),
        ("b", january_date(4), None, 8, None),
    ]


def test_version_is_valid_from_start_date_until_next_version(spark):
    lookup_keys = [("a", january_date(n)) for n in (1, 4, 5, 7, 9)] + [
        ("b", january_date(3)),
        ("c", january_date(9)),
        (None, january_date(9)),
    ]
    joined_df = join_version_as_of(
        make_df(spark, lookup_keys, "name string, day date"),
        versions(spark),
        "name",
        "day",
    )
    version_by_key = {
        (name, as_of_date): version
        for name, as_of_date, version in collect_rows(joined_df["name", "day", "id"])
    }
    assert joined_df.count() == len(lookup_keys)
    assert [version_by_key[key] for key in lookup_keys] == [
        2,
        2,
        5,
        5,
        1,
        None,
        None,
        None,
    ]


def test_status_distinguishes_unknown_country_from_not_yet_revised(spark, awkward_dir):
    rows = collect_rows(
        students_as_of_delivery(spark, awkward_dir)[
            "country_name", "status", "valid_from"
        ]
    )
    statuses = {
        (name, status, valid_from is not None) for name, status, valid_from in rows
    }
    assert {row for row in statuses if row[0] in ("Atlantis", "Norland ")} == {
        ("Atlantis", "not_in_feed", False),
        ("Norland ", "not_yet_revised", False),
        ("Norland ", "revised", True),
    }
