"""Checks of the star schema and the days on which films pay off, on hand-built rows."""

import datetime as dt

from tessera.plans.audit import audit_summary, check_viewings, failed_checks
from tessera.plans.payoff import film_payoff_dates
from tests import builders as B


def test_failing_viewings_are_named_with_each_check(spark):
    start = B.T0
    viewings = B.viewings(spark, [
        {}, {},  # the second is one second longer than the film
        {"title_id": 7, "member_id": 7, "location_id": 7},
        {"start_date_id": "2026-01-05", "start_hour_id": "9", "ingested_at": start - dt.timedelta(seconds=1)},
        {"title_id": None, "member_id": None, "location_id": None, "seconds": float("nan")},
        {"member_id": 2},
    ]).replace({3600.0: 6000.0}, subset="seconds")
    longer = B.viewings(spark, [{"viewing_id": 2, "seconds": 6001.0}])
    viewings = viewings.filter("viewing_id <> 2").unionAll(longer)
    members = B.members(spark, [{}, {"joined_on": dt.date(2026, 1, 6)}])
    locations = spark.createDataFrame([(1,), (1,)], "location_id long")
    again = viewings.unionAll(viewings)
    for delivered in (viewings, again):
        checked = check_viewings(delivered, B.titles(spark, [{}]), members, locations)
        assert {tuple(r) for r in failed_checks(checked).collect()} == {
            (2, "longer_than_film"), (3, "unknown_title"), (3, "unknown_member"), (3, "unknown_location"),
            (4, "wrong_date"), (4, "wrong_hour"), (4, "delivered_before_start"), (6, "before_joining"),
        }
        assert {r.check_name: (r.checked, r.failed) for r in audit_summary(checked).collect()} == {
            "unknown_title": (5, 1), "unknown_member": (5, 1), "unknown_location": (5, 1), "wrong_date": (6, 1),
            "wrong_hour": (6, 1), "delivered_before_start": (6, 1), "before_joining": (4, 1), "longer_than_film": (4, 1),
        }


def test_audit_of_empty_tables_has_every_check(spark):
    empty = check_viewings(B.viewings(spark, []), B.titles(spark, []), B.members(spark, []), spark.createDataFrame([], "location_id long"))
    assert [tuple(r)[1:] for r in audit_summary(empty).collect()] == [(0, 0)] * 8


def test_ratings_are_dated_when_first_reached_and_never_lost(spark):
    # A film of 1 minute costs 500,000: 1 hour earns 1 star, over 1 hour 2, over 5 3, over 10 4, over 50 5.
    def watched(day, hours):
        return {"title_id": 1, "seconds": hours * 3600.0, "started_at": dt.datetime(2026, 1, day, 12)}

    viewings = B.viewings(spark, [watched(1, 1.0), watched(2, 1.0), watched(4, 9.0), watched(5, -10.5), watched(9, 60.0)])
    found = {tuple(r) for r in film_payoff_dates(viewings, B.titles(spark, [{"minutes": 1}])).collect()}
    day = lambda d: dt.date(2026, 1, d)
    assert found == {(1, 2, day(2), 2.0, 1), (1, 3, day(4), 11.0, 3), (1, 4, day(4), 11.0, 3), (1, 5, day(9), 60.5, 8)}
