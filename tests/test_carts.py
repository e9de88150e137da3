"""Cart jobs against a serial model and reference SQL."""

import pytest

from shelfwise.operators import carts
from shelfwise.plans import jobs
from tests import serial_models as model
from tests.oracle import assert_same, duck

SQL_CASES = {
    "cart_lines": (jobs.cart_lines, carts.CART_LINES_SQL),
    "cart_details": (jobs.cart_details, carts.CART_DETAILS_SQL),
    "cart_totals": (jobs.cart_totals, carts.CART_TOTALS_SQL),
    "cart_counts": (jobs.cart_counts, carts.CART_COUNTS_SQL),
    "cart_remove": (jobs.cart_remove, carts.CART_REMOVE_SQL),
    "cart_clear": (jobs.cart_clear, carts.CART_CLEAR_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_cart_views_match_sql(spark, request, name, which):
    path = request.getfixturevalue(which)
    job, sql = SQL_CASES[name]
    assert_same(job(spark, path), duck(path), sql)


def _lines(df):
    return {(r.customer_id, r.isbn): r.quantity for r in df.collect()}


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_replay_matches_serial_model(spark, request, which):
    path = request.getfixturevalue(which)
    want, _ = model.replay(path)
    assert _lines(jobs.replay_cart_events(spark, path)) == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cart_add_matches_serial_model(spark, request, which):
    path = request.getfixturevalue(which)
    want, want_rejected = model.replay(path, actions=("add",), start=model.starting_lines(path))
    assert _lines(jobs.cart_add(spark, path)) == want
    got_rejected = sorted(r.event_id for r in jobs.cart_add_rejected(spark, path).collect())
    assert got_rejected == sorted(want_rejected)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cart_update_matches_serial_model(spark, request, which):
    path = request.getfixturevalue(which)
    want, want_rejected = model.replay(path, actions=("update",), start=model.starting_lines(path))
    assert _lines(jobs.cart_update(spark, path)) == want
    got_rejected = sorted(r.event_id for r in jobs.cart_update_rejected(spark, path).collect())
    assert got_rejected == sorted(want_rejected)


def test_merge_keeps_one_line_per_cart_and_isbn(spark, sf001):
    merged = jobs.cart_event_merge(spark, sf001)
    rows = merged.collect()
    want, _ = model.replay(sf001, start=model.starting_lines(sf001))
    assert {(r.cart_id, r.isbn): r.quantity for r in rows} == want
    assert len({r.cart_item_id for r in rows}) == len(rows)
    assert all(r.added_at is not None for r in rows)


def test_dedupe_keeps_one_row_per_event(spark, odd):
    df = jobs.dedupe_cart_events(spark, odd)
    assert df.count() == df.select("event_id").distinct().count()
    assert df.select("event_id").distinct().count() == duck(odd).execute(
        "SELECT COUNT(DISTINCT event_id) FROM cart_events").fetchall()[0][0]


def test_late_events_match_brute_force(spark, sf001):
    rows = {e["event_id"]: e for e in model.table(sf001, "cart_events")}
    order = sorted(rows.values(), key=lambda e: (e["received_at"], e["event_id"]))
    import datetime as dt
    seen, want = None, {}
    for e in order:
        if seen is not None:
            wm = seen - dt.timedelta(hours=1)
            if e["event_ts"] < wm:
                want[e["event_id"]] = int((wm - e["event_ts"]).total_seconds() // 1)
        seen = e["event_ts"] if seen is None else max(seen, e["event_ts"])
    got = {r.event_id: r.behind_seconds for r in jobs.late_cart_events(spark, sf001).collect()}
    assert got == want


def test_late_events_do_not_depend_on_session_zone(spark, sf001):
    utc = {r.event_id: r.behind_seconds for r in jobs.late_cart_events(spark, sf001).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        local = {r.event_id: r.behind_seconds for r in jobs.late_cart_events(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert local == utc
