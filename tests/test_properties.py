"""Randomised comparisons of the order-dependent algorithms with serial models."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwise.operators import carts
from shelfwise.operators.checkout import _allocate
from tests.build import book, event, store

orders_strategy = st.lists(
    st.lists(st.tuples(st.sampled_from("ABC"), st.integers(1, 6)), min_size=1, max_size=3, unique_by=lambda x: x[0]),
    min_size=1, max_size=12)
stock_strategy = st.fixed_dictionaries({k: st.integers(0, 10) for k in "ABC"})


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(orders=orders_strategy, stock=stock_strategy)
def test_allocation_equals_serial(spark, orders, stock):
    rows = [(seq, isbn, q, stock[isbn]) for seq, lines in enumerate(orders, 1) for isbn, q in lines]
    lines = spark.createDataFrame(rows, "seq long, isbn string, quantity int, stock int")
    got = {r.seq: r.accepted for r in _allocate(lines, block=3).collect()}
    left, want = dict(stock), {}
    for seq, lines_ in enumerate(orders, 1):
        ok = all(q <= left[i] for i, q in lines_)
        want[seq] = ok
        if ok:
            for i, q in lines_:
                left[i] -= q
    assert got == want


actions = st.tuples(st.sampled_from(["add", "update", "remove", "clear"]), st.sampled_from(["A", "B", None]),
                    st.one_of(st.none(), st.integers(-3, 7)))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=st.lists(st.tuples(st.integers(1, 2), actions), min_size=1, max_size=25))
def test_cart_fold_equals_serial(spark, log):
    stock = {"A": 4, "B": 0}
    events = [event(i, c, a, isbn, q, dt.datetime(2025, 1, 1) + dt.timedelta(minutes=i))
              for i, (c, (a, isbn, q)) in enumerate(log, 1)]
    s = store(spark, books=[book("A", stock=4), book("B", stock=0)], cart_events=events)
    lines, rejected = carts.apply_cart_log(s, carts.clean_events(s.cart_events))
    want, refused = {}, set()
    for i, (c, (a, isbn, q)) in enumerate(log, 1):
        key = (c, isbn)
        if a == "clear":
            want = {k: v for k, v in want.items() if k[0] != c}
        elif a == "remove":
            want.pop(key, None)
        elif a == "add":
            x = 1 if q is None else q
            if isbn is None or x > stock[isbn]:
                refused.add(i)
            elif key not in want:
                if x > 0:
                    want[key] = x
                else:
                    refused.add(i)
            elif min(want[key] + x, stock[isbn]) > 0:
                want[key] = min(want[key] + x, stock[isbn])
            else:
                refused.add(i)
        elif a == "update":
            if isbn is None or q is None or q < 1:
                refused.add(i)
            elif key in want:
                if min(q, stock[isbn]) > 0:
                    want[key] = min(q, stock[isbn])
                else:
                    refused.add(i)
    assert {(r.customer_id, r.isbn): r.quantity for r in lines.collect()} == want
    assert {r.event_id for r in rejected.collect()} == refused
