"""Combined cart actions against applying them one at a time."""

import datetime as dt
import random

from pyspark.sql import functions as F

from shelfwise.functions import cart_actions
from shelfwise.operators import carts
from tests.build import book, event, store


def one_at_a_time(copies, made_by, actions, stock):
    refused = []
    for number, action, x in actions:
        if action == "remove":
            copies = made_by = None
            continue
        if copies is None:
            new = x if action == "add" else None
        else:
            new = min(copies + x if action == "add" else x, stock)
        if new is not None and new <= 0:
            refused.append(number)
        elif new is not None:
            made_by = number if copies is None else made_by
            copies = new
    return copies, made_by, refused


def test_combined_actions_equal_single_ones(spark):
    pick, rows, want = random.Random(3), [], {}
    for case in range(600):
        stock, before = pick.randint(-1, 6), pick.choice([None, 1, 2, 5, 9])
        actions = []
        for number in range(pick.randint(1, 9)):
            action = pick.choice(["add", "add", "add", "update", "remove"])
            low, high = {"add": (-1, stock), "update": (1, 8), "remove": (0, 0)}[action]
            actions.append((number, action, pick.randint(low, max(low, high))))
        actions = [a for a in actions if a[1] != "add" or a[2] <= stock]
        want[case] = one_at_a_time(before, None, actions, stock)
        rows.append((case, before, stock, [(None, *a) for a in actions]))
    frame = spark.createDataFrame(rows, f"case int, before bigint, stock int, actions array<{cart_actions.ACTION}>")
    done = frame.withColumn("f", cart_actions.combined(F.col("actions"), F.col("stock"))).select(
        "case", cart_actions.outcome(F.col("before"), F.col("f")).alias("copies"),
        F.when(~cart_actions.stays(F.col("before"), F.col("f")), F.col("f.made_by")).alias("made_by"),
        cart_actions.refused(F.col("actions"), F.col("stock"), F.col("before")).alias("refused"))
    assert {r.case: (r.copies, r.made_by, [x.event_id for x in r.refused]) for r in done.collect()} == want


def test_one_line_with_a_history_of_many_days(spark):
    start = dt.datetime(2025, 1, 1)
    log = [event(i, 1, "add", "A", 1 if i % 3 else -1, start + dt.timedelta(hours=7 * i)) for i in range(1, 400)]
    log += [event(900, 1, "clear", None, None, start + dt.timedelta(days=60))]
    s = store(spark, books=[book("A", stock=40)], cart_events=log)
    lines, rejected = carts.apply_cart_log(s, carts.clean_events(s.cart_events))
    copies, made_by, refused = None, None, []
    for e in sorted(log, key=lambda e: e["event_ts"]):
        if e["action"] == "clear":
            copies = made_by = None
            continue
        copies, made_by, no = one_at_a_time(copies, made_by, [(e["event_id"], "add", e["quantity"])], 40)
        refused += no
    assert [(r.quantity, r.made_by) for r in lines.collect()] == [(copies, made_by)]
    assert sorted(r.event_id for r in rejected.collect()) == sorted(refused)


def test_ordinary_lines_are_combined_without_python(spark):
    s = store(spark, books=[book("A")], cart_events=[event(1, 1, "add", "A", 1)])
    actions = s.cart_events.withColumns({"_day": F.to_date("event_ts"), "stock": F.lit(1), "clear_seq": F.lit(0),
                                         "final_clear_seq": F.lit(0), "quantity": F.col("quantity").cast("bigint")})
    starts = s.shopping_cart_items.select(F.col("cart_id").alias("customer_id"), "isbn", F.lit(0).cast("bigint").alias(
        "final_clear_seq"), F.struct(F.col("quantity").cast("bigint").alias("quantity"), "cart_item_id", "added_at").alias("start"))
    plan = carts._combined_lines(actions, starts)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InPandas" not in plan
