"""The restart-safe micro-batch table and the stream operators on built input."""

from shelfwise.streaming.carts import apply_action
from shelfwise.streaming.runner import batch_writer, latest_per_key


def test_replayed_batch_is_read_once(spark, scratch_dir):
    out = f"{scratch_dir}/runner"
    write = batch_writer(out)
    write(spark.createDataFrame([(1, 10)], "k long, v long"), 0)
    write(spark.createDataFrame([(1, 11), (2, 20)], "k long, v long"), 1)
    write(spark.createDataFrame([(1, 11), (2, 20)], "k long, v long"), 1)  # the same batch again after a restart
    got = sorted(tuple(r) for r in latest_per_key(spark, out, ["k"]).collect())
    assert got == [(1, 11), (2, 20)]


def test_cart_action_rules():
    lines = {}
    apply_action(lines, "add", "A", None, 5, True, "2.50")
    apply_action(lines, "add", "A", 9, 5, True, "2.50")      # more than stock: refused
    apply_action(lines, "add", "A", 4, 5, True, "2.50")      # capped at stock
    apply_action(lines, "update", "B", 2, 5, True, "1.00")   # missing line stays missing
    apply_action(lines, "add", "C", 1, 5, False, None)       # unknown book
    assert lines == {"A": [5, "2.50"]}
    apply_action(lines, "clear", None, None, 0, False, None)
    assert lines == {}


def test_live_carts_match_batch_across_restart_late_and_repeated_rows(spark, scratch_dir):
    import datetime as dt

    from shelfwise.operators import carts
    from shelfwise.sources.schemas import SCHEMAS
    from shelfwise.streaming.carts import live_carts
    from shelfwise.streaming.runner import latest_per_key, run_available
    from tests.build import book, event, rows, store

    t0 = dt.datetime(2025, 12, 1)

    def at(minutes):
        return t0 + dt.timedelta(minutes=minutes)

    e = [event(1, 1, "add", "A", 2, at(0)), event(2, 1, "add", "B", 1, at(5)), event(3, 2, "add", "A", 3, at(6)),
         event(4, 1, "update", "A", 4, at(60 * 30)), event(5, 2, "clear", None, None, at(60 * 31)),
         event(6, 1, "remove", "B", None, at(60 * 50))]
    late = dict(event(7, 1, "add", "A", 9, at(60 * 20)), received_at=at(60 * 60))  # arrives 40 hours late
    first, second = e[:3], e[3:] + [late, dict(e[1])]  # the last row re-delivers event 2
    books = rows(spark, "books", [book("A", stock=5, price="3.00"), book("B", stock=2, price="7.50")])
    landing, out, cp = f"{scratch_dir}/live/landing", f"{scratch_dir}/live/out", f"{scratch_dir}/live/cp"
    for part in (first, second):
        rows(spark, "cart_events", part).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(SCHEMAS["cart_events"]).option("maxFilesPerTrigger", 1).parquet(landing)
        run_available(live_carts(stream, books), out, cp, "update")
    got = {r.customer_id: (r.cart_count, r.cart_total) for r in latest_per_key(spark, out, ["customer_id"]).collect()}
    s = store(spark, books=[book("A", stock=5, price="3.00"), book("B", stock=2, price="7.50")],
              cart_events=e + [late, dict(e[1])])
    lines, _ = carts.apply_cart_log(s, carts.clean_events(s.cart_events))
    want = {}
    for r in lines.collect():
        price = {"A": 3, "B": 7.5}[r.isbn]
        n, v = want.get(r.customer_id, (0, 0))
        want[r.customer_id] = (n + r.quantity, v + price * r.quantity)
    want.setdefault(2, (0, 0))
    assert {c: (n, float(v)) for c, (n, v) in got.items()} == {c: (n, float(v)) for c, (n, v) in want.items()}


def test_days_are_emitted_when_final_and_again_when_corrected(spark, scratch_dir):
    import datetime as dt

    from shelfwise.sources.schemas import SCHEMAS
    from shelfwise.streaming.orders import emitted_days, end_feed, run_daily_orders, running_days
    from tests.build import order, rows

    root = f"{scratch_dir}/days"

    def day(n):
        return dt.date(2025, 3, n)

    def arrive(*orders):
        rows(spark, "customer_orders", [order(i, 1, dt.datetime(2025, 3, d, 12), total) for i, d, total in orders]).write.mode(
            "append").parquet(f"{root}/landing")
        run_daily_orders(spark.readStream.schema(SCHEMAS["customer_orders"]).parquet(f"{root}/landing"), root)

    def emitted():
        return [(r.batch, r.at_end, r.day, r.orders, float(r.completed_revenue)) for r in sorted(emitted_days(spark, root).collect())]

    arrive((1, 1, "5.00"), (2, 2, "7.00"))
    assert emitted() == []
    arrive((3, 3, "1.00"))                     # noon of day 3 is more than a day after the end of day 1
    want = [(1, False, day(1), 1, 5.0)]
    assert emitted() == want
    arrive((4, 1, "2.00"), (5, 1, None))       # two orders come two days late; one has no total
    want.append((2, False, day(1), 3, 7.0))
    assert emitted() == want
    end_feed(spark, root)
    end_feed(spark, root)                      # ending twice emits nothing twice
    want += [(2, True, day(2), 1, 7.0), (2, True, day(3), 1, 1.0)]
    assert emitted() == want
    arrive((6, 3, "4.00"), (7, 4, "9.00"))     # the feed goes on after all
    want.append((3, False, day(3), 2, 5.0))
    assert emitted() == want
    assert {r.day: r.orders for r in running_days(spark, root).collect()} == {day(1): 3, day(2): 1, day(3): 2, day(4): 1}


class _State:
    """A key's state outside a stream, with the watermark (ms) that a batch would see."""

    def __init__(self):
        self.get, self.exists, self.watermark = None, False, 0

    def update(self, value):
        self.get, self.exists = value, True

    def getCurrentWatermarkMs(self):
        return self.watermark


def test_one_call_serves_all_carts_of_a_key():
    import pandas as pd

    from shelfwise.streaming.carts import EVENT_COLUMNS, update_carts

    def call(*events):
        frame = pd.DataFrame([(c, ts, n, action, "A", q, 9, True, "2.50") for c, ts, n, action, q in events], columns=EVENT_COLUMNS)
        return {r.customer_id: (r.cart_count, str(r.cart_total)) for out in update_carts((0,), iter([frame]), state) for r in out.itertuples()}

    state = _State()
    assert call(("1", 10, 1, "add", 2), ("2", 20, 2, "add", None)) == {1: (2, "5.00"), 2: (1, "2.50")}
    state.watermark = 1
    assert call(("2", 2000, 3, "add", 3), ("2", 20, 2, "add", None)) == {2: (4, "10.00")}  # event 2 comes again
    assert call(("1", 3000, 4, "add", 1)) == {1: (3, "7.50")}
