"""Pick lists, exports, writes and composite jobs."""

import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.functions.text import shop_key
from shelfwise.operators import catalog
from shelfwise.plans import jobs, suites
from shelfwise.sources.tables import SchemaMismatch, load_store, load_tables
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("name,id_col,name_col,table", [
    ("lookup_authors", "author_id", "author_name", "authors"),
    ("lookup_publishers", "publisher_id", "publisher_name", "publishers"),
    ("lookup_titles", "isbn", "title", "books")])
def test_pick_list_positions_match_single_window(spark, sf01, name, id_col, name_col, table):
    got = {r[0]: r.position for r in getattr(jobs, name)(spark, sf01).collect()}
    df = load_store(spark, sf01)[table]
    simple = df.select(id_col, F.row_number().over(Window.orderBy(shop_key(name_col), F.col(id_col))).alias("p"))
    assert got == {r[0]: r.p for r in simple.collect()}
    assert sorted(got.values()) == list(range(1, len(got) + 1))


def test_catalog_json_round_trip(spark, odd):
    docs = catalog.catalog_documents(load_store(spark, odd))
    details = catalog.book_details(load_store(spark, odd))
    parsed = docs.select("isbn", F.from_json("doc", details.schema).alias("d")).select("d.*")
    assert sorted(map(tuple, parsed.collect())) == sorted(map(tuple, details.collect()))
    one = json.loads(docs.first().doc)
    assert list(one) == list(catalog.BOOK_DETAIL_COLUMNS)
    assert all(k in one for k in ("authors", "image_url"))


def test_write_tables_round_trip(spark, odd, scratch_dir):
    target = f"{scratch_dir}/copy"
    written = {r.table_name: r.rows_written for r in suites.write_tables(spark, odd, target).collect()}
    store = load_store(spark, odd)
    for name, n in written.items():
        back = spark.read.parquet(f"{target}/{name}.parquet")
        assert n == store[name].count()
        cols = store[name].columns
        assert sorted(map(tuple, back.select(*cols).collect()), key=repr) == sorted(
            map(tuple, store[name].collect()), key=repr)
    assert any(p.startswith("order_month=") for p in os.listdir(f"{target}/customer_orders.parquet"))
    with pytest.raises(FileExistsError):
        suites.write_tables(spark, odd, target)


def test_load_tables_refuses_mismatched_files(spark, odd, scratch_dir):
    summary = {r.table_name: (r.row_count, r.columns) for r in load_tables(spark, odd).collect()}
    assert len(summary) == 12 and summary["books"][1] == 11
    bad = f"{scratch_dir}/bad"
    for name in ("books", "authors"):
        df = spark.read.parquet(f"{odd}/{name}.parquet")
        if name == "books":
            df = df.withColumn("quantity_in_stock", F.col("quantity_in_stock").cast("string"))
        df.write.parquet(f"{bad}/{name}.parquet")
    with pytest.raises(SchemaMismatch):
        load_tables(spark, bad, names=["authors", "books"])


def test_integrity_audit_counts_each_check(spark, odd):
    got = {(r.check, r.table_name): r.violations for r in suites.integrity_audit(spark, odd).collect()}
    store = load_store(spark, odd)
    for name, df in suites.audit(store).items():
        for r in df.groupBy("table_name").count().collect():
            assert got[(name, r.table_name)] == r["count"]
    assert all(v > 0 for v in got.values())


def test_dashboard_refresh_combines_parts(spark, sf01):
    row = suites.dashboard_refresh(spark, sf01).first()
    kpis = jobs.dashboard_kpis(spark, sf01).first()
    assert tuple(row)[:7] == tuple(kpis)
    assert row.recent_order_ids == [r.order_id for r in jobs.recent_orders(spark, sf01).collect()]
    assert row.low_stock_isbns == [r.isbn for r in jobs.low_stock_alert(spark, sf01).collect()]


def test_sales_report_suite_replaces_output(spark, sf01):
    first = {r.report: (r.row_count, r.total) for r in suites.sales_report_suite(spark, sf01).collect()}
    again = {r.report: (r.row_count, r.total) for r in suites.sales_report_suite(spark, sf01).collect()}
    assert first == again
    assert first["top_customers"][0] == 5 and first["top_selling_books"][0] == 10
    assert first["sales_previous_month"][0] == jobs.sales_previous_month(spark, sf01).count()


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_restock_processing_matches_sql(spark, request, which):
    path = request.getfixturevalue(which)
    assert_same(suites.restock_processing(spark, path), duck(path), suites.RESTOCK_PROCESSING_SQL)
    again = suites.restock_processing(spark, path)
    assert_same(again, duck(path), suites.RESTOCK_PROCESSING_SQL)


def test_ensure_carts_one_per_acting_customer(spark, odd):
    rows = jobs.ensure_carts(spark, odd).collect()
    assert len({r.cart_id for r in rows}) == len(rows)
    acting = duck(odd).execute(
        "SELECT COUNT(DISTINCT e.customer_id) FROM cart_events e JOIN customers c USING (customer_id)").fetchall()[0][0]
    assert len(rows) == acting


def test_month_partitions_are_pruned_and_results_unchanged(spark, sf01, scratch_dir):
    from shelfwise.operators import reports

    target = f"{scratch_dir}/by_month"
    suites.write_tables(spark, sf01, target)
    copy = load_store(spark, target)
    assert "order_month" in copy.customer_orders.columns
    df = reports.sales_previous_month(copy, "2025-12-27")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in text
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, jobs.sales_previous_month(spark, sf01).collect()))
    top = reports.top_customers(copy, "2025-12-27")
    assert list(map(tuple, top.collect())) == list(map(tuple, jobs.top_customers(spark, sf01).collect()))


def test_views_answer_sql(spark, odd):
    from shelfwise.plans.views import register_views

    register_views(spark, load_store(spark, odd))
    n = spark.sql("SELECT COUNT(*) AS n FROM books_full_details WHERE authors IS NOT NULL").first().n
    assert n == catalog.book_details(load_store(spark, odd)).where("authors IS NOT NULL").count()
    assert spark.sql("SELECT * FROM low_stock_books WHERE reorder_quantity <= 0").count() == 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("sales_report_suite", "SALES_REPORT_SUITE_SQL"), ("dashboard_refresh", "DASHBOARD_REFRESH_SQL"),
    ("write_tables", "WRITE_TABLES_SQL")])
def test_suites_match_sql(spark, request, which, name, sql):
    path = request.getfixturevalue(which)
    assert_same(getattr(suites, name)(spark, path), duck(path), getattr(suites, sql))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_views_of_the_log_match_sql(spark, request, which):
    from shelfwise.operators import carts
    from shelfwise.sources.tables import LOAD_TABLES_SQL

    path = request.getfixturevalue(which)
    assert_same(jobs.late_cart_events(spark, path), duck(path), carts.LATE_CART_EVENTS_SQL)
    assert_same(jobs.dedupe_cart_events(spark, path), duck(path), carts.DEDUPE_CART_EVENTS_SQL)
    assert_same(load_tables(spark, path), duck(path), LOAD_TABLES_SQL)



def test_preselected_options_are_rank_one(spark, odd):
    from shelfwise.operators import orders

    store = load_store(spark, odd)
    ranked = {(r.customer_id, r.kind): r.id for r in orders.checkout_options(store).where("rank = 1").collect()}
    cards, addresses = orders.preselected_options(store)
    got = {(r.customer_id, "card"): r.payment_id for r in cards.collect()}
    got.update({(r.customer_id, "address"): r.shipping_address_id for r in addresses.collect()})
    assert got == ranked


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_displayed_reports_hold_every_cell(spark, request, which):
    path = request.getfixturevalue(which)
    cells = {(r.report, r.row_no, r.column_no): (r.header, r.text) for r in suites.format_report(spark, path).collect()}
    want = {}
    for name, df in suites.report_suite(load_store(spark, path), "2025-12-27").items():
        df = df.orderBy("isbn") if name == "book_order_count" else df
        for i, row in enumerate(df.collect(), start=1):
            for j, (column, value) in enumerate(row.asDict().items(), start=1):
                if column in ("total_sales", "total_revenue", "total_spent"):
                    text = f"${value or 0:,.2f}"
                elif column == "sale_date":
                    text = value.strftime("%b %d, %Y")
                else:
                    text = "N/A" if value is None else str(value)
                want[(name, i, j)] = (" ".join(w.capitalize() for w in column.split("_")), text)
    assert cells == want
