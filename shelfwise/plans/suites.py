"""Composite jobs: the dashboard, the report page, the nightly audit, restock
processing and whole-store writes. Each publishes its outputs to a folder
and returns a small summary DataFrame.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import carts, catalog, integrity, inventory, orders, reports, retention, signups
from shelfwise.operators.account_requests import apply_account_requests
from shelfwise.operators.catalog_requests import apply_catalog_requests
from shelfwise.session import as_of, output_root
from shelfwise.sources.schemas import TABLES
from shelfwise.sources.sinks import exists, publish_set, publish_tables, publish_version, with_order_month
from shelfwise.sources.tables import Store, load_store, table_path


def _day_before(day: str, days: int = 1) -> str:
    return (dt.date.fromisoformat(day) - dt.timedelta(days=days)).isoformat()


def dashboard(store: Store, day: str, k: int = 5) -> DataFrame:
    """The seven KPIs plus the newest order ids and the most urgent low-stock ISBNs."""
    kpis = reports.dashboard_kpis(store, day)
    recent = orders.recent_orders(store, k).select(
        F.array_sort(F.collect_list(F.struct(F.col("order_date"), F.col("order_id"))),
                     lambda a, b: F.when(a["order_date"] > b["order_date"], -1)
                     .when(a["order_date"] < b["order_date"], 1)
                     .when(a["order_id"] > b["order_id"], -1)
                     .when(a["order_id"] < b["order_id"], 1).otherwise(0)).alias("_r"))
    low = catalog.low_stock_alert(store, k).select(
        F.array_sort(F.collect_list(F.struct("quantity_in_stock", "isbn"))).alias("_l"))
    row = reports.combine_rows(kpis, recent, low)
    return row.select(*kpis.columns,
                      F.transform("_r", lambda x: x["order_id"]).alias("recent_order_ids"),
                      F.transform("_l", lambda x: x["isbn"]).alias("low_stock_isbns"))


def dashboard_refresh(spark: SparkSession, path: str) -> DataFrame:
    """Compute the dashboard for the business date and write it (one row) for that date."""
    day = as_of(spark)
    row = dashboard(load_store(spark, path), day).checkpoint()
    publish_version(spark, row.coalesce(1), f"{output_root(spark)}/dashboard/as_of={day}")
    return row


REPORTS = ("sales_previous_month", "sales_for_date", "top_customers", "top_selling_books", "book_order_count")


def report_suite(store: Store, day: str) -> dict[str, DataFrame]:
    return {
        "sales_previous_month": reports.sales_previous_month(store, day),
        "sales_for_date": reports.sales_for_date(store, _day_before(day)),
        "top_customers": reports.top_customers(store, day),
        "top_selling_books": reports.top_selling_books(store, day),
        "book_order_count": reports.book_order_count(store),
    }


def sales_report_suite(spark: SparkSession, path: str) -> DataFrame:
    """Run the five reports for the business date, write each to its own folder
    as a new version (which replaces an earlier run for the same date for
    readers) and summarise them."""
    day = as_of(spark)
    store = load_store(spark, path)
    root = f"{output_root(spark)}/reports/as_of={day}"
    rows = []
    for name, df in report_suite(store, day).items():
        written = spark.read.parquet(publish_version(spark, df, f"{root}/{name}"))
        total = None
        if name == "sales_previous_month":
            total = F.sum("total_sales")
        elif name == "sales_for_date":
            total = F.sum("total_revenue")
        rows.append(written.agg(
            F.count(F.lit(1)).alias("row_count"),
            (total if total is not None else F.lit(None)).cast("decimal(30,2)").alias("total")).select(
            F.lit(name).alias("report"), "row_count", "total"))
    return reduce(DataFrame.unionByName, rows)


def format_report(spark: SparkSession, path: str) -> DataFrame:
    """The five reports as the report page displays them, one row per cell."""
    order = {
        "sales_previous_month": [F.desc_nulls_last("sale_date")],
        "sales_for_date": [F.desc_nulls_last("total_revenue"), F.asc("isbn")],
        "top_customers": [F.desc_nulls_last("total_spent"), F.asc("customer_id")],
        "top_selling_books": [F.desc_nulls_last("copies_sold"), F.asc("isbn")],
        "book_order_count": [F.asc("isbn")],
    }
    suite = report_suite(load_store(spark, path), as_of(spark))
    return reduce(DataFrame.unionByName, [reports.report_cells(name, df, *order[name]) for name, df in suite.items()])


CHECKS = ("check_domains", "check_unique", "check_foreign_keys", "reconcile_order_totals")


def audit(store: Store) -> dict[str, DataFrame]:
    return {
        "check_domains": integrity.check_domains(store),
        "check_unique": integrity.check_unique(store),
        "check_foreign_keys": integrity.check_foreign_keys(store),
        "reconcile_order_totals": integrity.reconcile_order_totals(store).withColumn(
            "table_name", F.lit("customer_orders")),
    }


def quarantine_order_items(store: Store) -> DataFrame:
    """Order lines whose order or book does not exist."""
    lines = store.order_items
    no_order = integrity.orphans(store, "order_items", "order_id", "customer_orders", "order_id")
    no_book = integrity.orphans(store, "order_items", "isbn", "books", "isbn")
    return no_order.unionByName(no_book).dropDuplicates(["order_item_id"]).select(*lines.columns)


def integrity_audit(spark: SparkSession, path: str) -> DataFrame:
    """Run every check, write each check's violations and the quarantined order
    lines to a new folder, and return violation counts per check and table."""
    store = load_store(spark, path)
    results = audit(store)
    tables = dict(results)
    tables["quarantined_order_items"] = quarantine_order_items(store)
    folder = f"{output_root(spark)}/audit/run-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}"
    publish_tables(spark, tables, folder)
    counts = [spark.read.parquet(table_path(folder, name)).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check"), "table_name", "violations")
        for name in CHECKS]
    return reduce(DataFrame.unionByName, counts)


def restock_run(store: Store, cutoff: str, day: str) -> dict[str, DataFrame]:
    decisions = inventory.confirm_restocks(store, cutoff, day)
    received = inventory.receive_restocks(store, decisions)
    books = store.books
    got = received.select("isbn", "received")
    after = books.join(got, "isbn", "left").select(
        "isbn", (F.col("quantity_in_stock").cast("bigint") + F.coalesce("received", F.lit(0))).alias("stock_after"),
        F.coalesce("received", F.lit(0)).cast("bigint").alias("received"), "minimum_threshold")
    summary = after.select("isbn", "stock_after", "received",
                           (F.col("stock_after") < F.col("minimum_threshold")).alias("still_low"))
    new_books = books.join(summary.select("isbn", "stock_after"), "isbn").select(
        *[F.col("stock_after").cast("int").alias(c) if c == "quantity_in_stock" else F.col(c) for c in books.columns])
    return {"summary": summary, "books": new_books,
            "publisher_orders": decisions.select(*store.publisher_orders.columns)}


def restock_processing(spark: SparkSession, path: str) -> DataFrame:
    """Confirm Pending restocks placed over a week ago, receive them into stock and
    list what is still low. The updated tables are written as a new version
    for the date; a rerun with the same inputs writes identical contents."""
    day = as_of(spark)
    days = int(spark.conf.get("spark.shelfwise.restocks.confirmAfterDays", "7"))
    result = restock_run(load_store(spark, path), _day_before(day, days), day)
    summary = result.pop("summary").checkpoint()
    publish_set(spark, result, f"{output_root(spark)}/restocks/as_of={day}")
    return summary


def order_restocks(spark: SparkSession, path: str, target: str | None = None, quantity: int = 50) -> DataFrame:
    """Order what is still missing on the business date; returns the restock orders placed for it.

    ``target`` holds the restock orders by month. The stored ones are copied
    there once; after that a run only adds files to the date's month. A rerun
    adds just what an interrupted run didn't.
    """
    day = as_of(spark)
    store = load_store(spark, path)
    target = target or f"{output_root(spark)}/restock_orders/{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    table = table_path(target, "publisher_orders")
    month = F.date_format("order_date", "yyyy-MM").alias("order_month")
    columns = store.publisher_orders.columns
    if not exists(spark, target):
        publish_tables(spark, {"publisher_orders": store.publisher_orders.select("*", month)}, target,
                       {"publisher_orders": ["order_month"]})
    # Orders placed here have ids above the stored ones and the date's midnight as their time.
    top = F.coalesce(store.publisher_orders.select(F.max("order_id")).scalar(), F.lit(0))
    midnight = F.lit(day).cast("date").cast("timestamp_ntz")

    def placed() -> DataFrame:
        return spark.read.parquet(table).where(
            (F.col("order_month") == day[:7]) & (F.col("order_date") == midnight) & (F.col("order_id") > top)).select(*columns)

    earlier = placed().select("isbn")
    before = spark.read.parquet(table).where(~((F.col("order_date") == midnight) & (F.col("order_id") > top))).select(*columns)
    missing = inventory.missing_restocks(store.replace(publisher_orders=before), day, quantity)
    missing.join(earlier, "isbn", "left_anti").select(*columns, month).write.mode("append").partitionBy("order_month").parquet(table)
    return placed()


def _publish_day(spark: SparkSession, job: str, day: str, result: dict[str, DataFrame]) -> DataFrame:
    """Write a job's tables for a date, replacing an earlier run's, and return its summary."""
    summary = result.pop("summary").checkpoint()
    publish_set(spark, result, f"{output_root(spark)}/{job}/as_of={day}")
    return summary


def catalog_maintenance(spark: SparkSession, path: str) -> DataFrame:
    """Apply the administrators' waiting catalog requests, write the changed
    tables and the refused requests, and list every remaining book."""
    day = as_of(spark)
    store = load_store(spark, path)
    return _publish_day(spark, "catalog_maintenance", day, apply_catalog_requests(store, store.catalog_requests, day))


def account_maintenance(spark: SparkSession, path: str) -> DataFrame:
    """Apply the customers' waiting account requests, write the changed tables
    and the refused requests, and list every customer."""
    store = load_store(spark, path)
    return _publish_day(spark, "account_maintenance", as_of(spark), apply_account_requests(store, store.account_requests))


def signup_processing(spark: SparkSession, path: str) -> DataFrame:
    """Register the sign-ups since 2025 with their cart, phone and address,
    publish the new rows at once, and return what became of each sign-up."""
    day = as_of(spark)
    result = signups.process_signups(load_store(spark, path), "2025-01-01", day)
    outcome = result.pop("outcome")
    publish_set(spark, result, f"{output_root(spark)}/signups/as_of={day}")
    return outcome


def purge_old_rows(spark: SparkSession, path: str) -> DataFrame:
    """Delete orders and accounts from before 2024, and authors and publishers
    from before 2020, unless they are in use. Publishes the changed tables and
    the deleted rows at once and returns what became of each."""
    result = retention.purge_old_rows(load_store(spark, path), "2024-01-01", "2024-01-01", "2020-01-01")
    outcome = result.pop("outcome").checkpoint()
    publish_set(spark, result, f"{output_root(spark)}/purge/as_of={as_of(spark)}")
    return outcome


RESTOCK_PROCESSING_SQL = """
WITH r AS (SELECT isbn, SUM(quantity_ordered) AS q FROM publisher_orders
           WHERE lower(rtrim(order_status)) = 'pending' AND order_date < TIMESTAMP '2025-12-20 00:00:00' GROUP BY isbn)
SELECT b.isbn, b.quantity_in_stock + COALESCE(r.q, 0) AS stock_after, CAST(COALESCE(r.q, 0) AS BIGINT) AS received,
       b.quantity_in_stock + COALESCE(r.q, 0) < b.minimum_threshold AS still_low
FROM books b LEFT JOIN r ON r.isbn = b.isbn
"""

SALES_REPORT_SUITE_SQL = (
    "SELECT 'sales_previous_month' AS report, COUNT(*) AS row_count, CAST(SUM(total_sales) AS DECIMAL(30,2)) AS total"
    f" FROM ({reports.SALES_PREVIOUS_MONTH_SQL})\nUNION ALL\n"
    "SELECT 'sales_for_date', COUNT(*), CAST(SUM(total_revenue) AS DECIMAL(30,2))"
    f" FROM ({reports.SALES_FOR_DATE_SQL})\nUNION ALL\n"
    f"SELECT 'top_customers', COUNT(*), NULL FROM ({reports.TOP_CUSTOMERS_SQL})\nUNION ALL\n"
    f"SELECT 'top_selling_books', COUNT(*), NULL FROM ({reports.TOP_SELLING_BOOKS_SQL})\nUNION ALL\n"
    f"SELECT 'book_order_count', COUNT(*), NULL FROM ({reports.BOOK_ORDER_COUNT_SQL})"
)

DASHBOARD_REFRESH_SQL = (
    f"SELECT k.*, (SELECT list(order_id ORDER BY order_date DESC, order_id DESC) FROM ({orders.RECENT_ORDERS_SQL}))"
    " AS recent_order_ids,"
    f" (SELECT list(isbn ORDER BY quantity_in_stock, isbn) FROM ({catalog.LOW_STOCK_ALERT_SQL})) AS low_stock_isbns"
    f" FROM ({reports.DASHBOARD_KPIS_SQL}) k"
)

_STORED = [name for name in TABLES if name != "cart_events"]

WRITE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows_written FROM {name}" for name in _STORED)


def write_tables(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Copy every shop table unchanged to a new folder, orders partitioned by
    month; the folder appears only when every table is written."""
    store = load_store(spark, path)
    target = target or f"{output_root(spark)}/snapshots/copy-{uuid.uuid4().hex}"
    tables = {name: store[name] for name in _STORED}
    tables["customer_orders"] = with_order_month(tables["customer_orders"])
    written = publish_tables(spark, tables, target, {"customer_orders": ["order_month"]})
    return spark.createDataFrame(sorted(written.items()), "table_name string, rows_written long")


def export_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """Catalog rows as JSON documents (nulls kept), written as JSON lines."""
    docs = catalog.catalog_documents(load_store(spark, path)).checkpoint()
    publish_version(spark, docs.select("doc"), f"{output_root(spark)}/catalog_json", fmt="text")
    return docs


def export_carts_json(spark: SparkSession, path: str) -> DataFrame:
    """Every cart's totals as a JSON document, written as JSON lines."""
    docs = carts.cart_totals_json(load_store(spark, path)).checkpoint()
    publish_version(spark, docs.select("doc"), f"{output_root(spark)}/carts_json", fmt="text")
    return docs
