"""Runnable jobs: each takes a Spark session and the folder holding the
shop tables, binds the operator to the run's parameters and returns the
result DataFrame.

The business date comes from ``spark.shelfwise.asOf`` (default: the date of
the shop snapshot); report windows and cutoffs are derived from it.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import (books_admin, carts, catalog, checkout, customers, insights, integrity, inventory, orders,
                                 reports)
from shelfwise.session import as_of
from shelfwise.sources.sinks import write_changed_tables
from shelfwise.sources.tables import load_store
from shelfwise.sources.tables import load_tables as load_all_tables


def _day_before(day: str, days: int = 1) -> str:
    return (dt.date.fromisoformat(day) - dt.timedelta(days=days)).isoformat()


# -- reports -----------------------------------------------------------------

def sales_previous_month(spark: SparkSession, path: str) -> DataFrame:
    return reports.sales_previous_month(load_store(spark, path), as_of(spark))


def sales_for_date(spark: SparkSession, path: str) -> DataFrame:
    """The report for the last full day before the business date."""
    return reports.sales_for_date(load_store(spark, path), _day_before(as_of(spark)))


def top_customers(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_customers(load_store(spark, path), as_of(spark), months=3, k=5)


def top_selling_books(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_selling_books(load_store(spark, path), as_of(spark), months=3, k=10)


def top_selling_books_fanout(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_selling_books(load_store(spark, path), as_of(spark), months=3, k=10, author_fanout=True)


def book_order_count(spark: SparkSession, path: str) -> DataFrame:
    return reports.book_order_count(load_store(spark, path))


def report_total(spark: SparkSession, path: str) -> DataFrame:
    day = as_of(spark)
    return reports.report_total(load_store(spark, path), day, _day_before(day))


def dashboard_kpis(spark: SparkSession, path: str) -> DataFrame:
    return reports.dashboard_kpis(load_store(spark, path), as_of(spark))


def customer_spend_summary(spark: SparkSession, path: str) -> DataFrame:
    return reports.customer_spend_summary(load_store(spark, path))


def book_sales_summary(spark: SparkSession, path: str) -> DataFrame:
    return reports.book_sales_summary(load_store(spark, path))


def monthly_sales(spark: SparkSession, path: str) -> DataFrame:
    return reports.monthly_sales(load_store(spark, path))


def bought_together(spark: SparkSession, path: str) -> DataFrame:
    return insights.bought_together(load_store(spark, path), k=5)


def customer_cohorts(spark: SparkSession, path: str) -> DataFrame:
    return insights.customer_cohorts(load_store(spark, path))


def sales_cube(spark: SparkSession, path: str) -> DataFrame:
    return insights.sales_cube(load_store(spark, path))


def cart_conversion(spark: SparkSession, path: str) -> DataFrame:
    return insights.cart_conversion(load_store(spark, path))


# -- catalog -----------------------------------------------------------------

def book_details(spark: SparkSession, path: str) -> DataFrame:
    return catalog.book_details(load_store(spark, path))


def search_books(spark: SparkSession, path: str) -> DataFrame:
    """Storefront search with terms from ``spark.shelfwise.search.text``,
    ``.category`` and ``.author`` (by default: 'garden' in History by an
    author matching 'ven'); an empty setting drops that filter."""
    def term(name: str, default: str) -> str | None:
        return spark.conf.get(f"spark.shelfwise.search.{name}", default) or None

    return catalog.search_books(load_store(spark, path), search=term("text", "garden"),
                                category=term("category", "History"), author=term("author", "ven"))


def admin_catalog(spark: SparkSession, path: str) -> DataFrame:
    return catalog.admin_catalog(load_store(spark, path))


def low_stock_books(spark: SparkSession, path: str) -> DataFrame:
    return catalog.low_stock_books(load_store(spark, path))


def low_stock_alert(spark: SparkSession, path: str) -> DataFrame:
    return catalog.low_stock_alert(load_store(spark, path), k=5)


def stock_status(spark: SparkSession, path: str) -> DataFrame:
    return catalog.stock_status(load_store(spark, path))


def lookup_authors(spark: SparkSession, path: str) -> DataFrame:
    return catalog.lookup_authors(load_store(spark, path))


def lookup_publishers(spark: SparkSession, path: str) -> DataFrame:
    return catalog.lookup_publishers(load_store(spark, path))


def lookup_titles(spark: SparkSession, path: str) -> DataFrame:
    return catalog.lookup_titles(load_store(spark, path))


def low_stock_with_restocks(spark: SparkSession, path: str) -> DataFrame:
    return catalog.low_stock_with_restocks(load_store(spark, path))


# -- orders ------------------------------------------------------------------

def order_history(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_history(load_store(spark, path))


def recent_orders(spark: SparkSession, path: str) -> DataFrame:
    return orders.recent_orders(load_store(spark, path), k=5)


def order_summaries(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_summaries(load_store(spark, path), k=20)


def orders_with_address(spark: SparkSession, path: str) -> DataFrame:
    return orders.orders_with_address(load_store(spark, path))


def order_lines(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_lines(load_store(spark, path))


def pending_restocks(spark: SparkSession, path: str) -> DataFrame:
    return orders.pending_restocks(load_store(spark, path))


def reorder_backlog(spark: SparkSession, path: str) -> DataFrame:
    """Restocks that publishers have left Pending for over a week."""
    return orders.reorder_backlog(load_store(spark, path), as_of(spark), days=7)


def confirmed_restocks(spark: SparkSession, path: str) -> DataFrame:
    return orders.confirmed_restocks(load_store(spark, path), k=10)


def customer_profiles(spark: SparkSession, path: str) -> DataFrame:
    return orders.customer_profiles(load_store(spark, path))


def checkout_options(spark: SparkSession, path: str) -> DataFrame:
    return orders.checkout_options(load_store(spark, path))


def masked_payments(spark: SparkSession, path: str) -> DataFrame:
    return orders.masked_payments(load_store(spark, path))


# -- carts -------------------------------------------------------------------

def cart_lines(spark: SparkSession, path: str) -> DataFrame:
    return carts.cart_lines(load_store(spark, path))


def cart_details(spark: SparkSession, path: str) -> DataFrame:
    return carts.cart_details(load_store(spark, path))


def cart_totals(spark: SparkSession, path: str) -> DataFrame:
    return carts.cart_totals(load_store(spark, path))


def cart_counts(spark: SparkSession, path: str) -> DataFrame:
    return carts.cart_counts(load_store(spark, path))


def ensure_carts(spark: SparkSession, path: str) -> DataFrame:
    """Carts for every customer who acts in the cart log."""
    store = load_store(spark, path)
    return carts.ensure_carts(store, store.cart_events, as_of(spark))


def replay_cart_events(spark: SparkSession, path: str) -> DataFrame:
    return carts.replay_cart_events(load_store(spark, path))


def cart_add(spark: SparkSession, path: str) -> DataFrame:
    lines, _ = carts.cart_add(load_store(spark, path))
    return lines


def cart_add_rejected(spark: SparkSession, path: str) -> DataFrame:
    _, rejected = carts.cart_add(load_store(spark, path))
    return rejected


def cart_update(spark: SparkSession, path: str) -> DataFrame:
    lines, _ = carts.cart_update(load_store(spark, path))
    return lines


def cart_update_rejected(spark: SparkSession, path: str) -> DataFrame:
    _, rejected = carts.cart_update(load_store(spark, path))
    return rejected


def cart_remove(spark: SparkSession, path: str) -> DataFrame:
    return carts.cart_remove(load_store(spark, path))


def cart_clear(spark: SparkSession, path: str) -> DataFrame:
    return carts.cart_clear(load_store(spark, path))


def cart_event_merge(spark: SparkSession, path: str) -> DataFrame:
    return carts.cart_event_merge(load_store(spark, path))


def dedupe_cart_events(spark: SparkSession, path: str) -> DataFrame:
    return carts.dedupe_cart_events(load_store(spark, path))


def late_cart_events(spark: SparkSession, path: str) -> DataFrame:
    return carts.late_cart_events(load_store(spark, path), lateness_seconds=3600)


# -- inventory ---------------------------------------------------------------

def fill_subtotals(spark: SparkSession, path: str) -> DataFrame:
    return inventory.fill_subtotals(load_store(spark, path))


def apply_sales(spark: SparkSession, path: str) -> DataFrame:
    """Stock after the last full day's sales."""
    return inventory.apply_sales(load_store(spark, path), _day_before(as_of(spark)))


def guard_stock(spark: SparkSession, path: str) -> DataFrame:
    return inventory.guard_stock(inventory.apply_sales(load_store(spark, path), _day_before(as_of(spark))))


def detect_reorders(spark: SparkSession, path: str) -> DataFrame:
    day = as_of(spark)
    return inventory.reorders_after_sales(load_store(spark, path), _day_before(day), day)


def _confirm_cutoff(spark: SparkSession, day: str) -> str:
    """Restocks placed before this date are confirmed (``spark.shelfwise.restocks.confirmAfterDays``, default 7)."""
    return _day_before(day, int(spark.conf.get("spark.shelfwise.restocks.confirmAfterDays", "7")))


def confirm_restocks(spark: SparkSession, path: str) -> DataFrame:
    """Confirm Pending restocks placed more than a week before the business date."""
    day = as_of(spark)
    return inventory.confirm_restocks(load_store(spark, path), _confirm_cutoff(spark, day), day).select(
        "order_id", "order_status", "confirmed_date", "stock_added")


def cancel_restocks(spark: SparkSession, path: str) -> DataFrame:
    """Cancel restocks still Pending six months after they were placed."""
    months = int(spark.conf.get("spark.shelfwise.restocks.cancelAfterMonths", "6"))
    return inventory.cancel_restocks(load_store(spark, path), _months_before(as_of(spark), months))


def receive_restocks(spark: SparkSession, path: str) -> DataFrame:
    day = as_of(spark)
    store = load_store(spark, path)
    return inventory.receive_restocks(store, inventory.confirm_restocks(store, _confirm_cutoff(spark, day), day))


def stock_ledger(spark: SparkSession, path: str) -> DataFrame:
    return inventory.stock_ledger(load_store(spark, path))


def stock_ledger_daily(spark: SparkSession, path: str) -> DataFrame:
    return inventory.stock_ledger_daily(load_store(spark, path))


def _months_before(day: str, months: int) -> str:
    d = dt.date.fromisoformat(day)
    y, m = divmod(d.year * 12 + d.month - 1 - months, 12)
    return dt.date(y, m + 1, min(d.day, calendar.monthrange(y, m + 1)[1])).isoformat()


# -- checkout ----------------------------------------------------------------

def verify_payments(spark: SparkSession, path: str) -> DataFrame:
    return checkout.verify_payments(load_store(spark, path))


def resolve_addresses(spark: SparkSession, path: str) -> DataFrame:
    return checkout.resolve_addresses(load_store(spark, path))


def ingest_cards(spark: SparkSession, path: str) -> DataFrame:
    return checkout.ingest_cards(load_store(spark, path), as_of(spark))


def check_stock(spark: SparkSession, path: str) -> DataFrame:
    return checkout.check_stock(load_store(spark, path))


def place_orders(spark: SparkSession, path: str) -> DataFrame:
    """Check out every cart; the changed tables and rejections are written to a new folder."""
    store = load_store(spark, path)
    result = checkout.place_orders(store, as_of(spark))
    outcome = result.pop("outcome").checkpoint()
    write_changed_tables(spark, "place_orders", result)
    return outcome


# -- integrity ---------------------------------------------------------------

def check_domains(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_domains(load_store(spark, path))


def check_unique(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_unique(load_store(spark, path))


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_foreign_keys(load_store(spark, path))


def reconcile_order_totals(spark: SparkSession, path: str) -> DataFrame:
    return integrity.reconcile_order_totals(load_store(spark, path))


def cascade_delete(spark: SparkSession, path: str) -> DataFrame:
    """Delete accounts created before 2021 that no order references; writes the
    four changed tables to a new folder."""
    store = load_store(spark, path)
    old = store.customers.where(F.col("created_at") < F.lit("2021-01-01").cast("timestamp_ntz"))
    result = integrity.cascade_delete(store, old)
    outcome = result.pop("outcome").checkpoint()
    write_changed_tables(spark, "cascade_delete", result)
    return outcome


# -- customers and catalog upkeep ----------------------------------------------

def normalize_card_numbers(spark: SparkSession, path: str) -> DataFrame:
    return customers.normalize_card_numbers(load_store(spark, path))


def dedupe_customers(spark: SparkSession, path: str) -> DataFrame:
    return customers.dedupe_customers(load_store(spark, path))


def resolve_authors(spark: SparkSession, path: str) -> DataFrame:
    return books_admin.resolve_authors(load_store(spark, path))


def link_authors(spark: SparkSession, path: str) -> DataFrame:
    return books_admin.link_authors(load_store(spark, path))


def delete_books(spark: SparkSession, path: str) -> DataFrame:
    """Delete unpriced books never sold; writes the changed tables to a new folder."""
    store = load_store(spark, path)
    result = books_admin.delete_books(store, store.books.where(F.col("selling_price").isNull()))
    outcome = result.pop("outcome").checkpoint()
    write_changed_tables(spark, "delete_books", result)
    return outcome


# -- whole-store jobs ----------------------------------------------------------

def load_tables(spark: SparkSession, path: str) -> DataFrame:
    return load_all_tables(spark, path)


def resolve_covers(spark: SparkSession, path: str, cover_folder: str) -> DataFrame:
    """Covers against the files actually present in ``cover_folder``."""
    return catalog.resolve_covers(load_store(spark, path), catalog.list_cover_files(spark, cover_folder))
