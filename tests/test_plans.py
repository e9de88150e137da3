"""Physical plans: pushed filters, pruned columns, no pairwise joins, no per-row Python."""

import re

import pytest

from shelfwise.operators import insights
from shelfwise.plans import jobs
from shelfwise.sources.tables import load_store


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [
    "sales_previous_month", "sales_for_date", "top_customers", "top_selling_books", "book_order_count",
    "dashboard_kpis", "monthly_sales", "customer_spend_summary", "book_sales_summary", "book_details",
    "search_books", "admin_catalog", "low_stock_books", "order_history", "orders_with_address",
    "customer_profiles", "checkout_options", "cart_totals", "cart_details", "check_domains", "check_unique",
    "check_foreign_keys", "reconcile_order_totals", "dedupe_customers", "resolve_authors", "verify_payments",
    "ingest_cards", "apply_sales", "receive_restocks", "cart_event_merge", "ensure_carts", "replay_cart_events",
    "late_cart_events", "stock_ledger", "check_stock", "lookup_titles",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_pairwise_join_or_python_rows(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("name", ["sales_previous_month", "top_customers", "sales_for_date"])
def test_order_date_filter_reaches_the_scan(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "GreaterThanOrEqual(order_date," in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(jobs.sales_previous_month(spark, sf001))
    assert "ReadSchema: struct<order_id:bigint,quantity:int,unit_price:decimal(10,2),subtotal:decimal(10,2)>" in text
    assert "isbn" not in text.split("ReadSchema")[1].split(">")[0]


def test_windows_are_partitioned(spark, sf001):
    for name in ("checkout_options", "stock_ledger"):
        text = plan(getattr(jobs, name)(spark, sf001))
        for line in text.splitlines():
            if "Window [" in line and "row_number" in line:
                assert "[customer_id" in line or "[isbn" in line, line


@pytest.mark.parametrize("report", [insights.bought_together, insights.sales_cube])
def test_lines_are_dealt_to_a_given_number_of_tasks(spark, sf001, monkeypatch, report):
    monkeypatch.setattr(insights, "LINES_PER_TASK", 10)
    store = load_store(spark, sf001)
    tasks = store.order_items.count() // 10 + 1
    assert re.search(rf"hashpartitioning\(order_id#\d+L?, {tasks}\), REPARTITION_BY_NUM", plan(report(store)))
