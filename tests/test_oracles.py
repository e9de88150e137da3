"""Each job against independent SQL over the same tables (DuckDB)."""

import pytest

from shelfwise.operators import carts, catalog, insights, orders, reports
from shelfwise.plans import jobs, suites
from tests.oracle import assert_same, duck

# name -> (job, reference SQL, whether row order is part of the result)
CASES = {
    "sales_previous_month": (jobs.sales_previous_month, reports.SALES_PREVIOUS_MONTH_SQL, True),
    "sales_for_date": (jobs.sales_for_date, reports.SALES_FOR_DATE_SQL, True),
    "top_customers": (jobs.top_customers, reports.TOP_CUSTOMERS_SQL, True),
    "top_selling_books": (jobs.top_selling_books, reports.TOP_SELLING_BOOKS_SQL, True),
    "top_selling_books_fanout": (jobs.top_selling_books_fanout, reports.TOP_SELLING_BOOKS_FANOUT_SQL, True),
    "book_order_count": (jobs.book_order_count, reports.BOOK_ORDER_COUNT_SQL, False),
    "report_total": (jobs.report_total, reports.REPORT_TOTAL_SQL, False),
    "dashboard_kpis": (jobs.dashboard_kpis, reports.DASHBOARD_KPIS_SQL, False),
    "customer_spend_summary": (jobs.customer_spend_summary, reports.CUSTOMER_SPEND_SUMMARY_SQL, False),
    "book_sales_summary": (jobs.book_sales_summary, reports.BOOK_SALES_SUMMARY_SQL, False),
    "monthly_sales": (jobs.monthly_sales, reports.MONTHLY_SALES_SQL, True),
    "book_details": (jobs.book_details, catalog.BOOK_DETAILS_SQL, False),
    "search_books": (jobs.search_books, catalog.SEARCH_BOOKS_SQL, True),
    "admin_catalog": (jobs.admin_catalog, catalog.ADMIN_CATALOG_SQL, True),
    "low_stock_books": (jobs.low_stock_books, catalog.LOW_STOCK_BOOKS_SQL, False),
    "low_stock_alert": (jobs.low_stock_alert, catalog.LOW_STOCK_ALERT_SQL, True),
    "stock_status": (jobs.stock_status, catalog.STOCK_STATUS_SQL, False),
    "low_stock_with_restocks": (jobs.low_stock_with_restocks, catalog.LOW_STOCK_WITH_RESTOCKS_SQL, False),
    "order_history": (jobs.order_history, orders.ORDER_HISTORY_SQL, False),
    "recent_orders": (jobs.recent_orders, orders.RECENT_ORDERS_SQL, True),
    "order_summaries": (jobs.order_summaries, orders.ORDER_SUMMARIES_SQL, True),
    "orders_with_address": (jobs.orders_with_address, orders.ORDERS_WITH_ADDRESS_SQL, True),
    "order_lines": (jobs.order_lines, orders.ORDER_LINES_SQL, False),
    "pending_restocks": (jobs.pending_restocks, orders.PENDING_RESTOCKS_SQL, True),
    "confirmed_restocks": (jobs.confirmed_restocks, orders.CONFIRMED_RESTOCKS_SQL, True),
    "checkout_options": (jobs.checkout_options, orders.CHECKOUT_OPTIONS_SQL, False),
    "reorder_backlog": (jobs.reorder_backlog, orders.REORDER_BACKLOG_SQL, False),
    "bought_together": (jobs.bought_together, insights.BOUGHT_TOGETHER_SQL, False),
    "customer_cohorts": (jobs.customer_cohorts, insights.CUSTOMER_COHORTS_SQL, False),
    "sales_cube": (jobs.sales_cube, insights.SALES_CUBE_SQL, False),
    "cart_conversion": (jobs.cart_conversion, insights.CART_CONVERSION_SQL, False),
    "export_carts_json": (suites.export_carts_json, carts.CART_TOTALS_JSON_SQL, False),
    "masked_payments": (jobs.masked_payments, orders.MASKED_PAYMENTS_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    path = request.getfixturevalue(which)
    job, sql, ordered = CASES[name]
    assert_same(job(spark, path), duck(path), sql, ordered=ordered)
