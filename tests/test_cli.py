"""The command line lists every job that takes a session and a data folder."""

from shelfwise.__main__ import main, registry


def test_registry_holds_the_main_jobs():
    jobs = registry()
    for name in ("top_selling_books", "place_orders", "integrity_audit", "sales_report_suite", "stock_ledger"):
        assert name in jobs


def test_list_prints_sorted_names(capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert names == sorted(names) and "book_details" in names
