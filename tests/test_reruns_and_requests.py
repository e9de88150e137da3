"""Published folders after reruns, torn stream batches, and bulk requests judged one by one."""

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.functions.text import contains_pattern
from shelfwise.operators import books_admin, carts, customers
from shelfwise.sources.sinks import publish_version
from shelfwise.streaming.runner import all_rows, batch_writer
from tests.build import book, event, store

T0 = dt.datetime(2025, 12, 1)


def test_a_rerun_replaces_the_published_folder(spark, scratch_dir):
    folder = f"{scratch_dir}/published/as_of=2025-12-27"
    for top in (3, 5):
        publish_version(spark, spark.range(top), folder)
        assert spark.read.parquet(folder).count() == top
    assert spark.read.parquet(f"{scratch_dir}/published").count() == 5


def test_a_torn_stream_attempt_is_ignored(spark, scratch_dir):
    out = f"{scratch_dir}/torn"
    spark.range(25).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{out}/batch={0:012d}/attempt=0")
    batch_writer(out)(spark.range(100), 0)
    assert all_rows(spark, out).count() == 100


def test_search_ignores_all_accents(spark):
    titles = spark.createDataFrame([("Doğan",), ("Țara",), ("Caf" + "é",), ("Łódź",)], "t string")

    def found(term):
        return [r.t for r in titles.where(contains_pattern("t", term)).collect()]
    assert found("dogan") == found("D_g%n") == ["Doğan"]
    assert found("tara") == ["Țara"] and found("café") == found("c_fe") == ["Café"] and found("lodz") == ["Łódź"]


def test_rejected_event_ids_keep_every_digit(spark):
    large = 2 ** 53 + 1
    s = store(spark, books=[book("A", stock=5)], cart_events=[
        event(large, 1, "add", "A", 9, T0), event(large + 2, 1, "add", "A", 2, T0)])
    lines, rejected = carts.apply_cart_log(s, carts.clean_events(s.cart_events))
    assert [r.event_id for r in rejected.collect()] == [large]
    assert [r.made_by for r in lines.collect()] == [large + 2]


EDIT = ("seq long, isbn string, title string, publisher_id long, publication_year int, selling_price decimal(10,2), "
        "category string, quantity_in_stock int, minimum_threshold int, existing_authors array<long>, "
        "new_authors array<string>, image_name string, image_type string")


def test_every_edit_is_judged_and_the_last_accepted_one_applies(spark):
    s = store(spark, books=[book("A", stock=20)], authors=[{"author_id": 1, "author_name": "X", "created_at": T0}],
              publishers=[{"publisher_id": 1, "publisher_name": "P", "address": "x", "telephone": "0", "created_at": T0}],
              book_authors=[{"isbn": "A", "author_id": 1}])

    def edit(seq, isbn, title, stock, publisher=1, authors=(1,)):
        return (seq, isbn, title, publisher, 2000, None, "Art", stock, 10, list(authors), [], "a.png", "image/png")
    result = books_admin.edit_books(s, spark.createDataFrame([
        edit(1, "A", "Low", 5), edit(2, "A", "Clean Code", 15), edit(3, "A", "Below zero", -1), edit(4, "B", "None", 1),
        edit(5, "A", "No author", 3, authors=()), edit(6, "A", "No publisher", 3, publisher=999), edit(7, "A", " ", 3),
    ], EDIT), "2025-12-27")
    reasons = {r.seq: r.reason for r in result["outcome"].collect()}
    assert reasons == {1: None, 2: None, 3: "negative_stock", 4: "unknown_isbn", 5: "no_author", 6: "bad_publisher",
                       7: "missing_title"}
    row = result["books"].first()
    assert (row.title, row.quantity_in_stock) == ("Clean Code", 15) and row.image_url.startswith("clean_code_")
    assert result["book_authors"].count() == 1
    assert result["reorders"].count() == 1  # the first edit crossed the threshold, the second went back up


def test_customers_can_repeat_their_own_email(spark):
    people = [{"customer_id": k, "username": f"u{k}", "first_name": "A", "last_name": "B", "email": f"{k}@shop.example",
               "created_at": T0} for k in (1, 2, 3)]
    requests = spark.createDataFrame([
        (1, 1, "New", "Name", "same@shop.example"), (2, 2, "C", "D", "SAME@shop.example"),
        (3, 1, "Newer", "Name", "same@shop.example"), (4, 3, "E", "F", "1@shop.example")],
        "seq long, customer_id long, first_name string, last_name string, email string")
    result = customers.update_profiles(store(spark, customers=people), requests)
    assert {r.seq: r.reason for r in result["outcome"].collect()} == {1: None, 2: "email_taken", 3: None, 4: "email_taken"}
    assert result["customers"].where(F.col("customer_id") == 1).first().first_name == "Newer"
