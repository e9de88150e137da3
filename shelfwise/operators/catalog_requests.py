"""Applying a log of catalog requests: books added, edited, restocked and deleted in turn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import is_blank, trim_ws
from shelfwise.functions.windows import global_position, running_aggregate
from shelfwise.operators.books_admin import DEFAULT_THRESHOLD, get_or_create_authors
from shelfwise.operators.integrity import LENGTH_LIMITS, broken_rules
from shelfwise.operators.inventory import REORDER_QUANTITY
from shelfwise.sources.tables import Store

CONTENT = ("title", "publisher_id", "publication_year", "selling_price", "category", "minimum_threshold")


def _judge_alone(store: Store, requests: DataFrame) -> DataFrame:
    """Cleaned requests in order (``seq``), with a ``reason`` where one fails whatever came before."""
    reqs = global_position(requests, [F.col("requested_at"), F.col("request_id")], "seq").select(
        "*", F.lit(None).cast("string").alias("image_url")).withColumn("isbn", trim_ws("isbn")).withColumn(
        "title", trim_ws("title")).withColumn("new_authors", F.coalesce(
            F.filter(F.transform("authors", trim_ws), lambda name: F.length(name) > 0), F.array().cast("array<string>")))
    publishers = store.publishers.select("publisher_id", F.lit(True).alias("_publisher"))
    deletes = reqs.where("action = 'delete'").select("isbn").distinct()
    sold = store.order_items.join(deletes, "isbn", "left_semi").select("isbn").distinct().withColumn("_sold", F.lit(True))
    writes = F.col("action").isin("add", "edit")
    long_name = F.exists("new_authors", lambda name: F.length(name) > LENGTH_LIMITS["authors"]["author_name"])
    reason = (F.when(~F.col("action").isin("add", "edit", "stock", "delete"), "unknown_action")
              .when(is_blank("isbn"), "missing_isbn")
              .when(writes & is_blank("title"), "missing_title")
              .when(writes & is_blank("category"), "missing_category")
              .when(writes & (F.size("new_authors") == 0), "no_author")
              .when(writes & F.col("_publisher").isNull(), "bad_publisher")
              .when(writes & ((F.size(broken_rules("books")) > 0) | long_name), "bad_value")
              .when((F.col("action") == "stock") & (F.col("quantity_in_stock") < 0), "negative_stock")
              .when((F.col("action") == "delete") & F.col("_sold"), "has_orders"))
    return reqs.join(publishers, "publisher_id", "left").join(sold, "isbn", "left").withColumn("reason", reason)


def apply_catalog_requests(store: Store, requests: DataFrame, as_of: str, block: int = 4096) -> dict[str, DataFrame]:
    """Apply ``catalog_requests`` one by one, by time and then id.

    ``add`` needs an ISBN that is not in the catalog at that moment, every
    other action one that is. ``add`` and ``edit`` overwrite the book's
    columns and authors; ``stock`` overwrites the stock and is refused below
    0; ``delete`` is refused for books ever sold and takes the book's cart
    lines, restocks and author links along. Every edit or stock change from
    at least the threshold to below it raises a Pending restock.

    Whether a book exists before a request follows from the last valid add
    or delete before it, and its stock from the last accepted change: both
    are running maxima over blocks of requests, so a book with very many
    requests is spread over tasks.

    Returns the changed tables, ``refused`` requests with reasons, and
    ``summary``: one row per remaining book with its authors and reorders.
    """
    stamp = F.lit(as_of).cast("date").cast("timestamp_ntz")
    stored = store.books.select("isbn", F.col("quantity_in_stock").alias("_stock"),
                                F.col("minimum_threshold").alias("_threshold"), F.lit(True).alias("_stored"))
    action = F.col("action")
    toggles = F.col("reason").isNull() & action.isin("add", "delete")
    alone = _judge_alone(store, requests).withColumn("_block", F.floor(F.col("seq") / block)).withColumn(
        "_toggle", F.when(toggles, F.struct("seq", (action == "add").alias("added"))))
    exists = F.coalesce("_before.added", "_stored", F.lit(False))
    judged = running_aggregate(alone, ["isbn"], "_block", ["seq"], "_toggle", "_before", how="max",
                               include_current=False).join(stored, "isbn", "left").select(
        "seq", "request_id", "action", "isbn", "title", "publisher_id", "category", "new_authors", "_block", "_stock",
        "_threshold", F.coalesce("publication_year", F.year(stamp)).alias("publication_year"),
        F.coalesce("selling_price", F.lit(0)).cast("decimal(10,2)").alias("selling_price"),
        F.coalesce("quantity_in_stock", F.lit(0)).alias("quantity_in_stock"),
        F.coalesce("minimum_threshold", F.lit(DEFAULT_THRESHOLD)).alias("minimum_threshold"),
        F.coalesce("reason", F.when((action == "add") & exists, "duplicate_isbn")
                   .when((action != "add") & ~exists, "unknown_isbn")).alias("reason")).checkpoint()
    accepted = judged.where(F.col("reason").isNull())
    writes = action.isin("add", "edit")
    state = accepted.groupBy("isbn").agg(
        F.max_by(action != "delete", "seq").alias("_remains"),
        F.max_by("quantity_in_stock", F.when(action != "delete", F.col("seq"))).alias("_quantity"),
        F.max_by(F.struct("seq", *CONTENT), F.when(writes, F.col("seq"))).alias("_new"),
        F.coalesce(F.max(F.when(action == "add", F.col("seq"))), F.lit(0)).alias("_added"),
        F.max(action == "delete").alias("_deleted")).checkpoint()

    changes = accepted.where(action != "delete").withColumn(
        "_set", F.struct("seq", F.col("quantity_in_stock").alias("n"))).withColumn(
        "_level", F.when(writes, F.struct("seq", F.col("minimum_threshold").alias("n"))))
    chain = running_aggregate(changes, ["isbn"], "_block", ["seq"], ["_set", "_level"], ["_set_before", "_level_before"],
                              how="max", include_current=False)
    level = F.coalesce("_level_before.n", "_threshold")
    crossed = (F.coalesce("_set_before.n", "_stock") >= level) & (
        F.col("quantity_in_stock") < F.when(writes, F.col("minimum_threshold")).otherwise(level))
    reorders = chain.where((action != "add") & crossed).select("isbn", "seq").join(
        state.where("_remains").select("isbn", "_added"), "isbn").where("seq > _added").select("isbn", "seq").checkpoint()

    kept = F.coalesce("_added", F.lit(0)) == 0
    values = {c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)) for c in CONTENT}
    touched = F.col("_remains").isNotNull()
    values |= {"quantity_in_stock": F.when(touched, F.col("_quantity")).otherwise(F.col("quantity_in_stock")),
               "image_url": F.when(kept, F.col("image_url")),
               "created_at": F.when(kept, F.col("created_at")).otherwise(stamp),
               "updated_at": F.when(touched, stamp).otherwise(F.col("updated_at"))}
    books = store.books.join(state, "isbn", "full").where(F.coalesce("_remains", F.lit(True))).select(
        *[values.get(c, F.col(c)).alias(c) for c in store.books.columns])

    named, new_authors = get_or_create_authors(store, accepted.where(writes).select("seq", "new_authors"), as_of)
    current = state.where("_remains and _new is not null").select("isbn", F.col("_new.seq").alias("seq"))
    relinked = state.where("_deleted or _new is not null").select("isbn")
    links = store.book_authors.join(relinked, "isbn", "left_anti").unionByName(
        named.join(current, "seq").select("isbn", "author_id").distinct()).checkpoint()

    gone = state.where("_deleted").select("isbn")
    restocks = store.publisher_orders
    top = F.coalesce(restocks.select(F.max("order_id")).scalar(), F.lit(0))
    raised = global_position(reorders, [F.col("seq")], "_n").select(
        (top + F.col("_n")).alias("order_id"), "isbn", F.lit(REORDER_QUANTITY).cast("int").alias("quantity_ordered"),
        stamp.alias("order_date"), F.lit("Pending").alias("order_status"),
        F.lit(None).cast("timestamp_ntz").alias("confirmed_date"))
    authors_of = links.groupBy("isbn").agg(F.countDistinct("author_id").alias("author_count"))
    reorders_of = reorders.groupBy("isbn").agg(F.count(F.lit(1)).alias("reorders"))
    summary = books.join(authors_of, "isbn", "left").join(reorders_of, "isbn", "left").select(
        "isbn", "title", "publisher_id", "publication_year", "selling_price", "category", "quantity_in_stock",
        "minimum_threshold", F.coalesce("author_count", F.lit(0)).alias("author_count"),
        F.coalesce("reorders", F.lit(0)).alias("reorders"))
    return {"summary": summary, "books": books, "authors": store.authors.unionByName(new_authors), "book_authors": links,
            "publisher_orders": restocks.join(gone, "isbn", "left_anti").select(*restocks.columns).unionByName(raised),
            "shopping_cart_items": store.shopping_cart_items.join(gone, "isbn", "left_anti").select(
                *store.shopping_cart_items.columns),
            "refused": judged.where(F.col("reason").isNotNull()).select("request_id", "action", "isbn", "reason")}
