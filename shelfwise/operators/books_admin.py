"""Bulk catalog maintenance: adding, editing and deleting books, author upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.claims import claim_in_order
from shelfwise.functions.windows import global_position
from shelfwise.functions.text import ci_ai_key, is_blank, trim_ws
from shelfwise.operators.inventory import REORDER_QUANTITY
from shelfwise.sources.tables import Store

COVER_TYPES = {"image/png": "png", "image/jpeg": "jpg", "image/jpg": "jpg", "image/gif": "gif"}
DEFAULT_THRESHOLD = 10


def _author_key(c) -> F.Column:
    """Authors match on the trimmed name, ignoring case and accents."""
    return ci_ai_key(trim_ws(c))


def resolve_authors(store: Store) -> DataFrame:
    """One canonical author (the smallest id) per group of equal names."""
    authors = store.authors.where(~is_blank("author_name")).withColumn("_k", _author_key("author_name"))
    canon = authors.groupBy("_k").agg(F.min("author_id").alias("canonical_author_id"))
    return authors.join(canon, "_k").select(
        "author_id", "author_name", "canonical_author_id",
        (F.col("author_id") == F.col("canonical_author_id")).alias("is_new"))


def link_authors(store: Store) -> DataFrame:
    """Book-author links pointing at canonical authors, one per pair."""
    canon = resolve_authors(store).select("author_id", "canonical_author_id")
    return store.book_authors.join(canon, "author_id").select(
        "isbn", F.col("canonical_author_id").alias("author_id")).distinct()


def delete_books(store: Store, requests: DataFrame) -> dict[str, DataFrame]:
    """Delete books (``isbn``) unless they were ever sold.

    A book with order lines is refused. Otherwise its cart lines, restocks
    and author links go with it; authors stay.
    """
    req = requests.select("isbn").distinct()

    def count_by_isbn(df: DataFrame, name: str) -> DataFrame:
        return df.join(req, "isbn", "left_semi").groupBy("isbn").agg(F.count(F.lit(1)).alias(name))

    sold = count_by_isbn(store.order_items, "order_lines")
    judged = req.join(sold, "isbn", "left").withColumn("order_lines", F.coalesce("order_lines", F.lit(0)))
    gone = judged.where(F.col("order_lines") == 0).select("isbn")
    cart = count_by_isbn(store.shopping_cart_items.join(gone, "isbn", "left_semi"), "removed_cart_lines")
    restocks = count_by_isbn(store.publisher_orders.join(gone, "isbn", "left_semi"), "removed_restocks")
    links = count_by_isbn(store.book_authors.join(gone, "isbn", "left_semi"), "removed_links")
    outcome = judged.join(cart, "isbn", "left").join(restocks, "isbn", "left").join(links, "isbn", "left").select(
        "isbn", F.col("order_lines").cast("bigint"),
        F.when(F.col("order_lines") > 0, "refused").otherwise("deleted").alias("outcome"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("removed_cart_lines", "removed_restocks", "removed_links")])

    def without(df: DataFrame) -> DataFrame:
        return df.join(gone, "isbn", "left_anti").select(*df.columns)

    return {"outcome": outcome, "books": without(store.books),
            "shopping_cart_items": without(store.shopping_cart_items),
            "publisher_orders": without(store.publisher_orders), "book_authors": without(store.book_authors)}


DELETE_BOOKS_SQL = """
WITH r AS (SELECT isbn FROM books WHERE selling_price IS NULL),
s AS (SELECT r.isbn, (SELECT COUNT(*) FROM order_items i WHERE i.isbn = r.isbn) AS order_lines FROM r)
SELECT isbn, order_lines, CASE WHEN order_lines > 0 THEN 'refused' ELSE 'deleted' END AS outcome,
       CASE WHEN order_lines > 0 THEN 0 ELSE (SELECT COUNT(*) FROM shopping_cart_items c WHERE c.isbn = s.isbn) END AS removed_cart_lines,
       CASE WHEN order_lines > 0 THEN 0 ELSE (SELECT COUNT(*) FROM publisher_orders p WHERE p.isbn = s.isbn) END AS removed_restocks,
       CASE WHEN order_lines > 0 THEN 0 ELSE (SELECT COUNT(*) FROM book_authors l WHERE l.isbn = s.isbn) END AS removed_links
FROM s
"""


def _slug(c: str) -> F.Column:
    """A title as part of a file name: lower case, with ``_`` for every character but a-z and 0-9."""
    return F.regexp_replace(F.lower(F.col(c)), "[^a-z0-9]", "_")


def _cover_name(as_of: str) -> F.Column:
    """``slug_epoch.ext`` for an uploaded PNG, JPEG or GIF cover, else NULL."""
    ext = F.lower(trim_ws("image_type"))
    mapped = F.coalesce(*[F.when(ext == k, F.lit(v)) for k, v in COVER_TYPES.items()])
    epoch = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                             F.lit(as_of).cast("date").cast("timestamp_ntz"))
    return F.when(F.col("image_name").isNotNull() & mapped.isNotNull(),
                  F.concat(_slug("title"), F.lit("_"), epoch.cast("string"), F.lit("."), mapped))


def get_or_create_authors(store: Store, req: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """Get or create the authors named in requests (``seq, new_authors``).

    Returns ``(links, new_authors)``: ``seq, author_id`` for every named
    author, and the authors created (one per new name, the first request
    naming it wins the spelling).
    """
    names = req.select("seq", F.explode_outer("new_authors").alias("name")).where(~is_blank("name")).select(
        "seq", trim_ws("name").alias("name"))
    names = names.withColumn("_k", _author_key("name"))
    known = store.authors.where(~is_blank("author_name")).groupBy(_author_key("author_name").alias("_k")).agg(
        F.min("author_id").alias("author_id"))
    firsts = names.join(known, "_k", "left_anti").groupBy("_k").agg(
        F.min_by(F.struct("seq", "name"), "seq").alias("_first"))
    top = F.coalesce(store.authors.select(F.max("author_id")).scalar(), F.lit(0))
    stamp = F.lit(as_of).cast("date").cast("timestamp_ntz")
    # New authors are numbered after the current top id, in (request, name) order.
    created = firsts.select("_k", F.col("_first.seq").alias("_seq"), F.col("_first.name").alias("author_name"))
    created = global_position(created, [F.col("_seq"), F.col("author_name")], "_n")
    created = created.withColumn("author_id", top + F.col("_n"))
    ids = known.unionByName(created.select("_k", "author_id"))
    links = names.join(ids, "_k").select("seq", "author_id")
    return links, created.select("author_id", "author_name", stamp.alias("created_at"))


def add_books(store: Store, requests: DataFrame, as_of: str) -> dict[str, DataFrame]:
    """Add new books with authors and covers.

    Requests: ``seq, isbn, title, publisher_id, publication_year,
    selling_price, category, quantity_in_stock, minimum_threshold,
    existing_authors array<long>, new_authors array<string>, image_name,
    image_type``. Required: ISBN (up to 13 characters), title, a
    publisher id above 0 that exists, a category and at least one real
    author. Defaults: year of as_of, stock 0, threshold 10. An ISBN already
    in the catalog, or taken by an earlier request, rejects. Author ids
    given twice are linked once.
    """
    stamp = F.lit(as_of).cast("date").cast("timestamp_ntz")
    pubs = store.publishers.select("publisher_id", F.lit(True).alias("_pub"))
    req = requests.withColumn("isbn", trim_ws("isbn")).withColumn("title", trim_ws("title"))
    existing_ids = store.authors.select(F.col("author_id").alias("_a"))
    given = req.select("seq", F.explode_outer("existing_authors").alias("_a")).where(F.col("_a") > 0).join(
        existing_ids, "_a", "left_semi").groupBy("seq").agg(F.count(F.lit(1)).alias("_n_given"))
    named = req.select("seq", F.explode_outer("new_authors").alias("_n")).where(~is_blank("_n")).groupBy(
        "seq").agg(F.count(F.lit(1)).alias("_n_named"))
    req = req.join(pubs, "publisher_id", "left").join(given, "seq", "left").join(named, "seq", "left")
    has_author = (F.coalesce("_n_given", F.lit(0)) + F.coalesce("_n_named", F.lit(0))) > 0
    reason = (F.when(is_blank("isbn") | (F.length("isbn") > 13), "bad_isbn")
              .when(is_blank("title"), "missing_title")
              .when(F.coalesce(F.col("publisher_id") <= 0, F.lit(True)) | F.col("_pub").isNull(), "bad_publisher")
              .when(is_blank("category"), "missing_category")
              .when(~has_author, "no_author"))
    req = req.withColumn("reason", reason)
    in_catalog = store.books.select("isbn", F.lit(True).alias("_dup"))
    req = req.join(in_catalog, "isbn", "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("_dup"), F.lit("duplicate_isbn"))))
    claims = claim_in_order(req.where(F.col("reason").isNull()).select("seq", "isbn"), ["isbn"])
    req = req.join(claims, "seq", "left").withColumn(
        "reason", F.coalesce("reason", F.when(~F.coalesce("accepted", F.lit(False)), F.lit("duplicate_isbn"))))
    ok = req.where(F.col("reason").isNull())
    new_books = ok.select(
        "isbn", "title", "publisher_id",
        F.coalesce("publication_year", F.year(stamp)).cast("int").alias("publication_year"),
        F.col("selling_price").cast("decimal(10,2)").alias("selling_price"), trim_ws("category").alias("category"),
        _cover_name(as_of).alias("image_url"),
        F.coalesce("quantity_in_stock", F.lit(0)).cast("int").alias("quantity_in_stock"),
        F.coalesce("minimum_threshold", F.lit(DEFAULT_THRESHOLD)).cast("int").alias("minimum_threshold"),
        stamp.alias("created_at"), stamp.alias("updated_at"))
    named_links, new_authors = get_or_create_authors(store, ok.select("seq", "new_authors"), as_of)
    given_links = ok.select("seq", F.explode("existing_authors").alias("author_id")).join(
        existing_ids.withColumnRenamed("_a", "author_id"), "author_id", "left_semi")
    links = given_links.unionByName(named_links).join(ok.select("seq", "isbn"), "seq").select(
        "isbn", "author_id").distinct()
    return {"outcome": req.select("seq", "isbn", F.col("reason").isNull().alias("accepted"), "reason"),
            "books": store.books.unionByName(new_books),
            "authors": store.authors.unionByName(new_authors),
            "book_authors": store.book_authors.unionByName(links)}


def edit_books(store: Store, requests: DataFrame, as_of: str) -> dict[str, DataFrame]:
    """Apply book edits (same columns as :func:`add_books`).

    Every request is judged and gets an outcome. Refused are unknown ISBNs,
    blank titles, unknown publishers, edits that leave the book without an
    author, and stock below 0. Per ISBN the last accepted edit wins.
    Editable fields are overwritten, the cover is kept unless a new one is
    given, all author links are replaced and ``updated_at`` moves to as_of.
    Each accepted edit that takes the stock from at or above the threshold
    to below it raises a Pending restock.
    """
    stamp = F.lit(as_of).cast("date").cast("timestamp_ntz")
    books = store.books
    authors = store.authors.select(F.col("author_id").alias("_a"))
    given = requests.select("seq", F.explode("existing_authors").alias("_a")).join(authors, "_a", "left_semi")
    named = requests.select("seq", F.explode("new_authors").alias("_n")).where(~is_blank("_n"))
    authored = given.select("seq").union(named.select("seq")).distinct().withColumn("_authored", F.lit(True))
    judged = (requests.withColumn("isbn", trim_ws("isbn"))
              .join(books.select("isbn", F.lit(True).alias("_book")), "isbn", "left")
              .join(store.publishers.select("publisher_id", F.lit(True).alias("_pub")), "publisher_id", "left")
              .join(authored, "seq", "left")
              .withColumn("reason", F.when(F.col("_book").isNull(), "unknown_isbn")
                          .when(is_blank("title"), "missing_title").when(F.col("_pub").isNull(), "bad_publisher")
                          .when(F.col("_authored").isNull(), "no_author")
                          .when(F.col("quantity_in_stock") < 0, "negative_stock"))
              .drop("_book", "_pub", "_authored"))
    accepted = judged.where(F.col("reason").isNull()).drop("reason")
    ok = accepted.groupBy("isbn").agg(F.max_by(F.struct(*[c for c in accepted.columns if c != "isbn"]), "seq").alias(
        "r")).select("isbn", "r.*")
    cover = _cover_name(as_of)
    edits = ok.select(
        "isbn", trim_ws("title").alias("_title"), F.col("publisher_id").alias("_pub"),
        F.col("publication_year").cast("int").alias("_year"), F.col("selling_price").cast("decimal(10,2)").alias("_price"),
        trim_ws("category").alias("_cat"), cover.alias("_cover"),
        F.col("quantity_in_stock").cast("int").alias("_stock"), F.col("minimum_threshold").cast("int").alias("_thr"))
    j = books.join(edits, "isbn", "left")
    edited = F.col("_title").isNotNull()
    after = j.select(
        "isbn", F.coalesce("_title", "title").alias("title"), F.coalesce("_pub", "publisher_id").alias("publisher_id"),
        F.when(edited, F.col("_year")).otherwise(F.col("publication_year")).alias("publication_year"),
        F.when(edited, F.col("_price")).otherwise(F.col("selling_price")).alias("selling_price"),
        F.coalesce("_cat", "category").alias("category"), F.coalesce("_cover", "image_url").alias("image_url"),
        F.when(edited, F.coalesce("_stock", "quantity_in_stock")).otherwise(F.col("quantity_in_stock")).alias(
            "quantity_in_stock"),
        F.when(edited, F.coalesce("_thr", "minimum_threshold")).otherwise(F.col("minimum_threshold")).alias(
            "minimum_threshold"),
        "created_at", F.when(edited, stamp).otherwise(F.col("updated_at")).alias("updated_at"))
    named_links, new_authors = get_or_create_authors(store, ok.select("seq", "new_authors"), as_of)
    existing_ids = store.authors.select("author_id")
    given = ok.select("seq", F.explode_outer("existing_authors").alias("author_id")).join(
        existing_ids, "author_id", "left_semi")
    new_links = given.unionByName(named_links).join(ok.select("seq", "isbn"), "seq").select(
        "isbn", "author_id").distinct()
    links = store.book_authors.join(ok.select("isbn"), "isbn", "left_anti").unionByName(new_links)
    # Stock and threshold before each accepted edit: those of the edit before it, or the book's.
    start = books.select("isbn", F.lit(None).cast("long").alias("seq"), "quantity_in_stock", "minimum_threshold")
    chain = start.join(ok.select("isbn"), "isbn", "left_semi").unionByName(accepted.select(*start.columns))
    earlier = Window.partitionBy("isbn").orderBy(F.col("seq").asc_nulls_first())
    known = [F.last(c, ignorenulls=True).over(earlier).alias(c) for c in ("quantity_in_stock", "minimum_threshold")]
    steps = chain.select("isbn", "seq", *known).select(
        "*", F.lag("quantity_in_stock").over(earlier).alias("_q"), F.lag("minimum_threshold").over(earlier).alias("_t"))
    reorders = steps.where("_q >= _t and quantity_in_stock < minimum_threshold").select(
        "isbn", F.lit(REORDER_QUANTITY).cast("int").alias("quantity_ordered"), stamp.alias("order_date"),
        F.lit("Pending").alias("order_status"))
    return {"outcome": judged.select("seq", "isbn", F.col("reason").isNull().alias("accepted"), "reason"),
            "books": after, "authors": store.authors.unionByName(new_authors), "book_authors": links,
            "reorders": reorders}
