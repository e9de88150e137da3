"""Catalog views, search and pick lists.

Author names are aggregated per ISBN before they are joined to books
(many-to-many through ``book_authors``), so the book scan is never
multiplied by its links. Lists are sorted in binary string order; a link
to an unknown author is skipped and repeated link rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import contains_pattern, shop_key, status_is, trim_ws
from shelfwise.functions.windows import global_position
from shelfwise.sources.tables import Store

BOOK_DETAIL_COLUMNS = (
    "isbn", "title", "authors", "publisher_name", "publication_year", "selling_price", "category",
    "image_url", "quantity_in_stock", "minimum_threshold",
)


def _links(store: Store, isbns: DataFrame | None = None) -> DataFrame:
    links = store.book_authors.select("isbn", "author_id")
    if isbns is not None:
        links = links.join(isbns.select("isbn"), "isbn", "left_semi")
    return links.join(store.authors.select("author_id", "author_name"), "author_id")


def author_names(store: Store, isbns: DataFrame | None = None, distinct_names: bool = False) -> DataFrame:
    """``isbn, authors``: linked author names sorted and joined with ', '.

    Each distinct link counts once; with ``distinct_names`` equal names are
    also listed once. Books without a usable link get no row.
    """
    links = _links(store, isbns)
    if distinct_names:
        names = F.array_sort(F.array_distinct(F.collect_list("author_name")))
    else:
        pairs = F.array_sort(F.array_distinct(F.collect_list(F.struct("author_name", "author_id"))))
        names = F.transform(pairs, lambda p: p["author_name"])
    return links.groupBy("isbn").agg(F.array_join(names, ", ").alias("authors"))


def book_details(store: Store, books: DataFrame | None = None) -> DataFrame:
    """One row per book with sorted author names and publisher name."""
    books = store.books if books is None else books
    names = author_names(store)
    publishers = store.publishers.select("publisher_id", "publisher_name")
    return books.join(names, "isbn", "left").join(publishers, "publisher_id", "left").select(
        *BOOK_DETAIL_COLUMNS)


BOOK_DETAILS_SQL = """
WITH names AS (
  SELECT isbn, string_agg(author_name, ', ' ORDER BY author_name) AS authors
  FROM (SELECT DISTINCT l.isbn, l.author_id, a.author_name FROM book_authors l JOIN authors a ON a.author_id = l.author_id)
  GROUP BY isbn)
SELECT b.isbn, b.title, n.authors, p.publisher_name, b.publication_year, b.selling_price, b.category,
       b.image_url, b.quantity_in_stock, b.minimum_threshold
FROM books b LEFT JOIN names n ON n.isbn = b.isbn LEFT JOIN publishers p ON p.publisher_id = b.publisher_id
"""


def _term(value: str | None) -> str | None:
    if value is None:
        return None
    value = value.strip(" \t\n\r\x0b\x0c")
    return value or None


def search_books(store: Store, search: str | None = None, category: str | None = None,
                 author: str | None = None) -> DataFrame:
    """Catalog search: every given filter must pass; sorted by title, then ISBN.

    ``search`` matches title or ISBN, ``author`` the joined author names
    (so it may match across two names), both ignoring case and accents,
    with ``%`` and ``_`` acting as wildcards. ``category`` is an equality
    that also ignores trailing spaces.
    """
    search, category, author = _term(search), _term(category), _term(author)
    books = store.books
    if search is not None:
        books = books.where(contains_pattern("title", search) | contains_pattern("isbn", search))
    if category is not None:
        books = books.where(shop_key("category") == shop_key(F.lit(category)))
    out = book_details(store, books)
    if author is not None:
        out = out.where(contains_pattern("authors", author))
    return out.orderBy("title", "isbn")


SEARCH_BOOKS_SQL = """
WITH names AS (
  SELECT isbn, string_agg(author_name, ', ' ORDER BY author_name) AS authors
  FROM (SELECT DISTINCT l.isbn, l.author_id, a.author_name FROM book_authors l JOIN authors a ON a.author_id = l.author_id)
  GROUP BY isbn),
d AS (
  SELECT b.isbn, b.title, n.authors, p.publisher_name, b.publication_year, b.selling_price, b.category,
         b.image_url, b.quantity_in_stock, b.minimum_threshold
  FROM books b LEFT JOIN names n ON n.isbn = b.isbn LEFT JOIN publishers p ON p.publisher_id = b.publisher_id)
SELECT * FROM d
WHERE (strip_accents(lower(title)) LIKE '%garden%' OR lower(isbn) LIKE '%garden%')
  AND strip_accents(lower(rtrim(category))) = 'history'
  AND strip_accents(lower(authors)) LIKE '%ven%'
ORDER BY title, isbn
"""


def admin_catalog(store: Store) -> DataFrame:
    """Every book with publisher name, linked author ids and names, by title."""
    links = _links(store)
    pairs = F.array_sort(F.array_distinct(F.collect_list(F.struct("author_id", "author_name"))))
    per_book = links.groupBy("isbn").agg(pairs.alias("_pairs")).select(
        "isbn",
        F.array_join(F.transform("_pairs", lambda p: p["author_id"].cast("string")), ",").alias("author_ids"),
        F.array_join(F.transform("_pairs", lambda p: p["author_name"]), ", ").alias("authors"))
    publishers = store.publishers.select("publisher_id", "publisher_name")
    books = store.books
    return books.join(publishers, "publisher_id", "left").join(per_book, "isbn", "left").select(
        *books.columns, "publisher_name", "author_ids", "authors").orderBy("title", "isbn")


ADMIN_CATALOG_SQL = """
WITH l AS (SELECT DISTINCT x.isbn, x.author_id, a.author_name FROM book_authors x JOIN authors a ON a.author_id = x.author_id),
n AS (SELECT isbn, string_agg(CAST(author_id AS VARCHAR), ',' ORDER BY author_id) AS author_ids,
             string_agg(author_name, ', ' ORDER BY author_id) AS authors FROM l GROUP BY isbn)
SELECT b.*, p.publisher_name, n.author_ids, n.authors
FROM books b LEFT JOIN publishers p ON p.publisher_id = b.publisher_id LEFT JOIN n ON n.isbn = b.isbn
ORDER BY b.title, b.isbn
"""


def _low(books: DataFrame) -> DataFrame:
    return books.where(F.col("quantity_in_stock") < F.col("minimum_threshold"))


def low_stock_books(store: Store) -> DataFrame:
    """Books below their threshold, with the shortfall to reorder."""
    low = _low(store.books)
    names = author_names(store, isbns=low.select("isbn"))
    publishers = store.publishers.select("publisher_id", "publisher_name")
    return low.join(names, "isbn", "left").join(publishers, "publisher_id", "left").select(
        "isbn", "title", "authors", "publisher_name", "quantity_in_stock", "minimum_threshold",
        (F.col("minimum_threshold").cast("bigint") - F.col("quantity_in_stock")).alias("reorder_quantity"))


LOW_STOCK_BOOKS_SQL = """
WITH names AS (
  SELECT isbn, string_agg(author_name, ', ' ORDER BY author_name) AS authors
  FROM (SELECT DISTINCT l.isbn, l.author_id, a.author_name FROM book_authors l JOIN authors a ON a.author_id = l.author_id)
  GROUP BY isbn)
SELECT b.isbn, b.title, n.authors, p.publisher_name, b.quantity_in_stock, b.minimum_threshold,
       CAST(b.minimum_threshold AS BIGINT) - b.quantity_in_stock AS reorder_quantity
FROM books b LEFT JOIN names n ON n.isbn = b.isbn LEFT JOIN publishers p ON p.publisher_id = b.publisher_id
WHERE b.quantity_in_stock < b.minimum_threshold
"""


def low_stock_alert(store: Store, k: int = 5) -> DataFrame:
    """The k low-stock books with the fewest copies (not the largest shortfall)."""
    publishers = store.publishers.select("publisher_id", "publisher_name")
    return _low(store.books).join(publishers, "publisher_id").select(
        "isbn", "title", "quantity_in_stock", "minimum_threshold", "publisher_name"
    ).orderBy("quantity_in_stock", "isbn").limit(k)


LOW_STOCK_ALERT_SQL = """
SELECT b.isbn, b.title, b.quantity_in_stock, b.minimum_threshold, p.publisher_name
FROM books b JOIN publishers p ON p.publisher_id = b.publisher_id
WHERE b.quantity_in_stock < b.minimum_threshold ORDER BY b.quantity_in_stock, b.isbn LIMIT 5
"""


def stock_status(store: Store) -> DataFrame:
    """Per book: in stock, low, and the Out / Low / OK label."""
    q, t = F.col("quantity_in_stock"), F.col("minimum_threshold")
    status = (F.when(q.isNull() | (q <= 0), "Out").when(t.isNotNull() & (q < t), "Low").otherwise("OK"))
    return store.books.select("isbn", (q > 0).alias("in_stock"), (q < t).alias("is_low"),
                              status.alias("status"))


STOCK_STATUS_SQL = """
SELECT isbn, quantity_in_stock > 0 AS in_stock, quantity_in_stock < minimum_threshold AS is_low,
       CASE WHEN quantity_in_stock IS NULL OR quantity_in_stock <= 0 THEN 'Out'
            WHEN minimum_threshold IS NOT NULL AND quantity_in_stock < minimum_threshold THEN 'Low'
            ELSE 'OK' END AS status
FROM books
"""


def _pick_list(df: DataFrame, id_col: str, name_col: str) -> DataFrame:
    order = [shop_key(name_col), F.col(id_col)]
    return global_position(df.select(id_col, name_col), order, "position").select(id_col, name_col, "position")


def lookup_authors(store: Store) -> DataFrame:
    """Author pick list: position by name, ignoring case, accents and trailing spaces."""
    return _pick_list(store.authors, "author_id", "author_name")


def lookup_publishers(store: Store) -> DataFrame:
    return _pick_list(store.publishers, "publisher_id", "publisher_name")


def lookup_titles(store: Store) -> DataFrame:
    return _pick_list(store.books, "isbn", "title")


def resolve_covers(store: Store, cover_files: DataFrame, default: str = "default.png") -> DataFrame:
    """Each book's cover image, or ``default`` when unset or the file is missing.

    ``cover_files`` lists the file names present in the cover folder (one
    column ``name``), for example from :func:`list_cover_files`.
    """
    present = cover_files.select(F.col("name").alias("image_url")).distinct()
    books = store.books.select("isbn", "image_url")
    found = books.join(present.withColumn("_found", F.lit(True)), "image_url", "left")
    return found.select("isbn", F.when(F.col("_found"), F.col("image_url")).otherwise(F.lit(default)).alias("image"))


def list_cover_files(spark, folder: str) -> DataFrame:
    """File names in a cover folder; reads paths only, never file contents."""
    files = spark.read.format("binaryFile").load(folder).select("path")
    return files.select(F.element_at(F.split("path", "/"), -1).alias("name"))


def low_stock_with_restocks(store: Store) -> DataFrame:
    """Low-stock books with their open (Pending) restocks and whether they cover the shortfall."""
    low = _low(store.books).select(
        "isbn", (F.col("minimum_threshold").cast("bigint") - F.col("quantity_in_stock")).alias("shortfall"))
    pending = store.publisher_orders.where(status_is("order_status", "Pending")).groupBy("isbn").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity_ordered").alias("q"))
    return low.join(pending, "isbn", "left").select(
        "isbn", "shortfall", F.coalesce("n", F.lit(0)).cast("bigint").alias("pending_orders"),
        F.coalesce("q", F.lit(0)).cast("bigint").alias("pending_quantity"),
    ).withColumn("covered", F.col("pending_quantity") >= F.col("shortfall"))


LOW_STOCK_WITH_RESTOCKS_SQL = """
WITH p AS (SELECT isbn, COUNT(*) AS n, SUM(quantity_ordered) AS q FROM publisher_orders
           WHERE lower(rtrim(order_status)) = 'pending' GROUP BY isbn)
SELECT b.isbn, CAST(b.minimum_threshold AS BIGINT) - b.quantity_in_stock AS shortfall,
       COALESCE(p.n, 0) AS pending_orders, CAST(COALESCE(p.q, 0) AS BIGINT) AS pending_quantity,
       COALESCE(p.q, 0) >= CAST(b.minimum_threshold AS BIGINT) - b.quantity_in_stock AS covered
FROM books b LEFT JOIN p ON p.isbn = b.isbn WHERE b.quantity_in_stock < b.minimum_threshold
"""


def catalog_documents(store: Store) -> DataFrame:
    """``isbn, doc``: each catalog row as a JSON object with nulls kept."""
    details = book_details(store)
    doc = F.to_json(F.struct(*[F.col(c) for c in BOOK_DETAIL_COLUMNS]), {"ignoreNullFields": "false"})
    return details.select("isbn", doc.alias("doc"))
