"""Finding and removing personal data, with information-theoretic sanitisation.

Patterns find the protected entities: e-mail and IP addresses, card and
phone numbers. Removing them may not be enough: a name or nickname that
keeps appearing with one address gives it away by itself. So for each
entity and each word of its texts, the corpus tells how much of the
entity's information the word discloses::

    disclosure = log2(N * both / (texts with the word * mentions of the entity)) / log2(N / mentions)

1 means that the word stands for the entity, 0 that it says nothing. Words
that reach the threshold are removed everywhere, like the entities.

Copies of one text disclose nothing new. All counts are therefore in groups
of near copies: each group counts once, shared evenly among its distinct
texts, and a word is only evidence when several groups hold it with the entity.

Everything runs as DataFrame expressions. No pattern crosses a line break or
tries a run of characters twice, so very long texts take linear time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.copies import near_copies, sketch
from shelfwise.llm.tables import stored

# Kinds of protected entities in the order of results. Possessive quantifiers and the checks that a match starts at a
# run's first character (or where the last match ended) find the same matches as the plain patterns, without retries.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PARTS = r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)){3}$"
PLACEHOLDERS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[NAME]"}
LEAST_GROUPS = 3
DISCLOSURE = 0.8
BLOCK = 256


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(IP_PARTS)
    if kind == "card":
        return F.length(digits).between(16, 19) & F.coalesce(F.call_function("luhn_check", F.substring(digits, 1, 19)), F.lit(False))
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _running_sum(sizes: Column) -> tuple[Column, Column]:
    """Two steps to the running sum of an array, in blocks so that long arrays take linear time.

    The first column holds the blocks; the second takes it, named ``_blocks``.
    """
    count = F.size(sizes)
    blocks = F.when(count > 0, F.transform(F.sequence(F.lit(0), F.floor((count - 1) / BLOCK).cast("int")),
                                           lambda b: F.slice(sizes, b * BLOCK + 1, F.lit(BLOCK))))

    def sums(values: Column, start: Column) -> Column:
        return F.aggregate(values, F.array(start), lambda done, v: F.concat(done, F.array(F.element_at(done, -1) + v)))

    def total(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda t, v: t + v)

    before = sums(F.transform(F.col("_blocks"), total), F.lit(0))
    zipped = F.filter(F.arrays_zip(F.col("_blocks"), before.alias("before")), lambda z: z["_blocks"].isNotNull())
    ends = F.flatten(F.transform(zipped, lambda z: F.slice(sums(z["_blocks"], z["before"]), F.lit(2),
                                                           F.size(z["_blocks"]))))
    return blocks, ends


def find(texts: DataFrame, kind: str, pattern: Column) -> DataFrame:
    """Add ``_found``: the valid matches of ``pattern`` in ``text``, leftmost first and without overlap.

    Each is a struct of kind, start, end (code points, end exclusive) and value.
    """
    have = texts.withColumn("_m", F.regexp_extract_all("text", pattern, F.lit(0)))
    # Gaps between the matches; texts without a match skip all further work.
    have = have.withColumn("_gaps", F.when(F.size("_m") > 0, F.split("text", pattern, -1)))
    sizes = F.zip_with(F.slice("_gaps", F.lit(1), F.size("_m")), F.col("_m"), lambda g, m: F.length(g) + F.length(m))
    have = have.withColumn("_sizes", sizes)
    blocks, ends = _running_sum(F.col("_sizes"))
    have = have.withColumn("_blocks", blocks).withColumn("_ends", ends)
    rows = F.arrays_zip(F.col("_m").alias("value"), F.col("_ends").alias("end"))
    found = F.transform(F.filter(rows, lambda r: _valid(kind, r["value"])), lambda r: F.struct(
        F.lit(kind).alias("kind"), (r["end"] - F.length(r["value"])).alias("start"), r["end"].alias("end"),
        r["value"].alias("value")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    return have.withColumn("_found", F.coalesce(F.when(F.size("_m") > 0, found), none)).drop(
        "_m", "_gaps", "_sizes", "_blocks", "_ends")


def entities(texts: DataFrame) -> DataFrame:
    """Add ``spans`` with every protected entity, ordered by kind and start."""
    for kind, pattern in PATTERNS.items():
        texts = find(texts, kind, F.lit(pattern)).withColumnRenamed("_found", f"_{kind}")
    every = [f"_{kind}" for kind in PATTERNS]
    return texts.withColumn("spans", F.concat(*every)).drop(*every)


def _words(text: Column) -> Column:
    """All words outside addresses; the other entities hold no letters."""
    outside = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.regexp_extract_all(F.lower(outside), F.lit(r"\p{L}++"), F.lit(0))


def _text_id(text: Column | str) -> Column:
    return F.xxhash64(text)


def disclosing_words(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Rows of ``text_id`` and ``words``: the disclosing words that each distinct text holds.

    ``found`` has ``text_id`` and ``spans`` of the texts with entities.
    """
    # Texts are shorter than their lists of words, so the shuffle that finds distinct ones comes first.
    distinct = docs.groupBy(_text_id("text").alias("text_id")).agg(F.first("text").alias("text"))
    texts = stored(distinct.select("text_id", _words(F.col("text")).alias("all")).select(
        "text_id", F.array_distinct("all").alias("words"), F.transform("all", lambda w: F.hash(w)).alias("codes")).select(
            "text_id", "words", sketch("codes").alias("sketch")), "texts")
    copies = near_copies(texts)

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.join(copies, "text_id", "left").withColumn("share", F.coalesce("share", F.lit(1.0))).withColumn(
            "group_id", F.coalesce("group_id", "text_id"))

    total = F.lit(grouped(texts.select("text_id")).agg(F.sum("share")).first()[0] or 0.0)
    near = grouped(found.select("text_id", F.explode("spans").alias("s")).select("text_id", F.concat_ws(
        ":", "s.kind", F.lower(F.regexp_replace("s.value", r"[\x20()-]", ""))).alias("entity")).distinct())
    mentions = near.groupBy("entity").agg(F.sum("share").alias("mentions"), F.count_distinct("group_id").alias("groups")).where(
        (F.col("groups") >= LEAST_GROUPS) & (total > F.col("mentions"))).drop("groups")
    near = stored(near.join(mentions, "entity"), "near")
    most = near.agg(F.max("mentions")).first()[0]

    def telling(both: Column, mentions: Column) -> Column:
        # The small allowance keeps sums of shares from missing the threshold by rounding.
        return F.log2(total * both / (F.col("texts") * mentions)) >= DISCLOSURE * F.log2(total / mentions) - 1e-9

    # A word discloses most when all mentions hold it. That bound keeps common words out of the joins.
    counted = grouped(texts.select("text_id", "words")).select("share", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("share").alias("texts"), F.count(F.lit(1)).alias("rows")).where(f"rows >= {LEAST_GROUPS}").drop("rows")
    counted = counted.where(telling(F.lit(most), F.lit(most)))
    held = texts.select("text_id", F.explode("words").alias("word"))
    beside = texts.join(near.select("text_id").distinct(), "text_id", "left_semi").select(
        "text_id", F.explode("words").alias("word")).join(counted, "word")
    told = beside.join(near, "text_id").where(telling(F.col("mentions"), F.col("mentions"))).groupBy(
        "entity", "word", "mentions", "texts").agg(F.sum("share").alias("both"), F.count_distinct("group_id").alias("groups")).where(
            (F.col("groups") >= LEAST_GROUPS) & telling(F.col("both"), F.col("mentions"))).select("word").distinct()
    return held.join(stored(told, "told"), "word").groupBy("text_id").agg(F.sort_array(F.collect_set("word")).alias("words"))


def _word_pattern(words: Column) -> Column:
    return F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(words, "|"), F.lit(r")(?!\p{L})"))


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: entities first, then disclosing words of kind ``term``.

    Null texts count as empty and have no spans. Rows that share a
    ``doc_id`` keep a row each.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = stored(entities(texts).select(_text_id("text").alias("text_id"), "spans").where(F.size("spans") > 0), "entities")
    words = stored(disclosing_words(texts, found), "words")
    marked = entities(texts.withColumn("text_id", _text_id("text")).join(words, "text_id", "left")).withColumn(
        "pattern", F.coalesce(_word_pattern(F.col("words")), F.lit(r"(?!)")))
    return find(marked, "term", F.col("pattern")).select("doc_id", F.concat("spans", "_found").alias("spans"))


def _replaced(texts: DataFrame, kind: str, pattern: Column) -> DataFrame:
    have = texts.withColumn("_m", F.regexp_extract_all("text", pattern, F.lit(0)))
    # One more gap than matches: the last gap meets null.
    pieces = F.zip_with(F.split("text", pattern, -1), F.col("_m"), lambda gap, m: F.concat(gap, F.coalesce(
        F.when(m.isNotNull() & _valid(kind, m), F.lit(PLACEHOLDERS[kind])).otherwise(m), F.lit(""))))
    return have.withColumn("text", F.when(F.size("_m") > 0, F.array_join(pieces, "")).otherwise(F.col("text"))).drop("_m")


def sanitise(docs: DataFrame) -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced by placeholders; null texts stay null."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = stored(entities(texts).select(_text_id("text").alias("text_id"), "spans").where(F.size("spans") > 0), "entities")
    words = stored(disclosing_words(texts, found), "words").select(F.col("text_id").alias("_text_id"), F.col("words").alias("_disclosing"))
    clean = docs.withColumn("_text_id", _text_id(F.coalesce("text", F.lit("")))).join(words, "_text_id", "left")
    for kind, pattern in PATTERNS.items():
        clean = _replaced(clean, kind, F.lit(pattern))
    clean = _replaced(clean, "term", F.coalesce(_word_pattern(F.col("_disclosing")), F.lit(r"(?!)")))
    return clean.select(*docs.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the entities' places and the list of all spans."""
    spans = personal_spans(spark.read.parquet(f"{root}/documents.parquet"))
    return spans.select(
        "doc_id", *[_count(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "term")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))
