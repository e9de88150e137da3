"""Document fingerprints from spot signatures.

Common words such as "the" or "und" are spread all over a text's prose.
Each occurrence is an anchor, and the next content words after it form a
chain. The set of a text's chains is its fingerprint: it stays much the same
when part of the text is edited, and unrelated texts share next to nothing.

Lists, tables and other languages have few such anchors. So the start of a
text and every content word whose hash is divisible by eight are anchors too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import tasks
from shelfwise.llm.words import NOT_TERM, ODD, mix, scan, slices

# Common words of English, German, French and Spanish.
COMMON_WORDS = """
a an and are as at be by for from in is it of on or that the this to was with
auf das dem den der die ein eine für ist mit nicht sich und von zu
au avec dans de des du en est et la le les par pas pour que qui sur un une
como con del el es las lo los no por se su una y
""".split()
CHAIN_WORDS = 2
CONTENT_ANCHORS = 8
LEAST_LIKENESS = 0.02
FIRST = -(1 << 63)


def _common() -> np.ndarray:
    return np.unique(scan(pa.array([" ".join(COMMON_WORDS)]), NOT_TERM).hashes())


def signatures(texts: pa.Array) -> list[np.ndarray]:
    """The sorted 32-bit hashes of each text's distinct chains; texts without words have none."""
    words = scan(texts, NOT_TERM)
    h, doc = words.hashes(), words.doc
    content = ~np.isin(h, _common())
    begins = np.zeros(len(h), dtype=bool)
    begins[words.first[:-1][np.diff(words.first) > 0]] = True
    anchor = np.flatnonzero(~content | (h % np.uint64(CONTENT_ANCHORS) == 0) | begins)
    place = np.flatnonzero(content)
    after = np.searchsorted(place, anchor, side="right")
    value = h[anchor]
    for k in range(CHAIN_WORDS):
        at = np.minimum(after + k, len(place) - 1)
        inside = (after + k < len(place)) & (doc[place[at]] == doc[anchor]) if len(place) else np.zeros(len(anchor), bool)
        step = np.where(inside, h[place[at]], np.uint64(k)) if len(place) else np.uint64(k)
        value = mix(value * np.uint64(ODD) + step)
    cell = np.unique((doc[anchor].astype(np.uint64) << np.uint64(32)) | (value >> np.uint64(32)))
    cuts = np.searchsorted(cell, np.arange(1, words.rows, dtype=np.uint64) << np.uint64(32))
    return np.split(cell.astype(np.uint32), cuts)


def likeness(x: np.ndarray, y: np.ndarray, least: float = LEAST_LIKENESS) -> float:
    """Jaccard similarity of two fingerprints; 0 if their lengths alone keep it below ``least``.

    Two empty fingerprints are alike.
    """
    if not len(x) and not len(y):
        return 1.0
    if min(len(x), len(y)) < least * max(len(x), len(y)):
        return 0.0
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return shared / (len(x) + len(y) - shared)


def written(signature: np.ndarray) -> str:
    """A fingerprint as text: eight hexadecimal digits for each chain, in order."""
    return signature.astype(">u4").tobytes().hex()


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the beginning of the following text."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


def _compare(group: pa.Table) -> pa.Table:
    """A run of documents in order of id, and at its end the one that follows."""
    group = group.sort_by([("visitor", "ascending"), ("place", "ascending"), ("text", "ascending")]).combine_chunks()
    own = group.num_rows - int(group.column("visitor").to_numpy().sum())
    out = []
    for part in slices(group.slice(0, own)):
        begin = sum(p.num_rows for p in out)
        many = part.num_rows
        texts = group.column("text").slice(begin, many + 1).to_pylist()
        changed = [edited(x, y) for x, y in zip(texts, texts[1:], strict=False)]
        marks, other = signatures(pa.array(texts, pa.large_string())), signatures(pa.array(changed, pa.large_string()))
        out.append(pa.table({
            "doc_id": part.column("doc_id"), "n_chars": pa.array([len(x) for x in texts[:many]], pa.int64()),
            "edited": pa.array(changed, pa.string()),
            "fingerprint": [written(x) for x in marks[:many]], "edited_fingerprint": [written(x) for x in other],
            "near_edited": [likeness(x, y) for x, y in zip(marks, other, strict=False)],
            "near_next": [likeness(x, y) for x, y in zip(marks, marks[1:], strict=False)]}))
    return pa.concat_tables(out)


RESULT = ("doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string,"
          " near_edited double, near_next double")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of its edited form, and their likeness to each other and to the next text's.

    The next document is the one with the next higher ``doc_id``; the first
    follows the last. Null texts count as empty. Rows without ``doc_id``
    come first; rows that share one follow each other in order of text.

    Documents are cut into as many runs of neighbouring ids as there are
    shuffle partitions, twice over. The first document of each run also
    visits the run before, so each text is shuffled once.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(FIRST)).alias("place"),
                       F.coalesce("text", F.lit("")).alias("text"))
    runs = 2 * tasks(spark)
    cuts = rows.select(F.col("place").cast("double").alias("place")).approxQuantile(
        "place", [k / runs for k in range(1, runs)], 1 / (8 * runs))
    cuts = np.unique(np.array(cuts, dtype=np.float64))

    @F.arrow_udf("int")
    def run_of(place: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, place.to_numpy().astype(np.float64), side="right").astype(np.int32))

    starts = rows.select("place", run_of("place").alias("run")).groupBy("run").agg(F.min("place").alias("place"))
    starts = sorted((r.run, r.place) for r in starts.collect())
    # One row per run: where its first document visits.
    visits = spark.createDataFrame([(place, starts[k - 1][0]) for k, (_, place) in enumerate(starts)],
                                   "place long, run int")
    visitors = rows.join(F.broadcast(visits), "place").select("doc_id", "place", "text", "run", F.lit(1).alias("visitor"))
    return rows.select("*", run_of("place").alias("run"), F.lit(0).alias("visitor")).unionByName(visitors).groupBy(
        "run").applyInArrow(_compare, RESULT)


def fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of the ``documents`` table, with a digest of each edited text."""
    found = fingerprint_edits(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                        "fingerprint", "edited_fingerprint", "near_edited", "near_next")
