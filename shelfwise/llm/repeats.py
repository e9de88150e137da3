"""Long passages that occur more than once, found from a column-wise Burrows-Wheeler transform.

A passage is a string of SPAN bytes. It counts as repeated if it also starts
anywhere else, in the same document too.

1. Every possible start gets an anchor: of all runs of a quarter of its
   length in the passage that starts there, the one with the smallest hash. Equal
   passages have equal anchors at equal places. Neighbouring starts with the
   same anchor form a piece: the starts and all bytes of their passages.
2. Pieces whose anchor occurs only once hold no repeated passage. The others
   are dealt out by anchor; equal pieces go on as one with a count.
3. The texts of these pieces are lined up on their anchors. From the last
   column to the first, one symbol of every piece is inserted: the symbols,
   read in the order of what follows them, are the transform's column, and
   sorting by them gives the order of the next one. The common prefixes of
   neighbours are updated with it. Where one reaches SPAN bytes, both
   neighbours hold a repeated passage.
4. Anchors with more different pieces than one task should hold are settled by
   the hashes of their single passages, which Spark can deal out evenly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored, tasks
from shelfwise.llm.words import ODD, buffers, mix, powers, slices

SPAN = 400
ANCHOR_PART = 4
PIECES_AT_ONCE = 4096
MOST_PIECES = 50_000
PLACE_BITS = 22
SCAN_STARTS = 1 << 20

_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(ODD))


class Hashes:
    """64-bit hashes of any run of bytes of a buffer, from prefix sums."""

    def __init__(self, raw: np.ndarray):
        up, self.down = powers(len(raw) + 1)
        self.sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_CODES[raw] * up[:len(raw)], out=self.sums[1:])

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + size] - self.sums[start]) * self.down[start])


def anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each full window of ``hashes`` the place of its smallest value, the leftmost of equal ones."""
    n = len(hashes)
    low = np.uint64((1 << PLACE_BITS) - 1)
    value = np.full(-(-n // window) * window, ~np.uint64(0))
    value[:n] = hashes & ~low | np.arange(n, dtype=np.uint64)
    blocks = value.reshape(-1, window)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    return (np.minimum(after[:n - window + 1], before[window - 1:n]) & low).astype(np.int64)


def find_pieces(raw: np.ndarray, at: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """Pieces of the texts ``raw[at[k]:at[k + 1]]``: row, first start in the text, starts, lead, anchor and piece hash.

    ``lead`` is the way from the first start to the anchor.
    """
    size = max(1, span // ANCHOR_PART)
    if len(raw) < span:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    hashes = Hashes(raw)
    run = hashes.of(np.arange(len(raw) - size + 1), size)
    place = anchors(run, span - size + 1)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))[:len(place)]
    inside = np.arange(len(place)) + span <= at[row + 1]
    new = np.ones(len(place), dtype=bool)
    new[1:] = (place[1:] != place[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    starts = np.add.reduceat(inside, first, dtype=np.int64)
    first, starts = first[starts > 0], starts[starts > 0]
    lead = place[first] - first
    piece = mix(hashes.of(first, starts + span - 1) ^ mix(starts.astype(np.uint64) * np.uint64(ODD) + lead.astype(np.uint64)))
    return row[first], first - at[row[first]], starts, lead, run[place[first]].view(np.int64), piece.view(np.int64)


def _scan(span: int) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                raw, at = buffers(part.column("text"))
                # One very long text is read in windows that overlap by a passage, so that memory stays bounded.
                for begin in range(0, max(len(raw), 1), SCAN_STARTS) if len(at) == 2 else [0]:
                    end = min(len(raw), begin + SCAN_STARTS + span - 1) if len(at) == 2 else len(raw)
                    row, start, starts, lead, anchor, piece = find_pieces(
                        raw[begin:end], at if len(at) != 2 else np.array([0, end - begin]), span)
                    who = pa.array(row)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("row_a").take(who), part.column("row_b").take(who), pa.array(start + begin),
                         pa.array(starts), pa.array(lead), pa.array(anchor), pa.array(piece)],
                        ["row_a", "row_b", "start", "starts", "lead", "anchor", "piece"])
    return run


def _texts_of_pieces(span: int) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist(), strict=True):
                raw = text.as_buffer()
                yield pa.RecordBatch.from_pylist([
                    {k: w[k] for k in ("anchor", "piece", "copies", "starts", "lead")}
                    | {"bytes": raw[w["start"]:w["start"] + w["starts"] + span - 1].to_pybytes()} for w in wanted],
                    schema=_PIECE_TEXT)
    return run


_PIECE_TEXT = pa.schema([("anchor", pa.int64()), ("piece", pa.int64()), ("copies", pa.int64()), ("starts", pa.int64()),
                         ("lead", pa.int64()), ("bytes", pa.binary())])


def transform(texts: list[bytes], lead: np.ndarray, starts: np.ndarray, span: int) -> np.ndarray:
    """Which starts of each piece hold a passage that another piece holds at the same way from its anchor.

    Returns one row of flags per piece, in the columns of the lined-up texts:
    column 0 is the first start of the piece with the longest lead.
    """
    size = starts + span - 1
    shift = int(lead.max()) - lead
    width = int((shift + size).max())
    symbols = np.zeros((width, len(texts)), dtype=np.uint16)
    for k, text in enumerate(texts):
        symbols[shift[k]:shift[k] + len(text), k] = np.frombuffer(text, dtype=np.uint8)
        symbols[shift[k]:shift[k] + len(text), k] += 1
    found = np.zeros((len(texts), width), dtype=bool)
    order = np.arange(len(texts))
    common = np.zeros(len(texts) + 1, dtype=np.int32)
    for column in range(width - 1, -1, -1):
        inserted = symbols[column][order]
        by = np.argsort(inserted, kind="stable")
        order, inserted = order[by], inserted[by]
        same = (inserted[1:] == inserted[:-1]) & (inserted[1:] > 0)
        # Neighbours with the same new symbol share what all rows between them shared before, and the symbol.
        shared = np.minimum.reduceat(common, by + 1)[:-1] + 1
        common[1:-1] = np.where(same, shared, 0)
        long = np.flatnonzero(common[1:-1] >= span)
        found[order[long], column] = found[order[long + 1], column] = True
    return found


def _flag(texts: list[bytes], pieces: pa.Table, span: int) -> pa.RecordBatch:
    """The repeated starts of whole anchors' pieces, as runs from their first to after their last one."""
    lead, starts, copies = (pieces.column(c).to_numpy() for c in ("lead", "starts", "copies"))
    found = transform(texts, lead, starts, span)
    column = np.arange(found.shape[1]) - (lead.max() - lead)[:, None]
    found |= (copies > 1)[:, None]
    found &= (column >= 0) & (column < starts[:, None])
    edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (row, begin), end = np.nonzero(edge == 1), np.nonzero(edge == -1)[1]
    begin, end = (x - (lead.max() - lead)[row] for x in (begin, end))
    return pa.RecordBatch.from_arrays([pieces.column(c).combine_chunks().take(pa.array(row)) for c in ("anchor", "piece")]
                                      + [pa.array(begin), pa.array(end)], ["anchor", "piece", "begin", "end"])


def _compare(span: int) -> object:
    """Runs the transform over blocks of whole anchors; rows come sorted by anchor and piece."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= PIECES_AT_ONCE:
                table = pa.Table.from_batches(held).combine_chunks()
                anchor = table.column("anchor").to_numpy()
                first = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
                for at in _cuts(anchor[:first]):
                    yield table.slice(*at)
                held = table.slice(first).to_batches()
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            for at in _cuts(table.column("anchor").to_numpy()):
                yield table.slice(*at)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches):
            yield _flag([b.as_buffer() for b in table.column("bytes")], table, span)
    return run


def _cuts(anchor: np.ndarray) -> list[tuple[int, int]]:
    """Offsets and lengths of blocks of at least PIECES_AT_ONCE rows that end where an anchor ends."""
    ends = np.append(np.flatnonzero(np.diff(anchor)) + 1, len(anchor))
    out, at = [], 0
    while at < len(anchor):
        end = int(ends[min(np.searchsorted(ends, at + PIECES_AT_ONCE), len(ends) - 1)])
        out.append((at, end - at))
        at = end
    return out


def _passages(span: int) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, text in enumerate(batch.column("bytes")):
                starts = batch.column("starts")[k].as_py()
                raw = np.frombuffer(text.as_buffer(), dtype=np.uint8)
                one, two = (Hashes(x).of(np.arange(starts), span).view(np.int64) for x in (raw, _SHUFFLED[raw]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one), pa.array(two), pa.array(np.arange(starts))]
                    + [pa.array(np.full(starts, batch.column(c)[k].as_py())) for c in ("copies", "anchor", "piece")],
                    ["one", "two", "begin", "copies", "anchor", "piece"])
    return run


_SHUFFLED = np.argsort(_CODES).astype(np.uint8)


def _by_passage(pieces: DataFrame, span: int) -> DataFrame:
    """The repeated starts of pieces whose anchor has too many of them for one task."""
    passages = stored(pieces.mapInArrow(
        _passages(span), "one long, two long, begin long, copies long, anchor long, piece long"), "passages")
    repeated = passages.groupBy("one", "two").agg(F.sum("copies").alias("n")).where("n > 1").select("one", "two")
    return passages.join(repeated, ["one", "two"], "left_semi").select(
        "anchor", "piece", "begin", (F.col("begin") + 1).alias("end"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        kept, removed = [], []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
            raw, merged = memoryview(text.as_buffer() or b""), []
            for s in sorted(spans or [], key=lambda s: s["begin"]):
                if merged and s["begin"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], s["end"])
                else:
                    merged.append(s)
            edges = [0, *(x for s in merged for x in (s["begin"], s["end"])), len(raw)]
            kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append(merged)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(t.as_buffer() or b"") for t in batch.column("text")], pa.int64()),
             pa.array(removed, spans_type), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """Every document without the bytes that lie in a repeated string of ``span`` bytes.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, ``removed``
    (the runs of removed bytes: ``begin`` and ``end``, exclusive) and ``kept``
    (the other bytes; a run may cut a character in two). Reads ``doc_id`` and
    ``text`` only. Texts are judged as they come in, so all copies of a text
    are emptied if it is long enough. Rows that repeat are copies of each
    other, also with the same or no ``doc_id``. Null texts are empty.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8").alias(
            "text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("row_a"), F.xxhash64("doc_id", "text").alias("row_b"))
    row = ["row_a", "row_b"]
    every = stored(texts.where(F.length("text") >= span).select(*row, F.col("text").cast("string")).mapInArrow(
        _scan(span), "row_a long, row_b long, start long, starts long, lead long, anchor long, piece long"), "pieces")
    # The repartition keeps the aggregate's layout out of the join, so that Spark can split an anchor with very many pieces.
    n = tasks(docs.sparkSession)
    again = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor").repartition(n)
    again = stored(every.join(again, "anchor", "left_semi"), "pieces")
    place = F.struct(*row, "start", "starts", "lead")
    distinct = stored(again.groupBy("anchor", "piece").agg(
        F.count(F.lit(1)).alias("copies"), F.min(place).alias("p")).select("anchor", "piece", "copies", "p.*"), "pieces")
    wanted = distinct.groupBy(*row).agg(F.collect_list(F.struct(
        "anchor", "piece", "copies", "start", "starts", "lead")).alias("wanted"))
    found = stored(texts.select(*row, "text").join(wanted, row).select("text", "wanted").mapInArrow(
        _texts_of_pieces(span), "anchor long, piece long, copies long, starts long, lead long, bytes binary"), "pieces")
    crowded = stored(distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") > MOST_PIECES).select("anchor"), "crowded")
    ordered = found.join(crowded, "anchor", "left_anti").repartition(
        n, "anchor").sortWithinPartitions("anchor", "piece")
    flags = ordered.mapInArrow(_compare(span), "anchor long, piece long, begin long, end long").union(
        _by_passage(found.join(crowded, "anchor", "left_semi"), span))
    spans = again.join(stored(flags, "flags"), ["anchor", "piece"]).groupBy(*row).agg(F.collect_set(F.struct(
        (F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end") + span - 1).alias("end"))).alias("spans"))
    return texts.join(spans, row, "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, removed array<struct<begin: long, end: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each text of the ``documents`` table, as counts and a digest."""
    left = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["begin"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
