"""Removing long passages that an earlier document already has, by a depth-limited radix sort of suffixes.

Two suffixes need no order beyond the threshold length: those equal up to there are exactly the repeated windows. The
sort goes digit by digit, and suffixes that are alone after a digit drop out. The first digit of a window is the
smallest hash among its short pieces. Neighbouring windows mostly share it, so it is kept once for a whole run of them.
The second digit is the window itself, compared only among runs whose first digit other documents have too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spawnlens.llm.fingerprints import BYTE, STEP, Repeated, mix, repeated_hashes
from spawnlens.llm.tables import large_join, map_text, shuffles_freed
from spawnlens.session import checkpoint_dir

#: Rows that share an id may have different texts, so cuts belong to an id and a text.
ROW = ["doc_id", "text_key"]
WINDOW = 50
PIECE = 20
#: Runs whose first digit at least so many documents share are compared window by window, each on its own.
FREQUENT = 200_000
#: Windows that a task compares at a time, or all of one first digit if those are more.
COMPARED = 2_000_000


def power_hashes(data: np.ndarray, longest: int) -> dict[int, np.ndarray]:
    """Hashes of all pieces whose length is a power of two up to `longest`, by length."""
    found, n, h = {1: BYTE[data]}, 1, BYTE[data]
    while 2 * n <= longest:
        h = h[:-n] * STEP[n.bit_length()] + h[n:]
        n *= 2
        found[n] = h
    return found


def piece_hashes(powers: dict[int, np.ndarray], length: int) -> np.ndarray:
    """Hashes of all pieces of `length` bytes, put together from powers of two."""
    size = len(powers[1]) - length + 1
    total, at = np.zeros(size, np.uint64), 0
    for n in sorted(powers, reverse=True):
        while length - at >= n:
            total = total * STEP[32 + n.bit_length()] + powers[n][at : at + size]
            at += n
    return mix(total)


def first_digits(pieces: np.ndarray) -> np.ndarray:
    """For each window the smallest hash of its pieces."""
    width, n = WINDOW - PIECE + 1, 1
    while 2 * n <= width:
        pieces = np.minimum(pieces[:-n], pieces[n:])
        n *= 2
    return np.minimum(pieces[: -(width - n)], pieces[width - n :]) if n < width else pieces


def runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First digit, first window and end of each run of windows with one first digit. The text has a window at least."""
    digits = first_digits(piece_hashes(power_hashes(np.frombuffer(text, np.uint8), 16), PIECE))
    starts = np.flatnonzero(np.r_[True, digits[1:] != digits[:-1]])
    return digits[starts], starts, np.r_[starts[1:], len(digits)]


def digits_of(texts: list[str]) -> np.ndarray:
    own = [np.unique(runs(data)[0]) for text in texts if len(data := text.encode()) >= WINDOW]
    return np.concatenate(own) if own else np.empty(0, np.uint64)


def hit_runs(data: bytes, known: Repeated) -> Iterator[tuple[int, bytes, int | None]]:
    """Start, bytes and first digit of each run that other documents may have.

    Runs with a very frequent digit come as single windows without one: they are dealt by what they hold.
    """
    if len(data) < WINDOW:
        return
    digits, starts, ends = runs(data)
    hit = np.flatnonzero(known.has(digits))
    often = known.frequency(digits[hit]) >= FREQUENT
    for start, end, digit, split in zip(starts[hit].tolist(), ends[hit].tolist(), digits[hit].view(np.int64).tolist(), often.tolist()):
        if split:
            for one in range(start, end):
                yield one, data[one : one + WINDOW], None
        else:
            yield start, data[start : end + WINDOW - 1], digit


def content_key(run: bytes) -> bytes:
    return xxhash.xxh3_128_digest(run)


def places(docs: DataFrame, repeated: Repeated) -> DataFrame:
    """Where the documents have runs that others may have: doc_id, text_key, start, content."""
    shared = docs.sparkSession.sparkContext.broadcast(repeated)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [(i, key, start, content_key(run)) for i, key, text in zip(*(batch.column(c).to_pylist() for c in (*ROW, "text")))
                for start, run, _ in hit_runs(text.encode(), shared.value)]
        columns = list(zip(*rows)) or [()] * 4
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*ROW, "start", "content"])

    return map_text(docs, ROW, work, "doc_id long, text_key long, start int, content binary")


def contents(docs: DataFrame, repeated: Repeated) -> DataFrame:
    """What these runs hold: digit, run, doc_id, shared. Of equal runs in a slice of documents one row is sent.

    It has the smallest doc_id, and `shared` tells that other documents of the slice have the run too.
    """
    known = docs.sparkSession.sparkContext.broadcast(repeated)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: dict[bytes, list] = {}
        for i, text in sorted(zip(batch.column(0).to_pylist(), batch.column("text").to_pylist())):
            for _, run, digit in hit_runs(text.encode(), known.value):
                if run not in found:
                    found[run] = [int.from_bytes(content_key(run)[:8], "little", signed=True) if digit is None else digit, run, i, False]
                elif found[run][2] != i:
                    found[run][3] = True
        columns = list(zip(*found.values())) or [()] * 4
        kinds = [pa.int64(), pa.binary(), pa.int64(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["digit", "run", "doc_id", "shared"])

    return map_text(docs, ["doc_id"], work, "digit long, run binary, doc_id long, shared boolean")


def owners(sent: DataFrame) -> DataFrame:
    """For each run that several documents have a window of: content, and spans (from, to, owner) of its windows.

    The owner is the smallest doc_id that has the window. Equal windows have one first digit, so a task takes its digits in
    order and compares some of them at a time: its memory doesn't follow the size of a partition.
    """

    def compared(smallest: dict[bytes, tuple[int, bool]]) -> pa.RecordBatch:
        texts = list(smallest)
        ids = np.array([i for i, _ in smallest.values()], np.int64)
        sizes = np.array([len(t) for t in texts]) - WINDOW + 1
        hashes = np.concatenate(list(window_hashes(texts)))
        run = np.repeat(np.arange(len(texts)), sizes)
        order = np.lexsort((ids[run], hashes))
        first = np.flatnonzero(np.r_[True, hashes[order][1:] != hashes[order][:-1]])
        owner = np.empty(len(hashes), np.int64)
        owner[order] = np.repeat(ids[run[order[first]]], np.diff(np.r_[first, len(hashes)]))
        begin = np.cumsum(sizes) - sizes
        taken = np.array([shared for _, shared in smallest.values()]) | np.logical_or.reduceat(owner != ids[run], begin)
        cut = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (run[1:] != run[:-1])])
        ends = np.r_[cut[1:], len(owner)]
        cut, ends = cut[taken[run[cut]]], ends[taken[run[cut]]]
        rows = run[cut]
        spans = pa.StructArray.from_arrays(
            [pa.array((cut - begin[rows]).astype(np.int32)), pa.array((ends - begin[rows]).astype(np.int32)), pa.array(owner[cut])], ["from", "to", "owner"])
        named = np.flatnonzero(taken)
        offsets = pa.array(np.r_[np.searchsorted(rows, named), len(rows)].astype(np.int32))
        keys = pa.array([content_key(texts[t]) for t in named], pa.binary())
        return pa.RecordBatch.from_arrays([keys, pa.ListArray.from_arrays(offsets, spans)], ["content", "spans"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        smallest: dict[bytes, tuple[int, bool]] = {}
        windows, last = 0, None
        for batch in batches:
            for digit, run, i, shared in zip(*(batch.column(c).to_pylist() for c in ("digit", "run", "doc_id", "shared"))):
                if digit != last and windows >= COMPARED:
                    yield compared(smallest)
                    smallest, windows = {}, 0
                last, known = digit, smallest.get(run)
                if known is None:
                    windows += len(run) - WINDOW + 1
                    smallest[run] = (i, shared)
                else:
                    smallest[run] = (min(i, known[0]), shared or known[1] or i != known[0])
        if smallest:
            yield compared(smallest)

    partitions = int(sent.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sent.repartition(partitions, "digit").sortWithinPartitions("digit").mapInArrow(work, "content binary, spans array<struct<from: int, to: int, owner: long>>")


def window_hashes(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Hashes of all windows of each text; texts are hashed together, in portions."""
    for at in range(0, len(texts), 20_000):
        part = texts[at : at + 20_000]
        hashes = piece_hashes(power_hashes(np.frombuffer(b"".join(part), np.uint8), 32), WINDOW)
        ends = np.cumsum([len(t) for t in part])
        inside = np.ones(len(hashes), bool)
        for back in range(1, WINDOW):  # windows that run over into the next text
            inside[ends[:-1] - back] = False
        yield hashes[inside]


def write_copies(docs: DataFrame, path: str) -> None:
    """Write doc_id, text_key and n_bytes of documents whose whole text an earlier document has."""
    same = docs.where("doc_id IS NOT NULL").select(*ROW, F.sha2("text", 256).alias("sha"), F.octet_length("text").alias("n_bytes"))
    first = same.groupBy("sha").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    same.join(first, "sha").where(f"doc_id > first AND n_bytes >= {WINDOW}").select(*ROW, "n_bytes").distinct().write.parquet(path)


def write_cuts(docs: DataFrame, copies: DataFrame, path: str) -> None:
    """Write the byte spans (from, to) to remove from each document that has any.

    A copy of a whole earlier text goes as a whole, so only the first of equal texts is sorted.
    """
    numbered = docs.where("doc_id IS NOT NULL").join(copies.select(*ROW), ROW, "left_anti")
    repeated = repeated_hashes(numbered, digits_of, size_bits=28, frequent_from=FREQUENT)
    found = large_join(places(numbered, repeated), owners(contents(numbered, repeated)), "content")
    found = found.select(*ROW, "start", F.filter("spans", lambda s: s.owner < F.col("doc_id")).alias("spans")).where(F.size("spans") > 0)
    cuts = found.select(*ROW, F.transform("spans", lambda s: F.struct(
        (F.col("start") + s["from"]).alias("from"), (F.col("start") + s.to + WINDOW - 1).alias("to"))).alias("spans"))
    whole = F.array(F.struct(F.lit(0).alias("from"), F.col("n_bytes").alias("to")))
    cuts = cuts.union(copies.select(*ROW, whole.alias("spans"))).groupBy(*ROW).agg(F.flatten(F.collect_list("spans")).alias("spans"))
    cuts.write.parquet(path)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept.

    Texts are UTF-8 bytes, null counts as empty. A byte goes if a string of 50 bytes that covers it also starts in a
    document with a smaller doc_id; repeats within one document stay. `n_spans` counts the removed runs, `kept` has the
    bytes that remain and `kept_sha256` their digest. doc_id must be an integer: rows that share one are one document to
    the comparison, each cut on its own. Rows without one are left whole and take nothing from others. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/repeats-{uuid4().hex}"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    with shuffles_freed(spark):
        write_copies(docs, f"{folder}/copies")
        copies = spark.read.parquet(f"{folder}/copies")
        write_cuts(docs, copies, f"{folder}/cuts")
    cuts = spark.read.parquet(f"{folder}/cuts")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            data, kept, at, n_spans = text.encode(), [], 0, 0
            end = -1
            for span in sorted(spans or [], key=lambda s: s["from"]):
                if span["from"] > end:
                    kept.append(data[at : span["from"]])
                    n_spans += 1
                end = at = max(end, span["to"])
            kept = b"".join([*kept, data[at:]])
            rows.append((len(data), len(data) - len(kept), n_spans, hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.int64()] * 3 + [pa.string(), pa.binary()]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    joined = docs.join(cuts, ROW, "left")
    return map_text(joined, ["doc_id", "spans"], work, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
