"""Hashes of short pieces of text, and which of them occur in more than one document.

Most pieces of a corpus occur once. A filter of fixed size that knows the others lets each task drop what can't match
anything before rows are shuffled. It may let single pieces through, never the reverse, so exact operators stay exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spawnlens.llm.tables import SMALL_SLICE_BYTES, slices

#: The corpus' hashes are dealt to buckets by their first bits: at least so many, and more where a session shuffles to more
#: partitions, so that a bucket stays as small as a partition.
BUCKET_BITS = 10
#: Hashes that a task gathers before it counts and sends them.
GATHERED = 1_500_000
#: Frequent hashes that each bucket names.
NAMED = 64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


#: A random odd value for every byte, and odd multipliers for places.
BYTE = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
STEP = mix(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)


@dataclass
class Repeated:
    """`bits` tells hashes that occur in several documents; `frequent` has the most frequent ones, sorted, with counts."""

    bits: np.ndarray
    size_bits: int
    frequent: np.ndarray
    counts: np.ndarray

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> np.uint64(64 - self.size_bits)
        return (self.bits[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8))) & 1 == 1

    def frequency(self, hashes: np.ndarray) -> np.ndarray:
        """The counts of frequent hashes, 0 for others."""
        if not len(self.frequent):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        return np.where(self.frequent[at] == hashes, self.counts[at], 0)


def repeated_hashes(
    docs: DataFrame, extract: Callable[[list[str]], np.ndarray], size_bits: int = 27, frequent_from: int = 64
) -> Repeated:
    """Find the hashes that `extract` gives for more than one document.

    `extract` takes texts and returns each one's distinct hashes. Tasks count what they have before they send it, so a
    hash that every document has costs no more than others. The filter has 2 ** size_bits bits, whatever the corpus.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = min(20, max(BUCKET_BITS, (partitions - 1).bit_length()))
    shift = np.uint64(64 - bucket_bits)

    def packed(gathered: list[np.ndarray]) -> pa.RecordBatch:
        """Counts of the gathered hashes by bucket; empties the list, as both together would take much memory."""
        hashes = np.concatenate(gathered)
        gathered.clear()
        hashes.sort()
        first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
        counts = np.minimum(np.diff(first, append=len(hashes)), 65535).astype(np.uint16)
        hashes = hashes[first]
        buckets, starts = np.unique(hashes >> shift, return_index=True)
        ends = [*starts[1:], len(hashes)]
        short = hashes.view(np.uint8).reshape(-1, 8)[:, :7]  # the bucket has the last byte, which is the highest
        return pa.RecordBatch.from_arrays(
            [pa.array(buckets.astype(np.int32)), pa.array([short[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
             pa.array([counts[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())], ["bucket", "hashes", "counts"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for part in slices(batches, "text", SMALL_SLICE_BYTES):
            found = extract(part.column("text").to_pylist())
            gathered.append(found)
            size += len(found)
            if size >= GATHERED:
                yield packed(gathered)
                size = 0
        if size:
            yield packed(gathered)

    width = 1 << (size_bits - bucket_bits)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[bytes, bytes]]] = {}
        for batch in batches:
            for bucket, hashes, counts in zip(*(batch.column(i).to_pylist() for i in range(3))):
                held.setdefault(bucket, []).append((hashes, counts))
        for bucket, parts in held.items():
            short = np.frombuffer(b"".join(h for h, _ in parts), np.uint8).reshape(-1, 7)
            hashes = np.full((len(short), 8), bucket >> (bucket_bits - 8), np.uint8)
            hashes[:, :7] = short
            hashes = hashes.view(np.uint64).ravel()
            counts = np.frombuffer(b"".join(c for _, c in parts), np.uint16)
            order = np.argsort(hashes)
            hashes, counts = hashes[order], counts[order].astype(np.int64)
            first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
            totals, hashes = np.add.reduceat(counts, first), hashes[first]
            several = totals > 1
            bits = np.zeros(width, bool)
            bits[(hashes[several] >> np.uint64(64 - size_bits)) & np.uint64(width - 1)] = True
            top = np.flatnonzero(totals >= frequent_from)
            top = top[np.argsort(-totals[top], kind="stable")[:NAMED]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([bucket], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary()),
                 pa.array([hashes[top].tobytes()], pa.binary()), pa.array([totals[top].tobytes()], pa.binary())],
                ["bucket", "bits", "frequent", "totals"])

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    dealt = texts.mapInArrow(gather, "bucket int, hashes binary, counts binary").repartition(min(1 << bucket_bits, partitions), "bucket")
    rows = dealt.mapInArrow(reduce, "bucket int, bits binary, frequent binary, totals binary").collect()
    bits = np.zeros((1 << bucket_bits, width // 8), np.uint8)
    for row in rows:
        bits[row.bucket] = np.frombuffer(row.bits, np.uint8)
    frequent = np.frombuffer(b"".join(bytes(r.frequent) for r in rows), np.uint64)
    totals = np.frombuffer(b"".join(bytes(r.totals) for r in rows), np.int64)
    order = np.argsort(frequent)
    return Repeated(bits.ravel(), size_bits, frequent[order], totals[order])
