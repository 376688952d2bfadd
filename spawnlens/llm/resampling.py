"""Drawing documents that resemble a target text collection: importance resampling by hashed words.

Words fall into buckets by their hash. A bucket that the target uses more than the corpus has a gain, others a loss, and a
document weighs as much as its words gain on average. With noise of the right shape added to the weights, the documents
with the largest sums are a draw without replacement. The last of them is found by selection instead of a sort of the
corpus: every partition names the median of what is left, and the median of these, each weighted by what its partition has
left, always rules out a quarter of the rows or more. Only the drawn documents are sorted.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spawnlens.llm.tables import map_text, slices
from spawnlens.operators.relational import global_position
from spawnlens.session import checkpoint_dir

#: ASCII letters in lower case, digits and all bytes of other letters make up words; the rest parts them.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: The rows left to select from are stored anew once they are fewer than one in so many of those stored last.
SHRINK = 8
NO_ID = 2**63 - 1


def words(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


def runs(own: list[bytes], longest: int) -> list[bytes]:
    """All runs of up to `longest` words, joined by a space."""
    return own + [b" ".join(own[i : i + n]) for n in range(2, longest + 1) for i in range(len(own) - n + 1)]


def hashed(features: list[list[bytes]], buckets: int) -> np.ndarray:
    """The buckets of all features, one text after the other."""
    return (np.fromiter(map(zlib.crc32, chain.from_iterable(features)), np.uint32) % buckets).astype(np.int64)


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of all rows of `texts` fall into each bucket. Tasks add up what they have before they send it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in slices(batches, "text"):
            total += np.bincount(hashed([runs(words(t), longest) for t in part.column("text").to_pylist() if t], buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for row in found:
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight: 1,000 times the log of how much likelier it is in the target."""
    size, all_s, all_t = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (all_s + size) / ((s + 1) * (all_t + size)))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(seed: int, doc_id: object) -> int:
    """1,000 times a Gumbel variate that the id decides."""
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8]
    return math.floor(-1000 * math.log(-math.log((int(digits, 16) + 0.5) / 2**32)))


def scored(docs: DataFrame, gain: np.ndarray, longest: int, seed: int) -> DataFrame:
    """One row per row of `docs`: doc_id, n_words, n_features, weight, score."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = [words(text) for text in batch.column("text").to_pylist()]
        features = [runs(w, longest) for w in own]
        sizes = np.array([len(f) for f in features], np.int64)
        sums = np.r_[0, np.cumsum(shared.value[hashed(features, len(shared.value))])]
        ends = np.cumsum(sizes)
        weight = (sums[ends] - sums[ends - sizes]) // np.maximum(sizes, 1)
        score = weight + np.array([noise(seed, i) for i in batch.column(0).to_pylist()], np.int64)
        columns = [batch.column(0), pa.array([len(w) for w in own], pa.int64()), *map(pa.array, (sizes, weight, score))]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_text(docs, ["doc_id"], work, f"doc_id {kind}, n_words long, n_features long, weight long, score long")


def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one partition's keys: how many there are, and the one in the middle."""
    parts = [(b.column("score").to_numpy(), b.column("tie").to_numpy()) for b in batches if b.num_rows]
    if parts:
        score, tie = map(np.concatenate, zip(*parts))
        middle = np.lexsort((tie, -score))[len(score) // 2]
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (len(score), int(score[middle]), int(tie[middle]))], ["n", "score", "tie"])


def key_at(keys: DataFrame, place: int) -> tuple[int, int]:
    """The key (score, tie) at `place`, from 1, when larger scores come first and of equal ones smaller ties.

    `keys` has at least `place` rows. One row per partition reaches the driver in each round.
    """
    left = keys.select("score", "tie").checkpoint()
    stored = None
    while True:
        found = sorted(left.mapInArrow(medians, "n long, score long, tie long").collect(), key=lambda r: (-r.score, r.tie))
        so_far = np.cumsum([r.n for r in found])
        middle = found[int(np.searchsorted(so_far, so_far[-1] / 2))]
        size = int(so_far[-1])
        stored = stored or size
        if size * SHRINK < stored:
            left, stored = left.coalesce(max(1, left.rdd.getNumPartitions() // SHRINK)).checkpoint(), size
        level = F.col("score") == middle.score
        before = (F.col("score") > middle.score) | level & (F.col("tie") < middle.tie)
        same = level & (F.col("tie") == middle.tie)
        n_before, n_same = left.agg(F.count_if(before), F.count_if(same)).first()
        if n_before < place <= n_before + n_same:
            return middle.score, middle.tie
        left = left.where(before if place <= n_before else ~before & ~same)
        place -= 0 if place <= n_before else n_before + n_same


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """One row per row of `docs`: doc_id, n_features, weight, score, rank.

    `target` has the texts to resemble, in a column `text`. Words are runs of ASCII letters, in lower case, digits and
    characters beyond ASCII; features are runs of up to `longest` of them, counted as often as they occur. Of the documents
    with at least `least_words` words `percent` in a hundred are drawn: those with the highest scores, of equal ones those
    with the smaller doc_id. `rank` is their place, from 1, and null for the others. doc_id must be an integer. Null and
    empty texts have no features and weight 0. Rows that share an id are scored and drawn each on its own; rows without one
    come last among equal scores. Without a target text every word counts as rare there. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    gain = gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    every = scored(docs, gain, longest, seed).withColumn("tie", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))).checkpoint()
    able = every.where(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return every.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, tie = key_at(able, drawn)
    worse = (F.col("score") < score) | (F.col("score") == score) & (F.col("tie") > tie)
    winner = (F.col("n_words") >= least_words) & ~worse
    order = [F.desc("score"), F.asc("tie"), F.asc("weight"), F.asc("n_features")]
    ranked = global_position(every.where(winner), order, "rank")  # rows with the last key may be more than are left to draw
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return ranked.select(*columns, rank.alias("rank")).union(every.where(~winner).select(*columns, F.lit(None).cast("long")))
