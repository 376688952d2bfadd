"""Toxicity scores from the nearest labelled examples.

Words are reduced to stems (their first letters). The stems that tell toxic examples from others span a TF-IDF
space. A document's nearest labelled examples in it are found by exact cosine over an inverted index: each stem's list
of examples is cut into blocks that know their largest weight, so that blocks which cannot hold a near example are skipped. The neighbours vote
with their similarity; the votes are calibrated on the examples themselves, each judged without its own label.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spawnlens.llm.tables import map_text

WORD = re.compile(r"\w+")
STEM_LENGTHS = (4, 5, 6)
BLOCK = 64
NEIGHBOURS = 15
EVIDENCE = 3


def stems(word: str) -> set[str]:
    return {word[:n] for n in STEM_LENGTHS}


def stem_counts(text: str, known: dict[str, int], roots: frozenset[str]) -> dict[int, int]:
    """How often each known stem begins a word of the text."""
    hits = Counter(word for word in WORD.findall(text.lower()) if word[: STEM_LENGTHS[0]] in roots)
    counts: dict[int, int] = {}
    for word, n in hits.items():
        for stem in stems(word):
            if (term := known.get(stem)) is not None:
                counts[term] = counts.get(term, 0) + n
    return counts


def spans(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers from each begin up to its end, one range after the other."""
    sizes = ends - begins
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class BlockMaxIndex:
    """For each term the examples that hold it, in lists that are cut into blocks of examples and know each block's largest weight."""

    def __init__(self, n_terms: int, terms: np.ndarray, rows: np.ndarray, weights: np.ndarray):
        order = np.lexsort((rows, terms))
        terms, self.rows, self.weights = terms[order], rows[order], weights[order]
        blocks = self.rows // BLOCK
        new = np.flatnonzero(np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1))
        self.pieces = np.r_[new, len(terms)]  # where each block's piece of a list begins
        self.blocks = blocks[new]
        self.peaks = np.maximum.reduceat(self.weights, new) if len(new) else np.empty(0)
        self.lists = np.searchsorted(terms[new], np.arange(n_terms + 1))  # where each term's pieces begin

    def nearest(self, at: np.ndarray, weight: np.ndarray, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the nearest examples, largest first, exactly; equal cosines go to the lower row.

        A block's largest weights bound the cosine of its examples. Blocks are read from the largest bound on, each time twice
        as many, until the next bound is below the last of the nearest found. `but` is a row to leave out.
        """
        begins, ends = self.lists[at], self.lists[at + 1]
        pieces, asked = spans(begins, ends), np.repeat(weight, ends - begins)
        bounds = np.bincount(self.blocks[pieces], asked * self.peaks[pieces])
        order = np.argsort(-bounds, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        places = place[self.blocks[pieces]]
        rows, cosines, read, step = np.empty(0, np.int64), np.empty(0), 0, 1
        while read < len(order) and bounds[order[read]] > 0:
            if len(cosines) == NEIGHBOURS and bounds[order[read]] < cosines[-1] - 1e-9:
                break
            due = (places >= read) & (places < read + step)
            first, last = self.pieces[pieces[due]], self.pieces[pieces[due] + 1]
            entries = spans(first, last)
            sums = np.bincount(self.rows[entries], np.repeat(asked[due], last - first) * self.weights[entries])
            found = np.flatnonzero(sums)
            found = found[found != but]
            rows, cosines = np.r_[rows, found], np.r_[cosines, sums[found]]
            best = np.lexsort((rows, -np.round(cosines, 9)))[:NEIGHBOURS]
            rows, cosines = rows[best], cosines[best]
            read, step = read + step, 2 * step
        return rows, cosines


def unit_vector(counts: dict[int, int], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The terms of a text and their TF-IDF weights, of length 1 together."""
    at = np.fromiter(sorted(counts), np.int64, len(counts))
    weight = (1 + np.log([counts[t] for t in at])) * idf[at]
    return at, weight / (np.linalg.norm(weight) or 1)


@dataclass
class ToxicityModel:
    terms: dict[str, int]
    idf: np.ndarray
    index: BlockMaxIndex
    toxic: np.ndarray
    ids: np.ndarray
    steps: np.ndarray  # calibration: votes from here on ...
    levels: np.ndarray  # ... have this share of toxic examples
    prior: float  # share of toxic examples among those without any known stem

    @property
    def roots(self) -> frozenset[str]:
        return frozenset(stem[: STEM_LENGTHS[0]] for stem in self.terms)

    def nearest(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        return self.index.nearest(*unit_vector(counts, self.idf))

    def vote(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        """The neighbours' labels weighted by closeness; one vote's worth of the prior keeps far ones from deciding."""
        closeness = cosines**2
        return float((closeness @ self.toxic[rows] + 0.1 * self.prior) / (closeness.sum() + 0.1))

    def calibrated(self, vote: float) -> float:
        if not len(self.steps):
            return self.prior
        at = min(max(int(np.searchsorted(self.steps, vote, "right")) - 1, 0), len(self.levels) - 1)
        return float(np.clip(0.98 * self.levels[at] + 0.02 * vote, 0, 1))


def monotone(votes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of the labels on the votes, by pooling neighbours that are out of order."""
    groups: list[list[float]] = []
    for vote in np.unique(votes):
        own = toxic[votes == vote]
        groups.append([float(vote), float(own.sum()), float(len(own))])
        while len(groups) > 1 and groups[-2][1] * groups[-1][2] >= groups[-1][1] * groups[-2][2]:
            _, total, n = groups.pop()
            groups[-1][1] += total
            groups[-1][2] += n
    return np.array([g[0] for g in groups]), np.array([(g[1] + 0.01) / (g[2] + 0.02) for g in groups])


def fit(docs: DataFrame, labels: DataFrame, examples: int = 12_000) -> ToxicityModel:
    """Learn from at most `examples` labelled documents, half of them toxic where there are as many.

    `labels` has doc_id and toxic (0 or 1); rows without either are left out, and of an id with two labels the larger
    counts. The examples are those with the smallest hash of their id. Every stem that enough examples have and that
    leans clearly to one kind spans the space. Stem frequencies for the IDF are counted over
    all rows of `docs`. Without examples of both kinds every text gets the share of toxic labels, 0 if there are none.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    marked = usable.groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    chosen = [
        row for kind in (0, 1)
        for row in marked.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples // 2).collect()
    ]
    population = {row.toxic: row["count"] for row in marked.groupBy("toxic").count().collect()}
    spark = docs.sparkSession
    sample = spark.createDataFrame([(r.doc_id, r.toxic) for r in chosen], "doc_id long, toxic int")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"])

    def stem_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[int]] = {}
        for batch in batches:
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
                for stem in {s for word in set(WORD.findall((text or "").lower())) for s in stems(word)}:
                    seen.setdefault(stem, [0, 0])[toxic] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.string()), *(pa.array([n[k] for n in seen.values()], pa.int64()) for k in (0, 1))],
            ["stem", "clean", "toxic"])

    totals = Counter(r.toxic for r in chosen)
    share = lambda kind: (F.sum(kind) + 0.5) / (totals[int(kind == "toxic")] + 1)
    told = (
        texts.mapInArrow(stem_table, "stem string, clean long, toxic long").groupBy("stem")
        .agg(F.log(share("toxic") / share("clean")).alias("lean"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") + F.col("clean") >= 5) & (F.abs("lean") > 1.5))
        .select("stem").orderBy("stem")
    )
    terms = {row.stem: i for i, row in enumerate(told.collect())} if all(totals[k] for k in (0, 1)) else {}
    roots = frozenset(stem[: STEM_LENGTHS[0]] for stem in terms)

    def frequencies(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: Counter[int] = Counter()
        for text in batch.column("text").to_pylist():
            found.update(stem_counts(text, terms, roots).keys())
        found[-1] = batch.num_rows
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.int64())], ["term", "n"])

    idf = np.zeros(len(terms))
    if terms:
        counted = map_text(docs, [], frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        df = {row.term: row.n for row in counted.collect()}
        idf = np.log1p([df[-1] / df.get(t, 1) for t in range(len(terms))])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [stem_counts(text or "", terms, roots) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array([list(c) for c in counts], pa.list_(pa.int64())),
                 pa.array([list(c.values()) for c in counts], pa.list_(pa.int64()))], ["doc_id", "toxic", "terms", "counts"])

    rows = texts.mapInArrow(vectors, "doc_id long, toxic int, terms array<long>, counts array<long>").collect()
    drawn = Counter(r.toxic for r in rows)
    stands_for = {kind: population[kind] / n for kind, n in drawn.items()}
    return build(terms, idf, [(r.doc_id, r.toxic, dict(zip(r.terms, r.counts))) for r in rows], stands_for)


def build(terms: dict[str, int], idf: np.ndarray, examples: list[tuple[int, int, dict[int, int]]], stands_for: dict[int, float]) -> ToxicityModel:
    """Index the examples that hold a known stem and calibrate their votes.

    Toxic and other examples are drawn apart; `stands_for` tells how many labelled documents one of each kind stands for.
    """
    none = Counter(toxic for _, toxic, counts in examples if not counts)
    shares = {kind: n * stands_for[kind] for kind, n in none.items()}
    prior = shares.get(1, 0.0) / sum(shares.values()) if none else 0.0
    known = [e for e in examples if e[2]]
    # Examples whose heaviest stem agrees lie together: their block has large weights for few stems.
    known.sort(key=lambda e: (max(e[2], key=lambda t: (idf[t], t)), e[0]))
    vectors = [unit_vector(counts, idf) for _, _, counts in known]
    rows = np.repeat(np.arange(len(known)), [len(at) for at, _ in vectors])
    held, weights = map(np.concatenate, zip(*vectors)) if known else (np.empty(0, np.int64), np.empty(0))
    index = BlockMaxIndex(len(terms), held, rows.astype(np.int64), weights)
    toxic, ids = np.array([e[1] for e in known], float), np.array([e[0] for e in known], np.int64)
    model = ToxicityModel(terms, idf, index, toxic, ids, np.empty(0), np.empty(0), prior)
    if known:
        votes = np.array([model.vote(*index.nearest(*vector, but=row)) for row, vector in enumerate(vectors)])
        model.steps, model.levels = monotone(np.round(votes, 3), toxic)
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per row of `docs`: doc_id, score, predicted, neighbours.

    `score` is the calibrated likelihood that the text is toxic and `predicted` is 1 from 0.5 on. `neighbours` holds
    the nearest examples as (doc_id, similarity, toxic), nearest first. Texts without a known stem, empty and null
    ones included, have no neighbours and get the model's prior. Repeated rows and null ids are answered row by row;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        known, roots = shared.value, shared.value.roots
        scores, near = [], []
        for text in batch.column("text").to_pylist():
            if counts := stem_counts(text, known.terms, roots) if roots else {}:
                rows, cosines = known.nearest(counts)
                scores.append(known.calibrated(known.vote(rows, cosines)) if len(rows) else known.prior)
                near.append([{"doc_id": int(known.ids[r]), "similarity": float(c), "toxic": int(known.toxic[r])}
                             for r, c in zip(rows[:EVIDENCE], cosines)])
            else:
                scores.append(known.prior)
                near.append([])
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32()), pa.array(near, kind)],
            ["doc_id", "score", "predicted", "neighbours"])

    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, predicted int, "
              "neighbours array<struct<doc_id: long, similarity: double, toxic: int>>")
    return map_text(docs, ["doc_id"], work, schema)
