"""Near duplicates: an exact Jaccard join of documents on word shingles, by grouped prefixes.

Shingles have one order, rare ones first. Two documents that are similar enough share a shingle among the first of
each, their prefixes; a document whose prefix holds only shingles of its own has no partner. Documents with one set count
once, those with one prefix and size form a group. Groups that share a rare shingle are paired, and their members
verified. Large families, where many groups share a shingle, are dealt out in blocks. Every block is verified against one
of them first, and only members that this leaves apart against all, so that no task sees a whole family and no list of all
its pairs is ever made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spawnlens.llm.components import components
from spawnlens.llm.fingerprints import BYTE, STEP, Repeated, mix, repeated_hashes
from spawnlens.llm.tables import SMALL_SLICE_BYTES, large_join, map_text, shuffles_freed

SHINGLE = 5
#: A shingle in the prefixes of more documents than this makes them a family.
PAIRED = 24
BLOCK = 256
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of lower-cased bytes."""
    solid = np.flatnonzero(~SPACE[data])
    if not len(solid):
        return solid, np.empty(0, np.uint64)
    first = np.flatnonzero(np.r_[True, np.diff(solid) > 1])
    sizes = np.diff(np.r_[first, len(solid)])
    within = np.arange(len(solid)) - np.repeat(first, sizes)
    # Each byte counts by its place: places up to 64 have a multiplier of their own, later ones one for each 64 and within.
    place = STEP[within & 63] * (within >> 6 << 1 | 1).astype(np.uint64)
    return solid[first], mix(np.add.reduceat(mix(BYTE[data[solid]] * place), first) + sizes.astype(np.uint64))


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, one text after the other, and the number of each text's."""
    encoded = [text.encode() for text in texts]
    starts, words = word_hashes(LOWER[np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)])
    bounds = np.cumsum([0, *(len(data) + 1 for data in encoded)])
    begin = np.searchsorted(starts, bounds)
    n_words = np.diff(begin)
    doc = np.repeat(np.arange(len(texts)), n_words)
    count = max(0, len(words) - SHINGLE + 1)
    hashes = np.zeros(count, np.uint64)
    for i in range(SHINGLE):
        hashes += words[i : i + count] * STEP[i]
    inside = doc[:count] == doc[SHINGLE - 1 :][:count]
    hashes, owner = mix(hashes[inside]), doc[:count][inside]
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE))
    if len(short):
        own = [(words[begin[d] : begin[d + 1]] * STEP[10 * n_words[d] : 10 * n_words[d] + n_words[d]]).sum(dtype=np.uint64) for d in short]
        hashes, owner = np.r_[hashes, mix(np.array(own, np.uint64))], np.r_[owner, short]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])] if len(hashes) else np.empty(0, bool)
    return hashes[new], np.bincount(owner[new], minlength=len(texts))


def signatures(docs: DataFrame, repeated: Repeated, percent: int) -> DataFrame:
    """One row per row of `docs`: doc_id, n_shingles and, where a partner is possible, set_key, prefix and shingles.

    `shingles` leaves out those that no other document has.
    """
    shared = docs.sparkSession.sparkContext.broadcast(repeated)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = shared.value
        hashes, sizes = shingle_sets(batch.column("text").to_pylist())
        several, count = known.has(hashes), known.frequency(hashes)
        keys, prefixes, sets, at = [], [], [], 0
        for n in sizes.tolist():
            own, common, often = hashes[at : at + n], several[at : at + n], count[at : at + n]
            at += n
            length = n - -(-percent * n // 100) + 1
            alone = n - int(common.sum())
            if not n or alone >= length:
                keys.append(None), prefixes.append(None), sets.append(None)
                continue
            rest = np.flatnonzero(common)
            rest = rest[np.lexsort((own[rest], often[rest]))]
            keys.append(np.array([own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64), n], np.uint64).tobytes())
            prefixes.append(np.sort(own[rest[: length - alone]]).view(np.int64))
            sets.append(own[common].tobytes())  # others can't be in a second document
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(prefixes, pa.list_(pa.int64())), pa.array(sets, pa.binary())],
            ["doc_id", "n_shingles", "set_key", "prefix", "shingles"])

    return map_text(docs, ["doc_id"], work, "doc_id long, n_shingles long, set_key binary, prefix array<long>, shingles binary", most=SMALL_SLICE_BYTES)


def verified_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, n_a, n_b, of_a, of_b) that are similar enough, as links (a, b)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for n, x, y in zip(pc.add(batch.column("n_a"), batch.column("n_b")).to_pylist(), batch.column("of_a").to_pylist(), batch.column("of_b").to_pylist()):
                both = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                linked.append(100 * both >= percent * (n - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return pairs.mapInArrow(work, "a long, b long")


def linked_in_blocks(ids: np.ndarray, totals: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the documents of one or two blocks as all their similar pairs would: each to its smallest partner found."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    useful = times[column] > 1
    owner, column = owner[useful], np.unique(column[useful], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    linked = 100 * common >= percent * (totals[:, None] + totals[None, :] - common)
    label, last = np.arange(len(sets)), None
    while last is None or (label != last).any():
        last = label
        label = np.where(linked, label[None, :], len(sets)).min(1)
        label = np.minimum(label, last)[np.minimum(label, last)]
    joined = label != np.arange(len(sets))
    return ids[joined], ids[label[joined]]


def links_between(dealt: DataFrame, percent: int) -> DataFrame:
    """Links among the documents that were dealt to one pair of blocks (family, x, y); one that came twice counts once."""

    def work(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table.column("doc_id").to_numpy(), return_index=True)
        table = table.take(pa.array(first))
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        a, b = linked_in_blocks(ids, table.column("n_shingles").to_numpy(), sets, percent)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt.groupBy("family", "x", "y").applyInArrow(work, "a long, b long")


def dealt_to(members: DataFrame, x: Column, y: Column) -> DataFrame:
    """Send the sets of `members` to the pairs of blocks that the arrays `x` and `y` make."""
    sent = members.select("family", "doc_id", "n_shingles", "shingles", x.alias("x"), F.explode(y).alias("y"))
    return sent.select("family", F.explode("x").alias("x"), "y", "doc_id", "n_shingles", "shingles")


def family_links(members: DataFrame, percent: int) -> DataFrame:
    """Links that join the members of families as all their similar pairs would; `members` has family, size, doc_id, n_shingles and shingles.

    Each block of a family meets itself and the family's first block, which takes two rows a member. That joins nearly all
    of a family of near copies. Only what is still apart from the largest part then meets all blocks.
    """
    blocks = lambda size: F.ceil(size / BLOCK).cast("int")
    every = lambda size: F.sequence(F.lit(0), blocks(size) - 1)
    placed = members.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks(F.col("size"))).cast("int"))
    first = dealt_to(placed, F.array(F.lit(0)), F.when(F.col("block") == 0, every(F.col("size"))).otherwise(F.array("block")))
    links = links_between(first, percent).checkpoint()
    large = placed.where(F.col("size") > BLOCK)
    parts = large_join(large.select("family", "size", "doc_id", "block"), components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
    parts = parts.withColumn("part", F.coalesce("component", "doc_id")).drop("component").checkpoint()
    main = parts.groupBy("family", "part").agg(F.count("*").alias("n")).groupBy("family").agg(F.max_by("part", F.struct("n", "part")).alias("main"))
    apart = large_join(parts, main, "family").where("part != main").select("family", "doc_id").checkpoint()
    if apart.isEmpty():
        return links
    left = apart.groupBy("family").agg(F.count("*").alias("left"))
    waiting = large_join(large_join(large, apart, ["family", "doc_id"]), left, "family")
    own = F.pmod(F.xxhash64("doc_id", F.lit(1)), blocks(F.col("left"))).cast("int")
    meeting = dealt_to(large_join(large, left, "family"), every(F.col("left")), F.array("block")).union(dealt_to(waiting, F.array(own), every(F.col("size"))))
    return links.union(links_between(meeting, percent))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per row of `docs`: doc_id, n_shingles, component_id.

    Words are runs without ASCII white space, A-Z in lower case. A text's set holds its distinct shingles of five words;
    fewer words are one shingle. Two documents link where the shared part is at least `percent` of all their shingles,
    and component_id is the smallest doc_id that links lead to. Null texts and texts without words have no shingles and
    link with nothing. doc_id must be an integer; rows that share one are one document. Rows without one are nobody's
    partner and have no component. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with shuffles_freed(docs.sparkSession):
        repeated = repeated_hashes(docs, lambda texts: shingle_sets(texts)[0])
    every = signatures(docs, repeated, percent).checkpoint()
    possible = every.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
    first = possible.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    distinct = large_join(possible.select("set_key", "doc_id", "n_shingles", "prefix"), first, ["set_key", "doc_id"]).dropDuplicates(["set_key"]).checkpoint()

    # Documents with one prefix and size are a group, named after its smallest member.
    grouped = distinct.select("doc_id", "n_shingles", "prefix", F.xxhash64("prefix", "n_shingles").alias("group_key"))
    groups = grouped.groupBy("group_key").agg(F.min("doc_id").alias("id"), F.count("*").alias("members"), F.first("n_shingles").alias("n"), F.first("prefix").alias("prefix"))
    membership = large_join(grouped.select("doc_id", "group_key"), groups.select("group_key", F.col("id").alias("group")), "group_key").select("doc_id", "group")
    tokens = groups.select("id", "members", "n", F.explode("prefix").alias("token")).checkpoint()

    shares = tokens.groupBy("token").agg(F.sum("members").alias("documents"), F.count("*").alias("groups"), F.min("id").alias("least")).where("documents > 1")
    crowded = large_join(tokens, shares.where(f"documents > {PAIRED}"), "token").select(F.col("id").alias("a"), F.col("least").alias("b"))
    alike = groups.where("members > 1").select(F.col("id").alias("a"), F.col("id").alias("b"))
    families = components(crowded.union(alike)).select(F.col("node").alias("group"), F.col("component").alias("family"))

    sets = possible.select("doc_id", "n_shingles", "shingles")
    in_family = large_join(membership, families, "group").select("doc_id", "family").checkpoint()
    sized = large_join(in_family, in_family.groupBy("family").agg(F.count("*").alias("size")), "family")
    links = family_links(large_join(sized, sets, "doc_id"), percent)

    few = large_join(tokens, shares.where(f"documents <= {PAIRED} AND groups > 1").select("token"), "token")
    x, y = few.select("token", F.col("id").alias("x"), F.col("n").alias("nx")), few.select("token", F.col("id").alias("y"), F.col("n").alias("ny"))
    sizes_fit = F.least("nx", "ny") * 100 >= F.greatest("nx", "ny") * percent
    group_pairs = large_join(x, y, "token").where((F.col("x") < F.col("y")) & sizes_fit).select("x", "y").distinct()
    pairs = large_join(group_pairs, membership.select(F.col("doc_id").alias("a"), F.col("group").alias("x")), "x")
    pairs = large_join(pairs, membership.select(F.col("doc_id").alias("b"), F.col("group").alias("y")), "y").select("a", "b")
    pairs = large_join(pairs, sets.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("n_a"), F.col("shingles").alias("of_a")), "a")
    pairs = large_join(pairs, sets.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("n_b"), F.col("shingles").alias("of_b")), "b")
    linked = components(links.union(verified_pairs(pairs, percent)))

    named = large_join(distinct.select("set_key", "doc_id"), linked.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    named = named.select("set_key", F.coalesce("component", "doc_id").alias("component_id"))
    alone = every.where("set_key IS NULL OR doc_id IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return alone.union(large_join(possible.select("doc_id", "n_shingles", "set_key"), named, "set_key").select("doc_id", "n_shingles", "component_id"))
