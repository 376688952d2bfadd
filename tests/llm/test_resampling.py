"""Importance resampling against a plain version of the same arithmetic."""

import hashlib
import math
import re
import zlib

import pytest

from spawnlens.llm import resampling


def drawn_by_hand(docs, target, percent, least, longest, buckets, seed):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, [zlib.crc32(" ".join(words[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = [0] * buckets, [0] * buckets
    for counts, texts in ((s, [x for _, x in docs]), (t, target)):
        for text in texts:
            for b in features(text)[1]:
                counts[b] += 1
    gain = [math.floor(1000 * math.log((y + 1) * (sum(s) + buckets) / ((x + 1) * (sum(t) + buckets)))) for x, y in zip(s, t)]
    rows = []
    for i, text in docs:
        words, own = features(text)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words) >= least))
    able = sorted((-r[3], r[0]) for r in rows if r[4])
    place = {i: n + 1 for n, (_, i) in enumerate(able[: percent * len(able) // 100])}
    return {(*r[:4], place.get(r[0])) for r in rows}


@pytest.mark.parametrize("percent, least, longest", [(10, 20, 1), (50, 0, 2), (100, 0, 1), (0, 20, 1)])
def test_draw_equals_the_plain_version(spark, data_dir, odd_texts, percent, least, longest):
    real = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    docs = list(enumerate(odd_texts + real))
    target = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").collect()] + [None]
    frame = spark.createDataFrame([(i, t, "clash", 1) for i, t in docs], "doc_id long, text string, score string, rank int").repartition(7)
    found = resampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent, least, longest, 500, 7)
    assert {tuple(r) for r in found.collect()} == drawn_by_hand(docs, target, percent, least, longest, 500, 7)


def test_any_place_of_keys_with_ties(spark):
    keys = [(i % 5, i % 7) for i in range(60)]
    frame = spark.createDataFrame(keys, "score long, tie long").repartition(6)
    order = sorted(keys, key=lambda k: (-k[0], k[1]))
    assert [resampling.key_at(frame, place) for place in (1, 13, 30, 60)] == [order[place - 1] for place in (1, 13, 30, 60)]


def test_repeated_and_missing_ids(spark):
    text = "word " * 30
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id int, text string")
    found = resampling.resample(docs, docs.limit(0), percent=50).collect()
    assert len(found) == 4 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2]
    assert resampling.resample(docs.limit(0), docs).count() == 0
