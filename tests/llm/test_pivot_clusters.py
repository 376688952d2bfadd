"""Clusters against plain assignments to every centroid."""

import hashlib

import numpy as np

from spawnlens.llm import pivot_clusters


def clusters_by_hand(rows, clusters, rounds, scale, seed):
    kept = [(i, [int(np.floor(scale * x)) for x in v]) for i, v in rows if v and len(v) == 4 and all(x is not None and np.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:clusters]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((far(v, c), k) for k, c in enumerate(centroids))[::-1]
    for _ in range(rounds):
        own = [nearest(v)[0] for _, v in kept]
        for k in range(len(centroids)):
            if members := [v for (_, v), label in zip(kept, own) if label == k]:
                centroids[k] = [sum(column) // len(members) for column in zip(*members)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = {k: sum(d for _, c, d in found if c == k) for _, k, _ in found}
    return sorted((i, c, d, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, c, d in found)


def test_clusters_equal_the_plain_version(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 4)) * 3
    rows = [(i, (centres[i % 6] + random.normal(size=4) * 0.3).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(40)] + [(400 + i, [float(i % 3), 0.0, 0.0, 0.0]) for i in range(30)]
    odd = [None, [], [1.0], [1.0, None, 2.0, 3.0], [float("nan")] * 4, [float("inf")] * 4, [1.0] * 5]
    rows += [(500 + i, v) for i, v in enumerate(odd)]
    frame = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<double>, cluster string").repartition(5)
    for clusters in (1, 7, 1_000):
        found = pivot_clusters.cluster(frame, clusters, 3, 4, 64, 1, 3)
        assert sorted(map(tuple, found.collect())) == clusters_by_hand(rows, clusters, 3, 64, 1)


def test_no_usable_vector(spark):
    frame = spark.createDataFrame([(1, None), (None, [1.0])], "vec_id int, embedding array<float>")
    assert pivot_clusters.cluster(frame).count() == 0
    assert pivot_clusters.cluster(frame, components=1).first().cluster == 0
