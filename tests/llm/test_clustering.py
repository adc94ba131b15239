"""Clusters against plain k-means in integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from partpulse.llm import clustering


def plain_clusters(rows, n_clusters=8, rounds=10):
    kept = [
        (i, [math.floor(1024 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1])
    centroids = [v for _, v in sorted(kept, key=order)[:n_clusters]]
    gap = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((gap(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for n, vectors in members.items():
            centroids[n] = [sum(column) // len(vectors) for column in zip(*vectors)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    inertia = lambda c=None: sum(d for _, n, d in found if c in (None, n))
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    return sorted((str(i), c, d, inertia(c), inertia(), digest(c)) for i, c, d in found)


def clusters(spark, folder, rows):
    spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<float>, cluster int").write.parquet(f"{folder}/embeddings.parquet")
    found = clustering.embedding_clusters(spark, str(folder))
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    return sorted((str(r[0]), *r[1:]) for r in found.collect())


def test_clusters_and_odd_vectors(spark, tmp_path):
    rng = random.Random(2)
    as_float = lambda v: np.array(v, np.float32).tolist()
    centres = [[rng.gauss(0, 0.2) for _ in range(64)] for _ in range(5)]
    rows = [(i, as_float([x + rng.gauss(0, 0.1) for x in rng.choice(centres)])) for i in range(300)]
    # Ties and repeats: many equal vectors, a repeated id with another vector, and no id.
    rows += [(1000 + i, as_float([0.25] * 64)) for i in range(60)] + rows[:3] + [(5, rows[9][1]), (None, rows[7][1])]
    rows += [(2000, None), (2001, []), (2002, [0.5] * 63), (2003, [0.5] * 63 + [None]), (2004, [0.5] * 63 + [math.nan]), (2005, [-math.inf] * 64)]
    assert clusters(spark, tmp_path, rows) == plain_clusters(rows)


def test_few_vectors(spark, tmp_path):
    one = [(4, [1.5] * 64)]
    assert clusters(spark, tmp_path / "none", []) == []
    assert clusters(spark, tmp_path / "one", one) == plain_clusters(one)
    same = [(i, [-0.1] * 64) for i in range(12)]
    assert clusters(spark, tmp_path / "same", [(i, np.array(v, np.float32).tolist()) for i, v in same]) == plain_clusters(
        [(i, np.array(v, np.float32).tolist()) for i, v in same]
    )


def test_bounds_leave_the_nearest_centroid_open():
    rng = np.random.default_rng(6)
    vectors = rng.integers(-3000, 3000, (500, 64))
    axes = np.linalg.qr(rng.normal(size=(64, 64)))[0][:, :16]
    centroids = clustering.Centroids(np.append(vectors[:5], vectors[:2], axis=0), axes)
    leading, rest = clustering.rotate(vectors, axes)
    cluster, distance = centroids.nearest(vectors, leading.astype(np.float32).astype(float), rest.astype(np.float32).astype(float))
    full = ((vectors[:, None] - centroids.vectors) ** 2).sum(axis=2)
    assert (distance == full.min(axis=1)).all() and (cluster == full.argmin(axis=1)).all()
