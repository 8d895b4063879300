import hashlib
import math
import random

import numpy as np
import pytest

from mercato.llm.centroids import cluster

SCHEMA = "vec_id long, embedding array<float>, cluster string, point int, distance long"


def plainly(vectors, cells, rounds, size):
    """Clusters by definition, one vector at a time."""
    points = {k: [math.floor(64 * float(np.float32(x))) for x in v] for k, v in vectors.items()
              if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(points, key=lambda k: hashlib.sha256(f"1:{k}".encode()).hexdigest())
    centroids = [points[k] for k in order[:cells]]

    def place(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for p in points.values():
            members[place(p)[1]].append(p)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    rows = {k: place(p) for k, p in points.items()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {k: (c, d, sum(x for x, y in rows.values() if y == c), sum(x for x, _ in rows.values()), digest[c]) for k, (d, c) in rows.items()}


@pytest.mark.parametrize("cells,rounds", [(16, 3), (5, 1), (3, 0), (500, 2)])
def test_clusters_agree_with_the_definition(spark, cells, rounds):
    rnd = random.Random(cells)
    vectors = [[rnd.gauss(k % 7, 1.5) / 4 for _ in range(6)] for k in range(300)]
    vectors += vectors[:40] + [[0.0] * 6] * 30 + [[1000.5, -3e5, 0.0, 0.0, 0.0, 0.1]]
    vectors += [None, [], [1.0] * 5, [1.0] * 5 + [None], [float("nan")] + [0.0] * 5, [float("-inf")] + [0.0] * 5]
    rows = [(k, v, "own", 1, 2) for k, v in enumerate(vectors)]
    found = cluster(spark.createDataFrame(rows, SCHEMA).repartition(5), cells, rounds, size=6).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == plainly(dict(enumerate(vectors)), cells, rounds, 6)
    assert len(found) == len(vectors) - 6


def test_repeated_and_missing_ids_keep_their_rows(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [0.0, 1.0]), (None, [0.5, 0.5])]
    found = cluster(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), cells=2, size=2).collect()
    assert sorted(r.vec_id or 0 for r in found) == [0, 1, 1, 1]
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}


def test_tables_without_usable_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert cluster(spark.createDataFrame([], schema)).count() == 0
    assert cluster(spark.createDataFrame([(1, None), (2, [1.0])], schema)).count() == 0
    assert cluster(spark.createDataFrame([(None, [1.0])], schema), size=1).count() == 0
