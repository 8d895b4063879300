import numpy as np
import pytest
from test_components import by_search

from mercato.llm import vector_dedup
from mercato.llm.vector_dedup import similar_vectors


@pytest.mark.parametrize("block", [8192, 40])
def test_links_agree_with_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    rnd = np.random.default_rng(7)
    centres = rnd.normal(size=(40, 12))
    vectors = [(c + 0.15 * rnd.normal(size=12) * rnd.random()).astype(np.float32).tolist() for c in centres for _ in range(9)]
    vectors += vectors[:30] + [[0.0] * 12, None, [], [1.0] * 11 + [None], [1.0] * 11 + [float("nan")], [float("inf")] * 12, [1.0, 2.0], [2.0, 4.0], [1e-30] * 12, [1e30] * 12]
    labels = [None if k % 50 == 49 else int(k // 9 % 3) for k in range(360)]
    labels += labels[:30] + [0] * 10
    table = spark.createDataFrame(list(zip(range(len(vectors)), vectors, labels)), "vec_id long, embedding array<float>, label int")
    usable = [k for k, v in enumerate(vectors) if labels[k] is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    unit = {k: np.array(vectors[k], float) / np.abs(vectors[k]).max() for k in usable}
    unit = {k: v / np.linalg.norm(v) for k, v in unit.items()}
    near = [(a, b) for a in usable for b in usable if a < b and labels[a] == labels[b] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.93]
    groups, links = by_search(near), np.bincount(np.array(near).ravel(), minlength=len(vectors))
    rows = similar_vectors(table.repartition(4), 0.93).collect()
    assert len(rows) == len(vectors) and len(near) > 500
    for row in rows:
        group = groups.get(row.vec_id, row.vec_id)
        assert (row.n_links, row.component_id, row.kept) == (links[row.vec_id], group, group == row.vec_id), row


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), 0.93).count() == 0
