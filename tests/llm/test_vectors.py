"""Vector search and vector dedup against brute force."""
import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import vector_dedup, vector_search
from ledgerflow.llm.components import Forest


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    rows = rng.standard_normal((600, 16)).astype(np.float32)
    rows[100:160] = rows[7] + 0.1 * rng.standard_normal((60, 16))
    rows[200:230] = rows[8]
    return rows


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, x.tolist(), "extra") for i, x in enumerate(vectors)]
    rows += [(900, None, ""), (950, [float("nan")] * 16, ""), (901, [], ""), (902, [None] * 16, ""), (903, [0.0] * 16, "")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")


@pytest.mark.parametrize("shard", [8192, 100])
def test_search_equals_brute_force(table, vectors, monkeypatch, shard):
    monkeypatch.setattr(vector_search, "SHARD", shard)
    monkeypatch.setattr(vector_search, "LEAF", 16)
    steps = np.vstack([np.floor(256 * vectors.astype(float)), np.zeros((1, 16))])
    ids = np.array([*range(len(vectors)), 903])
    expected = set()
    for q in range(0, 600, 50):
        order = sorted((-int(s), int(i)) for s, i in zip(steps @ steps[q], ids) if i != q)[:5]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(order)}
    found = vector_search.highest_products(table, F.col("vec_id") % 50 == 0).collect()
    assert {tuple(r) for r in found} == expected


def test_links_equal_brute_force(table, vectors):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    forest = Forest()
    for a, b in zip(*np.nonzero(near)):
        forest.union(int(a), int(b)) if a != b else None
    found = {r.vec_id: r for r in vector_dedup.linked_vectors(table).collect()}
    for i in range(len(vectors)):
        assert tuple(found[i]) == (i, near[i].sum() - 1, forest.find(i), forest.find(i) == i)
    for i in (900, 901, 902, 903, 950):
        assert tuple(found[i]) == (i, 0, i, True)


@pytest.mark.parametrize("cosine", [0.6, 0.75])
def test_pairs_in_a_dense_region_are_found(spark, monkeypatch, cosine):
    monkeypatch.setattr(vector_dedup, "LEAF", 128)
    rng = np.random.default_rng(5)
    unit = rng.standard_normal((12_000, 64))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    unit[:6000] = cosine ** 0.5 * unit[-1] + (1 - cosine) ** 0.5 * unit[:6000]
    # Partners at a cosine just above the limit, which lie in the dense region too.
    aside = ((1 - cosine) / 64) ** 0.5 * rng.standard_normal((1000, 64))
    share = 1 - 0.09 / (1 - cosine)
    centre = cosine ** 0.5 * unit[-1]
    unit[1000:2000] = centre + share * (unit[:1000] - centre) + (1 - share ** 2) ** 0.5 * aside
    unit = unit.astype(np.float32).astype(float)
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(unit)], "vec_id long, embedding array<float>")
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    pairs = [(a, b) for a, b in zip(*np.nonzero(unit @ unit.T >= 0.9)) if a < b]
    found = {r.vec_id: r.component_id for r in vector_dedup.linked_vectors(table).collect()}
    assert len(pairs) > 500
    assert sum(found[a] == found[b] for a, b in pairs) >= 0.99 * len(pairs)
