"""Hard negatives against brute force, and bounds against exact products."""
import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import hard_negatives as hn


def brute_force(rows):
    steps = {i: (str(l), np.floor(256 * np.array(x, float))) for i, l, x in rows}
    out = set()
    for a in (i for i in steps if i % 10 == 0):
        label, vector = steps[a]
        scored = sorted((-int(v @ vector), i, l) for i, (l, v) in steps.items() if i != a and len(v) == len(vector))
        for s, p, _ in [x for x in scored if x[2] == label][:5]:
            fits = [x for x in scored if x[2] != label and 30 * -s <= 100 * -x[0] <= 90 * -s][:10]
            out |= {(a, p, k + 1, i, -s, -n) for k, (n, i, _) in enumerate(fits)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 20)) / 4
    points = [(i, int(rng.integers(4)), (centres[i % 6] + 0.1 * rng.standard_normal(20)).tolist()) for i in range(500)]
    points += [(500 + i, i % 2, [0.5, 0.25] + [0.0] * 18) for i in range(30)]
    return points + [(600 + i, i % 3, [0.1 * i, 0.5]) for i in range(12)]


@pytest.mark.parametrize("block, anchors, chunk", [(4096, 512, 4096), (20, 7, 50)])
def test_equals_brute_force(spark, rows, monkeypatch, block, anchors, chunk):
    for name, value in (("BLOCK", block), ("ANCHORS", anchors), ("ROWS", chunk)):
        monkeypatch.setattr(hn, name, value)
    odd = [(710, None, [0.5] * 20), (720, 1, None), (730, 1, []), (740, 1, [None] * 20), (750, 1, [float("inf")] * 20),
           (None, 1, [0.5] * 20), rows[3]]
    table = spark.createDataFrame([(*r, 1.0) for r in rows + odd],
                                  "vec_id long, label int, embedding array<double>, anchor double").repartition(3)
    found = [tuple(r) for r in hn.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(rows)


def test_summaries_bound_every_product():
    rng = np.random.default_rng(6)
    a, b = rng.standard_normal((40, 21)), rng.standard_normal((50, 21)) + 1
    last = np.full((40, 50), np.inf)
    for segments in (1, 2, 4, 8, 64):
        (am, ad), (bm, bd) = hn.summaries(a, segments), hn.summaries(b, segments)
        reach = ad @ bd.T
        assert (np.abs(a @ b.T - am @ bm.T) <= reach + 1e-9).all()
        assert reach.sum() < last.sum()
        last = reach
    assert np.allclose(last, 0)


def test_refinement_skips_hopeless_rows():
    """Only the rows near an anchor are scored exactly."""
    anchors, rows = np.full((1, 16), 1.0), np.repeat([[1.0], [-1.0]], [3, 97], axis=0) * np.ones(16)
    levels = [(hn.summaries(anchors, n), hn.summaries(rows, n)) for n in hn.LEVELS]
    (a, r, scores), = hn.open_products(anchors, rows, levels, lambda i, j, low, high: high >= 10)
    assert r.tolist() == [0, 1, 2] and scores.tolist() == [[16.0] * 3]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hn.hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
