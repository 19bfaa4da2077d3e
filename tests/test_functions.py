import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerflow.functions.asof import asof_lookup
from ledgerflow.functions.paging import number_rows, top_k


def test_number_rows_matches_sorted_enumeration(spark):
    rnd = random.Random(5)
    rows = [(rnd.randrange(50), f"id{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "score int, id string").repartition(7)
    out = number_rows(df, [F.col("score").desc(), F.col("id").asc()], total="total", page_size=20).collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    got = sorted(out, key=lambda r: r["row_no"])
    assert [(r["score"], r["id"]) for r in got] == expected
    assert [r["row_no"] for r in got] == list(range(1, 501))
    assert {r["total"] for r in out} == {500} and {r["pages"] for r in out} == {25}


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "score int, id string")
    assert number_rows(df, [F.col("id")], total="total").count() == 0


def test_top_k_keeps_k_rows_in_order(spark):
    df = spark.createDataFrame([(i % 7, str(i)) for i in range(40)], "v int, k string")
    out = top_k(df, [F.col("v").desc(), F.col("k").asc()], 5).collect()
    assert [r["rank"] for r in out] == [1, 2, 3, 4, 5] and all(r["v"] == 6 for r in out)


def test_asof_lookup_matches_brute_force(spark):
    rnd = random.Random(11)
    base = dt.datetime(2026, 3, 1)
    facts = [(i, rnd.choice("ab"), base + dt.timedelta(minutes=rnd.randrange(6000))) for i in range(300)]
    events = [(rnd.choice("ab"), base + dt.timedelta(minutes=rnd.randrange(6000)), j) for j in range(40)]
    fdf = spark.createDataFrame(facts, "id int, k string, t timestamp")
    edf = spark.createDataFrame(events, "k string, et timestamp, v int")
    out = asof_lookup(fdf, "t", edf, "et", ["v"], keys=["k"], backward="b", forward="f").collect()
    for r in out:
        same = [e for e in events if e[0] == r["k"]]
        before = [e for e in same if e[1] <= r["t"]]
        after = [e for e in same if e[1] > r["t"]]
        want_b = max(before, key=lambda e: (e[1], e[2]))[2] if before else None
        want_f = min(after, key=lambda e: (e[1], e[2]))[2] if after else None
        assert (r["b"]["v"] if r["b"] else None) == want_b
        assert (r["f"]["v"] if r["f"] else None) == want_f


def test_asof_lookup_without_keys_and_ties(spark):
    t = dt.datetime(2026, 3, 2)
    fdf = spark.createDataFrame([(1, t), (2, t + dt.timedelta(days=3))], "id int, t timestamp")
    edf = spark.createDataFrame([(t, 10), (t - dt.timedelta(days=2), 5)], "et timestamp, v int")
    out = {r["id"]: r for r in asof_lookup(fdf, "t", edf, "et", ["v"], backward="b", forward="f").collect()}
    assert out[1]["b"]["v"] == 10 and out[1]["f"] is None
    assert out[2]["b"]["v"] == 10 and out[2]["f"] is None
