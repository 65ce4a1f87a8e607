import random

import pytest
from pyspark.sql import functions as F

from cairn.operators.sequences import compare_sequences, contains_all, flag_walk, is_subsequence, with_next
from cairn.plans import trips
from tests.conftest import data_dir

W = 99  # the workshop station in the made-up walks below


def brute_walk(rows):
    """Reference walk: rows are (start, end, value) in order; returns (counted sum, skipped count)."""
    on, total, skipped = False, 0, 0
    for start, end, value in rows:
        if not on:
            if end == W:
                on, skipped = True, skipped + 1
            else:
                total += value
        else:
            skipped += 1
            if start == W:
                on = False
    return total, skipped


def run_walk(spark, seqs):
    data = []
    for ent, rows in seqs.items():
        for i, (bucket, start, end, value) in enumerate(rows):
            data.append((ent, i, bucket, start, end, value))
    df = spark.createDataFrame(data, "ent long, i long, b long, s long, e long, v long")
    out = flag_walk(df, ["ent"], ["i"], F.col("b"), opens=F.col("e") == W, closes=F.col("s") == W)
    agg = out.groupBy("ent").agg(
        F.coalesce(F.sum(F.when(~F.col("_skipped"), F.col("v"))), F.lit(0)).alias("t"),
        F.count_if("_skipped").alias("k"),
    )
    return {r["ent"]: (r["t"], r["k"]) for r in agg.collect()}


def test_walk_examples(spark):
    # values with an opener at 6 and a closer at 7; then a stray closer and an unclosed stretch
    first = [(0, 1, 2, 11), (0, 1, W, 6), (1, 2, 3, 4), (1, 2, 3, 99), (2, W, 4, 7), (3, 1, 2, 11)]
    second = [(0, W, 1, 7), (0, 1, 2, 1), (1, 2, W, 6), (2, 3, 4, 5)]
    got = run_walk(spark, {1: first, 2: second})
    assert got[1] == (22, 4)
    assert got[2] == (8, 2)


def test_walk_random_against_brute_force(spark):
    rnd = random.Random(7)
    seqs = {}
    for ent in range(60):
        rows, bucket = [], 0
        for _ in range(rnd.randint(1, 25)):
            bucket += rnd.random() < 0.3
            rows.append((bucket, rnd.choice([1, 2, W]), rnd.choice([1, 2, W]), rnd.randint(1, 9)))
        seqs[ent] = rows
    got = run_walk(spark, seqs)
    for ent, rows in seqs.items():
        assert got[ent] == brute_walk([(s, e, v) for _, s, e, v in rows]), ent


def test_workshop_minutes_against_brute_force(spark):
    base = data_dir("sf0.01")
    workshop = trips.busiest_arrival_station(spark, base)
    got = {r["bike_id"]: (r["counted_minutes"], r["skipped_trips"])
           for r in trips.ride_minutes_outside_workshop(spark, base, workshop).collect()}
    pdf = trips.trips(spark, base).where("stop_time >= start_time").toPandas()
    pdf = pdf.sort_values(["bike_id", *trips.TRIP_ORDER])
    for bike, g in pdf.groupby("bike_id"):
        on, total, skipped = False, 0.0, 0
        for r in g.itertuples():
            mins = (r.stop_time - r.start_time).total_seconds() / 60
            if not on:
                if r.end_station == workshop:
                    on, skipped = True, skipped + 1
                else:
                    total += mins
            else:
                skipped += 1
                if r.start_station == workshop:
                    on = False
        assert got[bike][1] == skipped
        assert got[bike][0] == pytest.approx(total, rel=1e-9, abs=1e-6)


def test_with_next_crosses_buckets(spark):
    df = spark.createDataFrame(
        [(1, 1, 0, "a"), (1, 2, 0, "b"), (1, 3, 5, "c"), (2, 1, 0, "x"), (1, 4, 9, "d")],
        "ent long, i long, b long, v string",
    )
    out = with_next(df, ["ent"], ["i"], F.col("b"), ["v"])
    got = {(r["ent"], r["i"]): r["next_v"] for r in out.collect()}
    assert got == {(1, 1): "b", (1, 2): "c", (1, 3): "d", (1, 4): None, (2, 1): None}


def test_sequence_predicates(spark):
    df = spark.createDataFrame([([1, 2, 3],)], "a array<bigint>")
    row = df.select(
        is_subsequence(F.col("a"), [1, 3]).alias("o13"), contains_all(F.col("a"), [1, 3]).alias("u13"),
        is_subsequence(F.col("a"), [3, 1]).alias("o31"), contains_all(F.col("a"), [3, 1]).alias("u31"),
        is_subsequence(F.col("a"), [1, 1]).alias("o11"), contains_all(F.col("a"), [1, 1]).alias("u11"),
    ).first()
    assert (row.o13, row.u13, row.o31, row.u31, row.o11, row.u11) == (True, True, False, True, False, False)
    cmp = spark.createDataFrame(
        [([1, 2, 3, 4, 5], [1, 2, 3, 4, 5]), ([1, 2, 3, 4, 5], [5, 4, 3, 2, 1]), ([1, 2, 3, 4, 5], [1, 1, 0, 0, 4]),
         ([1, 2], [1, 2, 1])],
        "a array<int>, b array<int>",
    ).select(compare_sequences(F.col("a"), F.col("b")).alias("c"))
    assert [r.c for r in cmp.collect()] == ["identical", "reordered", "different", "different"]
