"""Distributed positions against a brute-force numbering, with ties and nulls."""

import random

from pyspark.sql import functions as F

from teamload.operators.ordering import with_positions


def test_positions_match_brute_force(spark):
    rng = random.Random(3)
    # one hot group holding a third of the rows, a null group and many small groups
    rows = []
    for i in range(3000):
        g = 1 if i % 3 == 0 else (None if i % 17 == 0 else rng.randint(2, 60))
        rows.append((i, g, rng.choice([None, 1, 2, 3]), rng.randint(0, 20)))
    df = spark.createDataFrame(rows, "id long, g long, a long, b long").repartition(7)
    order = [F.col("a").asc_nulls_first(), F.col("b").desc(), F.col("id").asc()]
    got = {r.id: r.position for r in with_positions(df, ["g"], order).collect()}

    def key(r):
        return (r[2] is not None, r[2] if r[2] is not None else 0, -r[3], r[0])

    want = {}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=key)
        for pos, r in enumerate(members, 1):
            want[r[0]] = pos
    assert got == want


def test_global_positions(spark):
    df = spark.range(0, 5000, 1, 9).withColumn("k", (F.col("id") * 7919) % 5003)
    got = sorted((r.k, r.position) for r in with_positions(df, [], [F.col("k").asc()]).collect())
    assert [p for _, p in got] == list(range(1, 5001))
