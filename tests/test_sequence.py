"""Bucketed sequence operators equal plain single-window results for any bucket width."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storeledger.operators.sequence import gapless_numbers, id_bucket, minute_bucket, neighbour_values, running_sums_before


def _rows(seed, n=300):
    rnd = random.Random(seed)
    # Made-up rows: a few keys, one of them hot, some null keys and dates.
    out = []
    for i in range(n):
        key = rnd.choice([1, 1, 1, 1, 2, 3, None])
        day = rnd.choice([None, 1, 2, 3, 4])
        out.append((i * 3 + rnd.randint(0, 2), key, day, rnd.randint(-5, 20)))
    return out


SCHEMA = "id long, k long, day int, v int"


@pytest.mark.parametrize("width", [1, 4, 50, 1 << 20])
@pytest.mark.parametrize("seed", [1, 2])
def test_gapless_numbers(spark, width, seed):
    df = spark.createDataFrame(_rows(seed), SCHEMA)
    got = {r.id: r.seq for r in gapless_numbers(df, ["id"], id_bucket("id", width), start=10).collect()}
    ids = sorted(got)
    assert [got[i] for i in ids] == list(range(11, 11 + len(ids)))


@pytest.mark.parametrize("width", [1, 4, 50, 1 << 20])
@pytest.mark.parametrize("seed", [1, 2])
def test_running_sums_before(spark, width, seed):
    df = spark.createDataFrame(_rows(seed), SCHEMA).where("k is not null")
    got = running_sums_before(df, ["k"], ["id"], id_bucket("id", width), {"before": F.col("v")})
    w = Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("id", F.coalesce(F.sum("v").over(w), F.lit(0)).alias("before"))
    assert sorted(map(tuple, got.select("id", "before").collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("width", [1, 4, 50, 1 << 20])
@pytest.mark.parametrize("seed", [1, 2])
def test_neighbour_values(spark, width, seed):
    df = spark.createDataFrame(_rows(seed), SCHEMA).withColumn("_b", id_bucket("id", width))
    got = neighbour_values(
        df, ["k"], [F.asc_nulls_last("day"), F.asc("_b")], ["day", "_b"], "id", "v", "prev", "next"
    )
    w = Window.partitionBy("k").orderBy(F.asc_nulls_last("day"), "id")
    want = df.select("id", F.lag("v").over(w).alias("prev"), F.lead("v").over(w).alias("next"))
    assert sorted(map(tuple, got.select("id", "prev", "next").collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("seed", [1, 2])
def test_running_sums_before_plain_window(spark, seed):
    df = spark.createDataFrame(_rows(seed), SCHEMA).where("k is not null")
    before = Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    plain = df.withColumn("before", F.coalesce(F.sum("v").over(before), F.lit(0)))
    bucketed = running_sums_before(df, ["k"], ["id"], id_bucket("id", 7), {"before": F.col("v")})
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, bucketed.collect()))


def test_minutes_keep_their_order_when_clocks_go_forward(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("""SELECT * FROM VALUES (1, timestamp_ntz'2026-03-08 01:50:00'),
            (2, timestamp_ntz'2026-03-08 02:40:00'), (3, timestamp_ntz'2026-03-08 03:10:00') AS t(id, at)""")
        numbered = gapless_numbers(times, ["at"], minute_bucket("at", 15))
        assert {r.id: r.seq for r in numbered.collect()} == {1: 1, 2: 2, 3: 3}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
