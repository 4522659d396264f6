"""Global positions and top-k against plain Python sorting, with a very frequent key."""

from pyspark.sql import functions as F

from reelstat.operators.ordering import top_k, with_global_position


def test_global_position_with_hot_key(spark):
    # Made-up rows: a third share one key, the rest are spread out.
    rows = [("k", i) for i in range(300)] + [(f"v{i % 97:03d}", i) for i in range(600)]
    df = spark.createDataFrame(rows, "key string, id long").repartition(7)
    ranked = with_global_position(df, [F.col("key").asc(), F.col("id").asc()], partitions=5).collect()
    expected = sorted(rows)
    got = sorted(ranked, key=lambda r: r.position)
    assert [r.position for r in got] == list(range(1, len(rows) + 1))
    assert [(r.key, r.id) for r in got] == expected


def test_every_row_gets_one_position_at_larger_size(spark):
    # Made-up film-years with long texts besides the sort key, as the award ranking has them.
    rows = spark.range(120_000).selectExpr("id % 7 AS wins", "concat('film ', hash(id)) AS title", "id", "repeat('x', 40) AS note")
    ranked = with_global_position(rows, [F.col("wins").desc(), F.col("title").asc(), F.col("id").asc()])
    low, high, distinct = ranked.agg(F.min("position"), F.max("position"), F.countDistinct("position")).first()
    assert (low, high, distinct) == (1, 120_000, 120_000)


def test_top_k_matches_sorted(spark):
    rows = [(i % 13, i) for i in range(200)]
    df = spark.createDataFrame(rows, "a long, b long").repartition(4)
    got = top_k(df, [F.col("a").desc(), F.col("b").asc()], 15).orderBy("position").collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))[:15]
    assert [(r.a, r.b) for r in got] == expected
    assert [r.position for r in got] == list(range(1, 16))
