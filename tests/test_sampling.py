from pyspark.sql import functions as F

from incident_grid.ml.frame import train_test_split
from incident_grid.operators.sampling import mark_lowest, sample_fraction, seeded_hash
from incident_grid.sources.tables import read_table


def _multiset(rows):
    from collections import Counter
    return Counter(tuple(r) for r in rows)


def test_sample_exact_size_and_submultiset(spark, odd_dir):
    df = read_table(spark, odd_dir, "incidents")
    n = df.count()
    for frac in (0.04, 0.2, 0.8):
        s = sample_fraction(df, frac, 42)
        rows = s.collect()
        assert len(rows) == round(frac * n)
        full = _multiset(df.collect())
        got = _multiset(rows)
        assert all(full[k] >= v for k, v in got.items())


def test_sample_ignores_partitioning_and_seed_matters(spark, small_dir):
    df = read_table(spark, small_dir, "incidents")
    a = _multiset(sample_fraction(df, 0.2, 7).collect())
    b = _multiset(sample_fraction(df.repartition(5).orderBy(F.rand(3)), 0.2, 7).collect())
    c = _multiset(sample_fraction(df, 0.2, 8).collect())
    assert a == b and a != c


def test_sample_hot_group(spark):
    # One row repeated many times stands in for a group holding a third of the data.
    rows = [("hot",)] * 3000 + [(f"k{i}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "k string")
    s = sample_fraction(df, 0.1, 42, chunk=100).groupBy("k").count().collect()
    counts = {r["k"]: r["count"] for r in s}
    assert sum(counts.values()) == 900 and counts["hot"] <= 3000


def test_sample_shuffles_no_whole_rows(spark):
    df = spark.range(3000).withColumn("text", F.repeat(F.col("id").cast("string"), F.lit(50)))
    sample = sample_fraction(df, 0.1, 42)
    assert sample.count() == 300 and sample.distinct().count() == 300
    assert "Exchange" not in sample._jdf.queryExecution().executedPlan().toString()


def test_sample_tells_rows_apart_that_differ_in_where_the_null_is(spark):
    df = spark.createDataFrame([("a", None), (None, "a")] * 50 + [(None, None)] * 10, "x string, y string")
    counts = {(r["x"], r["y"]): r["count"] for r in sample_fraction(df, 0.5, 1).groupBy("x", "y").count().collect()}
    assert counts == {("a", None): 25, (None, "a"): 25, (None, None): 5}
    joined = sample_fraction(df, 0.5, 1, broadcast_rows=0)
    assert joined.count() == 55


def test_sample_of_nothing(spark):
    df = spark.createDataFrame([], "x string")
    assert sample_fraction(df, 0.5, 1).count() == 0 and sample_fraction(spark.range(9), 0.0, 1).count() == 0


def test_mark_lowest_refines_and_is_exact(spark):
    df = spark.range(20_000).withColumn("_h", seeded_hash(1, "id"))
    marked = mark_lowest(df, 1234, "_h", ["id"], bucket_bits=4, max_boundary_rows=100)
    chosen = {r["id"] for r in marked.filter("_selected").collect()}
    expect = {r["id"] for r in df.orderBy("_h", "id").limit(1234).collect()}
    assert chosen == expect


def test_split_by_key_exact(spark):
    rows = [(i % 7, f"a{i % 13}", i) for i in range(500)]
    frame = (spark.createDataFrame(rows, "grid_index long, area_code string, m int")
             .withColumn("month", F.make_date(F.lit(2022), (F.col("m") % 12) + 1, F.lit(1)))
             .withColumn("features", F.array(F.col("m").cast("double"))).withColumn("label", F.lit(1.0))
             .drop("m"))
    out = train_test_split(frame, 0.2, 42)
    keys = out.select("area_code", "month", "split").distinct()
    k = frame.select("area_code", "month").distinct().count()
    import math
    assert keys.filter("split = 'test'").count() == math.ceil(0.2 * k)
    assert keys.count() == k
    again = train_test_split(frame.repartition(3).orderBy(F.rand(1)), 0.2, 42)
    assert sorted(map(tuple, out.select("grid_index", "area_code", "month", "split").collect())) == \
        sorted(map(tuple, again.select("grid_index", "area_code", "month", "split").collect()))
