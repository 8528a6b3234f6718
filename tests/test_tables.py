from pyspark.sql import functions as F
from pyspark.sql import types as T

from incident_grid.operators import tables as TB


def test_projection_helpers(spark):
    df = spark.createDataFrame([(1, "a", 2.0, None)], "k long, s string, v double, n int")
    assert TB.columns_first(df, ["v", "s"]).columns == ["v", "s", "k", "n"]
    assert TB.rename_columns(df, {"s": "name", "absent": "x"}).columns == ["k", "name", "v", "n"]
    assert TB.select_numeric(df, ["k"]).columns == ["v", "n"]
    assert TB.fill_nulls(df, 0, ["n"]).first()["n"] == 0
    assert TB.drop_nulls(df).count() == 0
    dup = df.select("k", "s", F.col("v").alias("k"))
    assert TB.drop_duplicate_columns(dup).columns == ["k", "s"]
    assert TB.drop_duplicate_columns(dup).first()["k"] == 1


def test_union_and_order_helpers(spark):
    a = spark.createDataFrame([(1, "x")], "k long, s string")
    b = spark.createDataFrame([("y", 2), ("y", 2)], "s string, k long")
    c = spark.createDataFrame([(3,)], "k long")
    u = TB.union_by_name([a, b, c])
    assert u.count() == 4 and u.filter(F.col("s").isNull()).count() == 1
    assert [r[0] for r in TB.sorted_distinct(u, "k").collect()] == [1, 2, 3]
    assert [r["k"] for r in TB.first_n(u, 2, [F.desc("k")]).collect()] == [3, 2]


def test_group_count_and_zero_fill(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "key string")
    got = {r["key"]: r["group_count"] for r in TB.attach_group_count(df, "key").collect()}
    assert got == {"a": 2, "b": 1}
    cells = spark.createDataFrame([(1,), (2,)], "g long")
    counts = spark.createDataFrame([(1, 5)], "g long, n long")
    assert sorted(map(tuple, TB.left_join_zero_fill(cells, counts, ["g"], ["n"]).collect())) == [(1, 5), (2, 0)]


def test_table_query_and_csv(spark, tmp_path):
    df = spark.createDataFrame([("E1", 3), ("E2", 1)], "area_code string, n long")
    out = TB.table_query(spark, df, "SELECT area_code FROM t WHERE n > :m", m=2).collect()
    assert [r[0] for r in out] == ["E1"]
    (tmp_path / "f.csv").write_text("a,b\n  x ,1\nNA,2\n,\n")
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType())])
    rows = TB.read_csv(spark, str(tmp_path / "f.csv"), schema).collect()
    assert [tuple(r) for r in rows] == [("  x ", 1), (None, 2), (None, None)]
