"""Results stay whole when one key holds a third of the rows."""

from pyspark.sql import functions as F

from incident_grid.operators import aggregates as A
from incident_grid.operators.sampling import sample_fraction
from incident_grid.sources.tables import read_table


def hot_table(spark, small_dir):
    inc = read_table(spark, small_dir, "incidents")
    hot = inc.filter((F.col("category") == "Burglary") & F.col("area_name").contains("Hull")).limit(1)
    n = inc.count()
    # Copies of one made-up busy row, about half as many as the rest, so it holds a third of the table.
    copies = hot.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(n // 2)))).drop("_k")
    return inc.unionByName(copies), hot.first()


def test_counts_with_a_hot_area(spark, small_dir):
    df, hot = hot_table(spark, small_dir)
    pdf = df.toPandas()
    got = {r["area_code"]: r["incidents"] for r in A.area_counts(df).collect()}
    f = pdf[(pdf["category"] == "Burglary") & pdf["area_name"].str.contains("Hull", na=False)
            & pdf["area_code"].notna()]
    assert got == f.groupby("area_code").size().to_dict()
    heat = A.heat_points(df)
    assert heat.filter(F.col("area_code") == hot["area_code"]).select("weight").distinct().first()[0] \
        == got[hot["area_code"]]
    assert heat.count() == len(f[f["lon"].notna() & f["lat"].notna()])


def test_sample_with_a_hot_group(spark, small_dir):
    df, _ = hot_table(spark, small_dir)
    n = df.count()
    s = sample_fraction(df, 0.2, 42, chunk=50)
    assert s.count() == round(0.2 * n)
