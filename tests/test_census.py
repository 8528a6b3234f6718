from pyspark.sql import functions as F

from incident_grid.plans.census import census_ingest, census_profile, dominant_categories, outer_merge

SCHEMA = "area_code string, area_name string, dimension string, category_code int, category string, observation long"


def test_outer_merge_multiplies_keys(spark):
    # Made-up census rows: key a has 2 age and 3 health rows, key b 1 age row and no health.
    rows = [("a", "A", "age", 1, "x", 5), ("a", "A", "age", 2, "y", 6), ("a", "A", "health", 1, "p", 1),
            ("a", "A", "health", 2, "q", 2), ("a", "A", "health", 3, "r", 3), ("b", "B", "age", 1, "x", 9),
            ("b", "B", "age", 1, "x", 9)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = outer_merge(df, ("age", "health"))
    assert out.count() == 7
    assert out.na.drop("any").count() == 6
    assert out.filter("area_code = 'b'").first()["health"] is None


def test_dominant_ties_and_missing(spark):
    rows = [("a", "A", "age", 2, "y", 10), ("a", "A", "age", 1, "x", 10), ("a", "A", "age", 3, "z", 4),
            ("a", "A", "health", 1, "p", 1), ("b", "B", "health", 2, "q", 3)]
    out = {r["area_code"]: r for r in dominant_categories(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out["a"]["age"] == "x" and out["a"]["health"] == "p" and out["a"]["tenure"] is None
    assert out["b"]["age"] is None and out["b"]["health"] == "q"


def test_census_ingest_quarantine(spark):
    rows = [("a", "A", "age", 1, "x", 5), ("a", "A", "age", 1, "x", 5), ("a", "A", "age", 2, "y", 6),
            ("a", "A", "age", 2, "y", 7), ("a", "A", "age", 3, "z", -1), ("a", "A", "age", 4, "w", None)]
    valid, bad = census_ingest(spark.createDataFrame(rows, SCHEMA))
    assert [tuple(r) for r in valid.collect()] == [("a", "A", "age", 1, "x", 5)]
    reasons = sorted(r["reason"] for r in bad.collect())
    assert reasons == ["conflicting_key", "conflicting_key", "negative_observation", "null_observation"]


def test_census_profile_product(spark, small_dir):
    census = spark.read.parquet(f"{small_dir}/census_observations.parquet")
    prof = census_profile(census)
    hull = census.filter(F.col("area_name").contains("Hull")).distinct()
    per = hull.groupBy("area_code", "dimension").count().groupBy("area_code").agg(
        F.count(F.lit(1)).alias("dims"), F.product("count").alias("combos"))
    expect = per.filter("dims = 5").agg(F.sum("combos")).first()[0]
    assert prof.count() == int(expect)
