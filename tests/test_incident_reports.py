import pytest
from pyspark.sql import functions as F

from incident_grid.jobs import incident_reports as jobs
from incident_grid.operators import aggregates as A
from tests.helpers import duck, duck_rows, spark_rows

ORACLES = {
    "monthly_counts": (jobs.monthly_counts, A.MONTHLY_COUNTS_SQL),
    "area_month_counts": (jobs.area_month_counts, A.AREA_MONTH_COUNTS_SQL),
    "active_months": (jobs.active_months, A.ACTIVE_MONTHS_SQL),
    "area_counts": (jobs.area_counts, A.AREA_COUNTS_SQL),
    "extreme_groups": (jobs.extreme_groups, A.EXTREME_GROUPS_SQL),
    "hotspot_split": (jobs.hotspot_split, A.HOTSPOT_SPLIT_SQL),
    "monthly_indicator_sum": (jobs.monthly_indicator_sum, A.MONTHLY_INDICATOR_SUM_SQL),
    "distinct_values": (jobs.distinct_values, A.DISTINCT_VALUES_SQL),
    "count_distinct": (jobs.count_distinct, A.COUNT_DISTINCT_SQL),
    "value_counts": (jobs.value_counts, A.VALUE_COUNTS_SQL),
    "heat_points": (jobs.heat_points, A.HEAT_POINTS_SQL),
    "incident_calendar_parts": (jobs.incident_calendar_parts, A.INCIDENT_CALENDAR_PARTS_SQL),
}


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    job, sql = ORACLES[name]
    assert spark_rows(job(spark, data_dir)) == duck_rows(duck(data_dir), sql)


def test_ordered_outputs(spark, odd_dir):
    months = [r["month"] for r in jobs.monthly_counts(spark, odd_dir).collect()]
    assert months == sorted(months)
    counts = [(-r["n"], r["area_name"]) for r in jobs.value_counts(spark, odd_dir).collect()]
    assert counts == sorted(counts)


def test_null_counts_and_profile(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/incidents.parquet")
    pdf = df.toPandas()
    nulls = {r["column_name"]: r["nulls"] for r in jobs.null_counts(spark, odd_dir).collect()}
    assert list(nulls) == list(pdf.columns)
    assert nulls == {c: int(pdf[c].isna().sum()) for c in pdf.columns}
    prof = jobs.table_profile(spark, odd_dir).collect()
    assert [r["ordinal"] for r in prof] == list(range(1, len(pdf.columns) + 1))
    assert all(r["rows"] == len(pdf) for r in prof)
    assert {r["column_name"]: r["non_null"] for r in prof} == {c: int(pdf[c].notna().sum()) for c in pdf.columns}
    assert prof[4]["data_type"] == "double"


def test_filter_category_place_cases(spark):
    # Made-up rows covering case, substring and null behaviour.
    rows = [("Burglary", "Kingston upon Hull 001A"), ("Burglary", "Solihull 001A"), ("Burglary", None),
            ("burglary", "Kingston upon Hull 001A"), (" Burglary", "Kingston upon Hull 002B"),
            (None, "Kingston upon Hull 001A"), ("Burglary", "Kingston upon Hull 001A")]
    df = spark.createDataFrame(rows, "category string, area_name string")
    from incident_grid.operators.cleaning import filter_category_place
    out = filter_category_place(df).collect()
    assert len(out) == 2 and all(r["area_name"] == "Kingston upon Hull 001A" for r in out)


def test_month_parsing(spark):
    from incident_grid.functions.dates import parse_month
    df = spark.createDataFrame([("2021-03",), ("2021-03-01",), ("2021-13",), ("21-03",), (None,), ("2021-03x",)],
                               "m string")
    got = [r[0] for r in df.select(parse_month("m")).collect()]
    import datetime
    d = datetime.date(2021, 3, 1)
    assert got == [d, d, None, None, None, d]


def test_point_wkt_plain_decimals(spark):
    from incident_grid.functions.text import point_wkt
    vals = [(-0.00005, 53.7), (0.000486, -1.0), (123456789.0, 1e-9), (-180.0, 90.0), (0.1 + 0.2, 2.5e-4)]
    df = spark.createDataFrame(vals, "lon double, lat double")
    got = [r[0] for r in df.select(point_wkt("lon", "lat")).collect()]
    assert got[0] == "POINT(-0.00005 53.7)"
    assert got[1] == "POINT(0.000486 -1)"
    assert got[2] == "POINT(123456789 0.000000001)"
    assert got[3] == "POINT(-180 90)"
    assert got[4] == "POINT(0.30000000000000004 0.00025)"
    for (lon, lat), text in zip(vals, got):
        a, b = text[6:-1].split(" ")
        assert "e" not in text.lower() and float(a) == lon and float(b) == lat
