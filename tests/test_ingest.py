import datetime

import pytest
from pyspark.sql import functions as F

from incident_grid.sources import incidents as INC
from incident_grid.sources.layers import layer_catalog, map_layer_ingest
from incident_grid.sources.tables import INCIDENTS, read_table

COLS = [f.name for f in INCIDENTS.fields]


def _row(i, month="2022-03", lon="-0.3", lat="53.7", src=None, outcome="Under investigation"):
    # Made-up incident rows for the reader tests.
    return {"incident_id": f"id{i % 4}", "month": month, "reported_by": "Force", "falls_within": "Force",
            "lon": lon, "lat": lat, "location": "On or near, \"Main\" Street", "area_code": "E01000001",
            "area_name": "Kingston upon Hull 001A", "category": "Burglary", "outcome": outcome,
            "context": "", "source_file": src or f"{month[:7]}/{month[:7]}-force-street.csv"}


def _write_csv(path, cols, rows):
    import csv
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(cols)
        for r in rows:
            w.writerow([r[c] for c in cols])


def test_csv_alignment_and_validation(spark, tmp_path):
    rows_a = [_row(1), _row(2, month="2022-03-01"), _row(3, lon="", lat=""), _row(1)]
    rows_b = [_row(5, month="2022-02", src="2022-04/2022-04-force-street.csv"), _row(6, lon="")]
    rows_c = [_row(7, month="bad"), _row(8, lat="91")]
    _write_csv(tmp_path / "in" / "2022-03" / "a.csv", COLS, rows_a)
    _write_csv(tmp_path / "in" / "2022-04" / "b.csv", list(reversed(COLS)), rows_b)
    _write_csv(tmp_path / "in" / "2022-05" / "c.csv", COLS[3:] + COLS[:3], rows_c)
    (tmp_path / "in" / "2022-05" / "notes.txt").write_text("not,a,report\n")
    out = INC.ingest_incident_csvs(spark, str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "q"))
    got = out.collect()
    assert len(got) == 4
    assert {r["location"] for r in got} == {"On or near, \"Main\" Street"}
    assert all(r["context"] is None for r in got)
    late = [r for r in got if r["incident_id"] == "id1" and r["month"] == datetime.date(2022, 2, 1)]
    assert late and late[0]["is_late"] and late[0]["file_month"] == datetime.date(2022, 4, 1)
    assert sum(1 for r in got if r["lon"] is None) == 1
    reasons = sorted(r["reason"] for r in spark.read.parquet(str(tmp_path / "q")).collect())
    assert reasons == ["bad_month", "half_position", "position_out_of_range"]
    again = INC.ingest_incident_csvs(spark, str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "q"))
    assert sorted(map(str, again.collect())) == sorted(map(str, got))


def test_outcome_merge_batches_equal_one_merge(spark, odd_dir):
    inc = read_table(spark, odd_dir, "incidents")
    whole = INC.current_outcomes(INC.merge_outcomes(None, inc))
    fm = F.regexp_extract("source_file", r"^([0-9]{4}-[0-9]{2})/", 1)
    months = sorted(r[0] for r in inc.select(fm).distinct().collect())
    state = None
    for chunk in (months[:10], months[10:25], months[25:]):
        batch = inc.filter(fm.isin(chunk))
        state = \
            INC.merge_outcomes(state, batch).cache()
    state = INC.merge_outcomes(state, inc.filter(fm.isin(months[:10])))
    stepwise = INC.current_outcomes(state)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, stepwise.collect()))
    ids = inc.filter(F.col("incident_id").isNotNull()).select("incident_id").distinct().count()
    assert whole.count() == ids
    versions = inc.filter(F.col("incident_id").isNotNull()).distinct().groupBy("incident_id").count()
    joined = whole.join(versions, "incident_id").filter(F.col("versions") != F.col("count"))
    assert joined.count() == 0


def test_map_layer_ingest(spark, odd_dir):
    feats = read_table(spark, odd_dir, "map_features")
    valid, bad = map_layer_ingest(feats)
    assert valid.groupBy("layer", "osm_id").count().filter("count > 1").count() == 0
    assert valid.filter(F.col("xmin") > F.col("xmax")).count() == 0
    assert valid.schema["geometry"].metadata == {"epsg": 4326}
    assert bad.filter(F.col("geometry").isNull()).count() == feats.filter(F.col("geometry").isNull()).distinct().count()
    total = feats.distinct().count()
    assert valid.count() + bad.count() == total


def test_layer_catalog(spark, odd_dir):
    feats = read_table(spark, odd_dir, "map_features")
    cat = layer_catalog(feats)
    assert cat.agg(F.sum("features")).first()[0] == feats.count()
    pdf = feats.select("layer", "fclass").toPandas()
    assert cat.count() == len(pdf.drop_duplicates())


def test_layer_round_trip_keeps_reference_system(spark, small_dir, tmp_path):
    from incident_grid.sources.layers import layer_epsg, write_layer
    feats = read_table(spark, small_dir, "map_features").filter(F.col("geometry").isNotNull())
    write_layer(feats, str(tmp_path / "layer"), 4326)
    back = spark.read.parquet(str(tmp_path / "layer"))
    assert layer_epsg(back) == 4326 and back.count() == feats.count()
    assert {"xmin", "ymin", "xmax", "ymax"} <= set(back.columns)


def test_outcome_mix_shares(spark, odd_dir):
    inc = read_table(spark, odd_dir, "incidents")
    current = INC.current_outcomes(INC.merge_outcomes(None, inc))
    mix = INC.outcome_mix(current)
    sums = mix.groupBy("area_code", "month").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-12 for r in sums)
    total = current.filter(F.col("area_code").isNotNull() & F.col("month").isNotNull()).count()
    assert mix.agg(F.sum("incidents")).first()[0] == total


def test_outcome_state_updated_by_batches(spark, odd_dir, tmp_path):
    from incident_grid.jobs.ingest import apply_outcome_batch, compact_outcomes
    inc = read_table(spark, odd_dir, "incidents")
    fm = F.regexp_extract("source_file", r"^([0-9]{4}-[0-9]{2})/", 1)
    months = sorted(r[0] for r in inc.select(fm).distinct().collect())
    path = str(tmp_path / "state")
    # The first batch is applied again at the end: a replay must change nothing.
    for chunk in (months[:12], months[12:24], months[24:], months[:12]):
        apply_outcome_batch(spark, inc.filter(fm.isin(chunk)), path)
    stepwise = sorted(map(tuple, INC.current_outcomes(spark.read.parquet(path)).collect()))
    whole = sorted(map(tuple, INC.current_outcomes(INC.merge_outcomes(None, inc)).collect()))
    assert stepwise == whole
    compact_outcomes(spark, path, str(tmp_path / "compact"))
    compact = spark.read.parquet(str(tmp_path / "compact"))
    assert compact.count() == INC.outcome_versions(inc).count() < spark.read.parquet(path).count()
    assert sorted(map(tuple, INC.current_outcomes(compact).collect())) == whole


def test_csv_files_with_unlike_headers(spark, tmp_path):
    wide = COLS + [f"extra{i}" for i in range(17)]
    row = {**{name: "more" for name in wide}, **_row(2)}
    _write_csv(tmp_path / "in" / "2022-03" / "short.csv", [c for c in COLS if c != "context"], [_row(1)])
    _write_csv(tmp_path / "in" / "2022-03" / "wide.csv", wide, [row])
    (tmp_path / "in" / "2022-03" / "bare.csv").write_text("id9,2022-03,some text\nid8,2022-03,other text\n")
    got = INC.ingest_incident_csvs(spark, str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "q")).collect()
    assert sorted((r["incident_id"], r["lon"], r["context"]) for r in got) == [("id1", -0.3, None), ("id2", -0.3, None)]
    rejected = spark.read.parquet(str(tmp_path / "q")).collect()
    assert sorted((r["reason"], r["context"]) for r in rejected) == [
        ("no_header", "id8,2022-03,other text"), ("no_header", "id9,2022-03,some text")]


def test_csv_files_without_a_valid_row_give_an_empty_table(spark, tmp_path):
    _write_csv(tmp_path / "in" / "a.csv", COLS, [_row(1, month="bad")])
    got = INC.ingest_incident_csvs(spark, str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "q"))
    assert got.columns == INC.CLEAN_COLUMNS and got.count() == 0


def test_typed_and_text_rows_share_their_digest(spark):
    text = spark.createDataFrame([_row(1, lon="-0.30")])
    typed = text.withColumn("lon", F.col("lon").cast("double")).withColumn("lat", F.col("lat").cast("double"))
    digests = [INC.clean_incidents(rows)[0].first()["row_digest"] for rows in (text, typed)]
    assert digests[0] == digests[1]


def test_distinct_rows_are_dealt_by_month(spark, capsys):
    made = [_row(i, month) for i in range(9) for month in ("2022-03", "2022-03-01", "2022-04", "none")]
    rows = spark.createDataFrame([[row[c] or None for c in COLS] for row in made], ", ".join(f"{c} string" for c in COLS))
    found = INC.distinct_by_month(rows.union(rows))
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "hashpartitioning(_folder" in plan
    assert sorted(map(str, found.collect())) == sorted({str(row) for row in rows.collect()})
