import json

from pyspark.sql import functions as F
from incident_grid.operators.aggregates import area_month_counts
from incident_grid.sources import incidents as INC
from incident_grid.sources.tables import read_table
from incident_grid.streaming import incidents as ST
from incident_grid.streaming.requests import read_scores, request_scoring_stream


def _arrivals(spark, sf_dir, path, files=6):
    df = read_table(spark, sf_dir, "incidents")
    df.repartition(files, F.xxhash64(*[F.col(c) for c in df.columns])).write.parquet(path)
    return df


def _clean_rows(df):
    return sorted(map(str, df.select(*INC.CLEAN_COLUMNS).collect()))


def test_ingest_stream_resumes_without_loss_or_duplicates(spark, small_dir, tmp_path):
    src = str(tmp_path / "src")
    df = _arrivals(spark, small_dir, src)
    work = tmp_path / "work"
    table, quarantine, ckpt = str(work / "t"), str(work / "q"), str(work / "c")
    # First run takes two files, then the job stops; the second run resumes from the checkpoint.
    q = ST.incident_ingest_stream(spark, src, table, quarantine, ckpt, max_files_per_trigger=2)
    q.awaitTermination()
    q = ST.incident_ingest_stream(spark, src, table, quarantine, ckpt, max_files_per_trigger=2)
    q.awaitTermination()
    streamed = ST.read_ingested(spark, table)
    batch, _ = INC.clean_incidents(df)
    assert _clean_rows(streamed) == _clean_rows(batch)


def test_replayed_batch_adds_nothing(spark, small_dir, tmp_path):
    df = read_table(spark, small_dir, "incidents")
    valid, _ = INC.clean_incidents(df)
    path = str(tmp_path / "t")
    ST.append_new_rows(spark, valid, path, ["month"])
    ST.append_new_rows(spark, valid, path, ["month"])
    assert spark.read.parquet(path).count() == valid.count()


def test_count_stream_equals_batch(spark, small_dir, tmp_path):
    src = str(tmp_path / "src")
    df = _arrivals(spark, small_dir, src, files=5)
    checkpoint = str(tmp_path / "c")
    for _ in range(2):
        ST.area_month_counts_stream(spark, src, checkpoint, max_files_per_trigger=2).awaitTermination()
    expected = sorted(map(tuple, area_month_counts(df).collect()))
    assert sorted(map(tuple, ST.read_counts(spark, checkpoint).collect())) == expected


def test_count_stream_recovers_from_a_crash_in_its_last_batch(spark, small_dir, tmp_path):
    src, checkpoint = str(tmp_path / "src"), tmp_path / "c"
    df = _arrivals(spark, small_dir, src, files=4)
    ST.area_month_counts_stream(spark, src, str(checkpoint), max_files_per_trigger=2).awaitTermination()
    # As after a crash at the end of the last batch: the state is written, but not the commit.
    last = max(int(path.name) for path in (checkpoint / "commits").iterdir() if path.name.isdigit())
    for path in (checkpoint / "commits" / str(last), checkpoint / "commits" / f".{last}.crc"):
        path.unlink(missing_ok=True)
    ST.area_month_counts_stream(spark, src, str(checkpoint), max_files_per_trigger=2).awaitTermination()
    got = sorted(map(tuple, ST.read_counts(spark, str(checkpoint)).collect()))
    assert got == sorted(map(tuple, area_month_counts(df).collect()))


class FirstFeature:
    """Stands for a model: predicts the first of the features."""

    def transform(self, rows):
        return rows.withColumn("prediction", F.col("building_count"))


def test_only_key_hashes_are_compared_for_new_rows(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    rows = spark.range(20).select(F.sha2(F.col("id").cast("string"), 256).alias("row_digest"),
                                  (F.col("id") % 3).alias("month"), F.col("id").alias("value"))
    joined, join = [], type(rows).join
    monkeypatch.setattr(type(rows), "join", lambda left, *args, **options: (
        joined.append(left.columns), join(left, *args, **options))[1])
    ST.append_new_rows(spark, rows.filter("value < 10"), path, ["month"])
    ST.append_new_rows(spark, rows.filter("value >= 10 AND value < 15"), path, ["month"])
    assert joined == [["code"]]
    ST.append_new_rows(spark, rows.filter("value > 5"), path, ["month"])
    assert sorted(row.value for row in spark.read.parquet(path).collect()) == list(range(20))
