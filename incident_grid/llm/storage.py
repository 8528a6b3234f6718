"""Reading the corpus tables and keeping intermediate tables where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incident_grid.session import new_work_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Stored:
    """A table written once to a fresh folder below ``spark.checkpoint.dir``.

    Later steps read the files instead of computing their lineage again, also
    after an executor is lost.
    """

    def __init__(self, df: DataFrame, name: str, compression: str = "snappy"):
        self._path = new_work_path(df.sparkSession, name)
        df.write.option("compression", compression).parquet(self._path)
        self.table = df.sparkSession.read.schema(df.schema).parquet(self._path)

    def discard(self) -> None:
        """Free the space once no later step reads the table: no rows take the place of its own."""
        spark = self.table.sparkSession
        spark.createDataFrame([], self.table.schema).write.mode("overwrite").parquet(self._path)


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """The table that :class:`Stored` writes."""
    return Stored(df, name, compression).table
