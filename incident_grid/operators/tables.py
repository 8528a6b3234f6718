"""General table steps used across the jobs: projections, cleaning, stacking and lookups.

They are thin on purpose: each names a step of the incident workflow and maps
it to the DataFrame operation that Catalyst optimises (pruning, pushdown).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; names that are absent are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def columns_first(df: DataFrame, cols: list[str]) -> DataFrame:
    """Move key columns to the front, keeping the rest in their order."""
    return df.select(*cols, *[c for c in df.columns if c not in cols])


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Keep the first column of each repeated name."""
    names = df.columns
    keep = [i for i, n in enumerate(names) if n not in names[:i]]
    positional = df.toDF(*[f"_c{i}" for i in range(len(names))])
    return positional.select(*[F.col(f"_c{i}").alias(names[i]) for i in keep])


def select_numeric(df: DataFrame, exclude: list[str] = ()) -> DataFrame:
    """Numeric columns only, after dropping ``exclude``."""
    return df.select(*[f.name for f in df.schema.fields
                       if f.name not in exclude and isinstance(f.dataType, T.NumericType)])


def drop_nulls(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    return df.na.drop("any", subset=subset)


def fill_nulls(df: DataFrame, value=0, cols: list[str] | None = None) -> DataFrame:
    return df.na.fill(value, subset=cols)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack tables by column name; duplicates kept, absent columns null-filled."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def first_n(df: DataFrame, n: int, order_by: list) -> DataFrame:
    """First ``n`` rows in a total order (a per-partition top-k, then a merge)."""
    return df.orderBy(*order_by).limit(n)


def sorted_distinct(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).distinct().orderBy(col)


def attach_group_count(df: DataFrame, key: str, name: str = "group_count") -> DataFrame:
    """Each row with the number of rows sharing its key (null keys dropped).

    The counts are an aggregate joined back on the key; adaptive execution
    broadcasts them when small and otherwise splits a hot key.
    """
    rows = df.filter(F.col(key).isNotNull())
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return rows.join(counts, key)


def left_join_zero_fill(left: DataFrame, right: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """Keep every left row; right-hand counts missing for a key become 0."""
    joined = left.join(right, key, "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in cols})


def area_join(left: DataFrame, right: DataFrame, key: str = "area_code") -> DataFrame:
    """Inner equi-join on the area code; null codes never match."""
    return left.join(right, key, "inner")


def table_query(spark: SparkSession, table: DataFrame, sql: str, view: str = "t", **params) -> DataFrame:
    """Run parameterised SQL (``:name`` markers) over ``table`` registered as ``view``."""
    table.createOrReplaceTempView(view)
    return spark.sql(sql, args=params or None)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_tokens: tuple[str, ...] = ("", "NA", "N/A", "NaN", "null")) -> DataFrame:
    """A headed CSV with a declared schema; listed tokens read as null before typing."""
    text = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    cleaned = text.select(*[F.when(F.col(f"`{c}`").isin(list(null_tokens)), F.lit(None))
                            .otherwise(F.col(f"`{c}`")).alias(c) for c in text.columns])
    if schema is None:
        return cleaned
    return cleaned.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headed CSV folder without an index column, text kept exactly."""
    (df.write.mode(mode).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
