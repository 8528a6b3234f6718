import math
import os

import duckdb

TABLES = ["incidents", "area_boundaries", "census_observations", "map_features", "grid_cells",
          "admin_regions", "model_requests"]


def duck(data_dir: str, extra: dict | None = None):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for name, frame in (extra or {}).items():
        con.register(name, frame)
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    return v


def rows_of(values, digits=6):
    return sorted((tuple(_norm(v, digits) for v in row) for row in values),
                  key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df, digits=6):
    return rows_of([tuple(r) for r in df.collect()], digits)


def duck_rows(con, sql, digits=6):
    return rows_of(con.execute(sql).fetchall(), digits)
