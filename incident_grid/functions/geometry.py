"""Geometry as Spark column expressions.

A geometry is ``struct<kind, parts: array<array<array<struct<x, y>>>>>``:
components, rings, vertices. Rings are closed (first vertex repeated last).
Everything here is built from higher-order array functions
(``transform``, ``aggregate``, ``exists``, ``zip_with``), so it runs inside
the JVM on each row; no Python worker is involved.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Stage = Callable[[Column], Column]


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def make_geometry(kind: Column | str, parts: Column) -> Column:
    kind_col = F.lit(kind) if isinstance(kind, str) else kind
    return F.struct(kind_col.alias("kind"), parts.alias("parts"))


def vertex(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def rectangle(x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """Axis-aligned square polygon, shell clockwise and closed."""
    ring = F.array(vertex(x0, y0), vertex(x0, y1), vertex(x1, y1), vertex(x1, y0), vertex(x0, y0))
    return make_geometry("polygon", F.array(F.array(ring)))


def map_vertices(g: Column | str, *stages: Stage) -> Column:
    """Apply ``stages`` (each struct -> struct) in turn to every vertex, keeping the nesting.

    All stages run inside one nested ``transform`` over the rings, so the
    geometry column is referenced a fixed number of times however many
    stages there are.
    """
    g = col_of(g)

    def ring_fn(r):
        for stage in stages:
            r = F.transform(r, stage)
        return r

    parts = F.transform(g["parts"], lambda p: F.transform(p, ring_fn))
    return F.when(g.isNotNull(), make_geometry(g["kind"], parts))


def all_vertices(g: Column | str) -> Column:
    return F.flatten(F.flatten(col_of(g)["parts"]))


def vertex_count(g: Column | str) -> Column:
    return F.coalesce(F.size(all_vertices(g)), F.lit(0))


def bounds(g: Column | str) -> dict[str, Column]:
    """xmin, ymin, xmax, ymax over every vertex of the geometry."""
    vs = all_vertices(g)
    xs = F.transform(vs, lambda v: v["x"])
    ys = F.transform(vs, lambda v: v["y"])
    return {"xmin": F.array_min(xs), "ymin": F.array_min(ys),
            "xmax": F.array_max(xs), "ymax": F.array_max(ys)}


def with_bounds(df, geom: str = "geometry", prefix: str = ""):
    b = bounds(geom)
    return df.withColumns({prefix + k: v for k, v in b.items()})


def ring_edges(r: Column) -> Column:
    """Edges of a stored ring or path as ``struct<x0, y0, x1, y1>``; n vertices give n - 1."""
    n = F.greatest(F.size(r) - 1, F.lit(0))
    return F.zip_with(F.slice(r, 1, n), F.slice(r, 2, n),
                      lambda a, b: F.struct(a["x"].alias("x0"), a["y"].alias("y0"),
                                            b["x"].alias("x1"), b["y"].alias("y1")))


def edges(g: Column | str) -> Column:
    """Every edge of every ring; a lone vertex becomes a zero-length edge."""
    g = col_of(g)

    def one(r):
        return F.when(F.size(r) == 1, F.array(F.struct(
            r[0]["x"].alias("x0"), r[0]["y"].alias("y0"),
            r[0]["x"].alias("x1"), r[0]["y"].alias("y1")))).otherwise(ring_edges(r))

    return F.flatten(F.transform(F.flatten(g["parts"]), one))


def _ring_sums(r: Column, ox: Column, oy: Column) -> Column:
    """Twice the signed area (counter-clockwise positive) and first moments of a ring."""
    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def step(acc, e):
        x0, y0 = e["x0"] - ox, e["y0"] - oy
        x1, y1 = e["x1"] - ox, e["y1"] - oy
        cross = x0 * y1 - x1 * y0
        return F.struct((acc["a2"] + cross).alias("a2"),
                        (acc["mx"] + (x0 + x1) * cross).alias("mx"),
                        (acc["my"] + (y0 + y1) * cross).alias("my"))

    return F.aggregate(ring_edges(r), zero, step)


def _ring_terms(g: Column) -> Column:
    """Per ring: shell/hole sign, signed doubled area and moments, about the first vertex."""
    ox = g["parts"][0][0][0]["x"]
    oy = g["parts"][0][0][0]["y"]
    per_part = F.transform(g["parts"], lambda p: F.transform(
        p, lambda r, i: F.struct(F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("role"),
                                 _ring_sums(r, ox, oy).alias("s"))))
    return F.flatten(per_part)


def ring_area(r: Column) -> Column:
    """Signed area of a ring, positive when it runs counter-clockwise."""
    return _ring_sums(r, r[0]["x"], r[0]["y"])["a2"] / F.lit(2.0)


def polygon_area(g: Column | str) -> Column:
    """Planar area of all components, holes subtracted.

    Orientation is read from each ring's signed area, not assumed: a ring's
    absolute area counts positive when it is a component's first ring and
    negative otherwise.
    """
    g = col_of(g)
    terms = _ring_terms(g)
    total = F.aggregate(terms, F.lit(0.0),
                        lambda acc, t: acc + t["role"] * F.abs(t["s"]["a2"]) / F.lit(2.0))
    return F.when(g["kind"] == "polygon", total)


def centroid(g: Column | str) -> Column:
    """Area-weighted centre ``struct<x, y>`` of a polygon, holes subtracted."""
    g = col_of(g)
    ox = g["parts"][0][0][0]["x"]
    oy = g["parts"][0][0][0]["y"]
    terms = _ring_terms(g)
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def step(acc, t):
        w = t["role"] * F.signum(t["s"]["a2"])
        return F.struct((acc["a"] + w * t["s"]["a2"] / F.lit(2.0)).alias("a"),
                        (acc["mx"] + w * t["s"]["mx"] / F.lit(6.0)).alias("mx"),
                        (acc["my"] + w * t["s"]["my"] / F.lit(6.0)).alias("my"))

    s = F.aggregate(terms, zero, step)
    return F.when(g["kind"] == "polygon",
                  F.struct((F.try_divide(s["mx"], s["a"]) + ox).alias("x"),
                           (F.try_divide(s["my"], s["a"]) + oy).alias("y")))


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _within_box(px, py, e, tol) -> Column:
    return ((px >= F.least(e["x0"], e["x1"]) - tol) & (px <= F.greatest(e["x0"], e["x1"]) + tol)
            & (py >= F.least(e["y0"], e["y1"]) - tol) & (py <= F.greatest(e["y0"], e["y1"]) + tol))


def point_on_edge(px: Column, py: Column, e: Column, tol: float = 0.0) -> Column:
    cross = _orient(e["x0"], e["y0"], e["x1"], e["y1"], px, py)
    length = F.sqrt((e["x1"] - e["x0"]) ** 2 + (e["y1"] - e["y0"]) ** 2)
    return (F.abs(cross) <= F.lit(tol) * length) & _within_box(px, py, e, F.lit(tol))


def segments_intersect(a: Column, b: Column, tol: float = 0.0) -> Column:
    """Closed segments share a point (crossing, touching or overlapping)."""
    d1 = _orient(b["x0"], b["y0"], b["x1"], b["y1"], a["x0"], a["y0"])
    d2 = _orient(b["x0"], b["y0"], b["x1"], b["y1"], a["x1"], a["y1"])
    d3 = _orient(a["x0"], a["y0"], a["x1"], a["y1"], b["x0"], b["y0"])
    d4 = _orient(a["x0"], a["y0"], a["x1"], a["y1"], b["x1"], b["y1"])
    proper = (((d1 > 0) & (d2 < 0)) | ((d1 < 0) & (d2 > 0))) & \
             (((d3 > 0) & (d4 < 0)) | ((d3 < 0) & (d4 > 0)))
    return (proper
            | point_on_edge(a["x0"], a["y0"], b, tol) | point_on_edge(a["x1"], a["y1"], b, tol)
            | point_on_edge(b["x0"], b["y0"], a, tol) | point_on_edge(b["x1"], b["y1"], a, tol))


def point_in_polygon(px: Column, py: Column, g: Column | str, tol: float = 0.0) -> Column:
    """Point inside a polygon geometry or on its boundary (even-odd rule over all rings)."""
    g = col_of(g)
    es = edges(g)
    crossings = F.aggregate(es, F.lit(0), lambda acc, e: acc + F.when(
        ((e["y0"] > py) != (e["y1"] > py))
        & (px < e["x0"] + (py - e["y0"]) * (e["x1"] - e["x0"]) / (e["y1"] - e["y0"])),
        F.lit(1)).otherwise(F.lit(0)))
    on_boundary = F.exists(es, lambda e: point_on_edge(px, py, e, tol))
    return (g["kind"] == "polygon") & (on_boundary | (crossings % 2 == 1))


def geometries_touch(a: Column | str, b: Column | str, tol: float = 0.0) -> Column:
    """Closed shapes share a point: edges meet, or a component of one lies in the other."""
    a, b = col_of(a), col_of(b)
    ea, eb = edges(a), edges(b)
    edge_hit = F.exists(ea, lambda x: F.exists(eb, lambda y: segments_intersect(x, y, tol)))
    a_in_b = F.exists(a["parts"], lambda p: point_in_polygon(p[0][0]["x"], p[0][0]["y"], b, tol))
    b_in_a = F.exists(b["parts"], lambda p: point_in_polygon(p[0][0]["x"], p[0][0]["y"], a, tol))
    return edge_hit | a_in_b | b_in_a


def segment_meets_box(e: Column, X0: Column, Y0: Column, X1: Column, Y1: Column) -> Column:
    """A closed segment shares a point with the closed axis-aligned box.

    Separating-axis test: the two bounding boxes overlap, and the box's
    corners do not all lie strictly on one side of the segment's line.
    """
    boxes = ((F.least(e["x0"], e["x1"]) <= X1) & (F.greatest(e["x0"], e["x1"]) >= X0)
             & (F.least(e["y0"], e["y1"]) <= Y1) & (F.greatest(e["y0"], e["y1"]) >= Y0))
    d = [_orient(e["x0"], e["y0"], e["x1"], e["y1"], cx, cy)
         for cx, cy in ((X0, Y0), (X0, Y1), (X1, Y0), (X1, Y1))]
    all_pos = (d[0] > 0) & (d[1] > 0) & (d[2] > 0) & (d[3] > 0)
    all_neg = (d[0] < 0) & (d[1] < 0) & (d[2] < 0) & (d[3] < 0)
    return boxes & ~all_pos & ~all_neg


def box_touches(g: Column | str, X0: Column, Y0: Column, X1: Column, Y1: Column) -> Column:
    """A geometry shares a point with the closed box [X0, X1] x [Y0, Y1].

    Either an edge of the geometry meets the box, or the box lies wholly
    inside a polygon (then its corner is inside).
    """
    g = col_of(g)
    return (F.exists(edges(g), lambda e: segment_meets_box(e, X0, Y0, X1, Y1))
            | point_in_polygon(X0, Y0, g))


def _clip_m(ya: Column, yb: Column, c: Column) -> Column:
    """Mean over an edge's x-span of max(y - c, 0), for y linear from ya to yb."""
    hi = F.greatest(ya, yb)
    lo = F.least(ya, yb)
    return (F.when(lo >= c, (ya + yb) / F.lit(2.0) - c)
            .when(hi <= c, F.lit(0.0))
            .otherwise((hi - c) * (hi - c) / (F.lit(2.0) * (hi - lo))))


def _clipped_ring(r: Column, w: Column, h: Column, ox: Column, oy: Column) -> Column:
    """Signed area of a ring's interior inside the box [0, w] x [0, h] after
    shifting the ring by (-ox, -oy); clockwise rings give positive values.

    Each non-vertical edge adds ``(b - a) * (m(0) - m(h))``, where [a, b] is the
    edge's x-span clamped to the box and ``m(c)`` is the mean over that span
    of ``max(y - c, 0)``. Working in box-local coordinates keeps the products
    small, so rounding stays far below a square millimetre.
    """
    zero = F.lit(0.0)

    def term(e):
        x0, y0 = e["x0"] - ox, e["y0"] - oy
        x1, y1 = e["x1"] - ox, e["y1"] - oy
        dx = x1 - x0
        a = F.least(F.greatest(x0, zero), w)
        b = F.least(F.greatest(x1, zero), w)
        slope = (y1 - y0) / dx
        ya = y0 + slope * (a - x0)
        yb = y0 + slope * (b - x0)
        return F.when(dx == 0, zero).otherwise((b - a) * (_clip_m(ya, yb, zero) - _clip_m(ya, yb, h)))

    def full(e):
        return (e["x1"] - e["x0"]) * ((e["y0"] - oy) + (e["y1"] - oy)) / F.lit(2.0)

    es = ring_edges(r)
    clipped = F.aggregate(es, F.lit(0.0), lambda acc, e: acc + term(e))
    whole = F.aggregate(es, F.lit(0.0), lambda acc, e: acc + full(e))
    return clipped * F.signum(whole)


def clipped_area(g: Column | str, X0: Column, Y0: Column, X1: Column, Y1: Column) -> Column:
    """Area of a polygon inside the closed box [X0, X1] x [Y0, Y1], holes subtracted."""
    g = col_of(g)
    w, h = X1 - X0, Y1 - Y0
    per_ring = F.flatten(F.transform(g["parts"], lambda p: F.transform(
        p, lambda r, i: F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0)) * _clipped_ring(r, w, h, X0, Y0))))
    return F.aggregate(per_ring, F.lit(0.0), lambda acc, v: acc + v)


def validity_reason(g: Column | str) -> Column:
    """Why a geometry is unusable, or null when it is valid."""
    g = col_of(g)
    vs = all_vertices(g)
    rings = F.flatten(g["parts"])
    finite = F.forall(vs, lambda v: v["x"].isNotNull() & v["y"].isNotNull()
                      & ~F.isnan(v["x"]) & ~F.isnan(v["y"])
                      & (F.abs(v["x"]) < F.lit(float("inf"))) & (F.abs(v["y"]) < F.lit(float("inf"))))
    ring_ok = F.forall(rings, lambda r: (F.size(r) >= 4)
                       & (r[0]["x"] == F.element_at(r, -1)["x"])
                       & (r[0]["y"] == F.element_at(r, -1)["y"]))
    line_ok = F.forall(rings, lambda r: F.size(r) >= 2)
    return (F.when(g.isNull(), F.lit("null_geometry"))
            .when(F.coalesce(F.size(vs), F.lit(0)) == 0, F.lit("no_vertex"))
            .when(~finite, F.lit("non_finite"))
            .when((g["kind"] == "polygon") & ~ring_ok, F.lit("bad_ring"))
            .when((g["kind"] == "line") & ~line_ok, F.lit("short_line")))
