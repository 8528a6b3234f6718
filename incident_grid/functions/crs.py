"""Coordinate reference system transforms as column arithmetic.

Supported: EPSG:4326 (WGS84 longitude/latitude), EPSG:27700 (British
National Grid) and EPSG:3035 (ETRS89 Lambert azimuthal equal-area, read as
WGS84 geographic after the inverse projection). Each transform is a chain
of small stages over ``struct<x, y>`` (or wider intermediate structs), so
expressions stay small whether they run over flat columns or inside
``transform`` over geometry vertices.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from incident_grid.functions.geometry import Stage, map_vertices

# WGS84 / GRS80 ellipsoid (the two differ below a millimetre here).
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_E2 = 2 * WGS84_F - WGS84_F ** 2

# Airy 1830 ellipsoid and the National Grid projection constants.
AIRY_A = 6377563.396
AIRY_B = 6356256.909
AIRY_E2 = 1 - (AIRY_B ** 2) / (AIRY_A ** 2)
NG_F0 = 0.9996012717
NG_LAT0 = math.radians(49.0)
NG_LON0 = math.radians(-2.0)
NG_E0 = 400000.0
NG_N0 = -100000.0

# Seven-parameter Helmert shift WGS84 -> OSGB36: metres, arc-seconds, ppm.
HELMERT_T = (-446.448, 125.157, -542.060)
HELMERT_R_ARCSEC = (-0.1502, -0.2470, -0.8421)
HELMERT_S_PPM = 20.4894

# ETRS89-LAEA (EPSG:3035) parameters.
LAEA_LAT0 = math.radians(52.0)
LAEA_LON0 = math.radians(10.0)
LAEA_FE = 4321000.0
LAEA_FN = 3210000.0

DEG = math.pi / 180.0


def _geodetic_to_ecef(v: Column) -> Column:
    lam = v["x"] * F.lit(DEG)
    phi = v["y"] * F.lit(DEG)
    sp = F.sin(phi)
    nu = F.lit(WGS84_A) / F.sqrt(F.lit(1.0) - F.lit(WGS84_E2) * sp * sp)
    return F.struct((nu * F.cos(phi) * F.cos(lam)).alias("X"),
                    (nu * F.cos(phi) * F.sin(lam)).alias("Y"),
                    (nu * F.lit(1 - WGS84_E2) * sp).alias("Z"))


def _helmert(v: Column) -> Column:
    tx, ty, tz = HELMERT_T
    rx, ry, rz = (r / 3600.0 * DEG for r in HELMERT_R_ARCSEC)
    s = 1 + HELMERT_S_PPM * 1e-6
    X, Y, Z = v["X"], v["Y"], v["Z"]
    return F.struct((F.lit(tx) + F.lit(s) * X - F.lit(rz) * Y + F.lit(ry) * Z).alias("X"),
                    (F.lit(ty) + F.lit(rz) * X + F.lit(s) * Y - F.lit(rx) * Z).alias("Y"),
                    (F.lit(tz) - F.lit(ry) * X + F.lit(rx) * Y + F.lit(s) * Z).alias("Z"))


def _ecef_to_airy_start(v: Column) -> Column:
    # Bowring's starting latitude, then refined by _refine_latitude.
    p = F.sqrt(v["X"] * v["X"] + v["Y"] * v["Y"])
    ep2 = (AIRY_A ** 2 - AIRY_B ** 2) / AIRY_B ** 2
    theta = F.atan2(v["Z"] * F.lit(AIRY_A), p * F.lit(AIRY_B))
    st, ct = F.sin(theta), F.cos(theta)
    phi = F.atan2(v["Z"] + F.lit(ep2 * AIRY_B) * st * st * st, p - F.lit(AIRY_E2 * AIRY_A) * ct * ct * ct)
    return F.struct(phi.alias("phi"), F.atan2(v["Y"], v["X"]).alias("lam"), p.alias("p"), v["Z"].alias("Z"))


def _refine_latitude(v: Column) -> Column:
    sp = F.sin(v["phi"])
    nu = F.lit(AIRY_A) / F.sqrt(F.lit(1.0) - F.lit(AIRY_E2) * sp * sp)
    phi = F.atan2(v["Z"] + F.lit(AIRY_E2) * nu * sp, v["p"])
    return F.struct(phi.alias("phi"), v["lam"].alias("lam"), v["p"].alias("p"), v["Z"].alias("Z"))


def _tm_prepare(v: Column) -> Column:
    phi = v["phi"]
    sp, cp = F.sin(phi), F.cos(phi)
    k = F.lit(1.0) - F.lit(AIRY_E2) * sp * sp
    nu = F.lit(AIRY_A * NG_F0) / F.sqrt(k)
    rho = F.lit(AIRY_A * NG_F0 * (1 - AIRY_E2)) / F.pow(k, 1.5)
    n = (AIRY_A - AIRY_B) / (AIRY_A + AIRY_B)
    dp, sp_ = phi - F.lit(NG_LAT0), phi + F.lit(NG_LAT0)
    m = F.lit(AIRY_B * NG_F0) * (
        F.lit(1 + n + 1.25 * n ** 2 + 1.25 * n ** 3) * dp
        - F.lit(3 * n + 3 * n ** 2 + 21 / 8 * n ** 3) * F.sin(dp) * F.cos(sp_)
        + F.lit(15 / 8 * n ** 2 + 15 / 8 * n ** 3) * F.sin(F.lit(2.0) * dp) * F.cos(F.lit(2.0) * sp_)
        - F.lit(35 / 24 * n ** 3) * F.sin(F.lit(3.0) * dp) * F.cos(F.lit(3.0) * sp_))
    return F.struct(sp.alias("s"), cp.alias("c"), F.tan(phi).alias("t"), nu.alias("nu"),
                    (nu / rho - F.lit(1.0)).alias("eta2"), m.alias("m"),
                    (v["lam"] - F.lit(NG_LON0)).alias("dl"))


def _tm_finish(v: Column) -> Column:
    s, c, t, nu, eta2, m, dl = (v[k] for k in ("s", "c", "t", "nu", "eta2", "m", "dl"))
    t2 = t * t
    t4 = t2 * t2
    c3 = c * c * c
    c5 = c3 * c * c
    i = m + F.lit(NG_N0)
    ii = nu / F.lit(2.0) * s * c
    iii = nu / F.lit(24.0) * s * c3 * (F.lit(5.0) - t2 + F.lit(9.0) * eta2)
    iiia = nu / F.lit(720.0) * s * c5 * (F.lit(61.0) - F.lit(58.0) * t2 + t4)
    iv = nu * c
    v_ = nu / F.lit(6.0) * c3 * (F.lit(1.0) + eta2 - t2)
    vi = nu / F.lit(120.0) * c5 * (F.lit(5.0) - F.lit(18.0) * t2 + t4 + F.lit(14.0) * eta2
                                   - F.lit(58.0) * t2 * eta2)
    dl2 = dl * dl
    north = i + ii * dl2 + iii * dl2 * dl2 + iiia * dl2 * dl2 * dl2
    east = F.lit(NG_E0) + iv * dl + v_ * dl2 * dl + vi * dl2 * dl2 * dl
    return F.struct(east.alias("x"), north.alias("y"))


def _laea_q(sin_phi: float) -> float:
    e = math.sqrt(WGS84_E2)
    return (1 - WGS84_E2) * (sin_phi / (1 - WGS84_E2 * sin_phi ** 2)
                             - 1 / (2 * e) * math.log((1 - e * sin_phi) / (1 + e * sin_phi)))


_QP = _laea_q(1.0)
_Q0 = _laea_q(math.sin(LAEA_LAT0))
_BETA0 = math.asin(_Q0 / _QP)
_RQ = WGS84_A * math.sqrt(_QP / 2)
_D = WGS84_A * math.cos(LAEA_LAT0) / (math.sqrt(1 - WGS84_E2 * math.sin(LAEA_LAT0) ** 2) * _RQ * math.cos(_BETA0))


def _laea_inverse(v: Column) -> Column:
    e2 = WGS84_E2
    de = v["x"] - F.lit(LAEA_FE)
    dn = v["y"] - F.lit(LAEA_FN)
    rho = F.sqrt((de / F.lit(_D)) ** 2 + (F.lit(_D) * dn) ** 2)
    cc = F.lit(2.0) * F.asin(rho / F.lit(2 * _RQ))
    beta = F.asin(F.cos(cc) * F.lit(math.sin(_BETA0))
                  + F.try_divide(F.lit(_D) * dn * F.sin(cc) * F.lit(math.cos(_BETA0)), rho))
    lam = F.lit(LAEA_LON0) + F.atan2(de * F.sin(cc),
                                     F.lit(_D) * rho * F.lit(math.cos(_BETA0)) * F.cos(cc)
                                     - F.lit(_D ** 2) * dn * F.lit(math.sin(_BETA0)) * F.sin(cc))
    phi = (beta + F.lit(e2 / 3 + 31 * e2 ** 2 / 180 + 517 * e2 ** 3 / 5040) * F.sin(F.lit(2.0) * beta)
           + F.lit(23 * e2 ** 2 / 360 + 251 * e2 ** 3 / 3780) * F.sin(F.lit(4.0) * beta)
           + F.lit(761 * e2 ** 3 / 45360) * F.sin(F.lit(6.0) * beta))
    origin = rho == 0
    return F.struct(F.when(origin, F.lit(math.degrees(LAEA_LON0))).otherwise(lam / F.lit(DEG)).alias("x"),
                    F.when(origin, F.lit(math.degrees(LAEA_LAT0))).otherwise(phi / F.lit(DEG)).alias("y"))


def _laea_forward(v: Column) -> Column:
    e = math.sqrt(WGS84_E2)
    phi = v["y"] * F.lit(DEG)
    dl = v["x"] * F.lit(DEG) - F.lit(LAEA_LON0)
    sp = F.sin(phi)
    q = F.lit(1 - WGS84_E2) * (sp / (F.lit(1.0) - F.lit(WGS84_E2) * sp * sp)
                               - F.lit(1 / (2 * e)) * F.log((F.lit(1.0) - F.lit(e) * sp) / (F.lit(1.0) + F.lit(e) * sp)))
    beta = F.asin(q / F.lit(_QP))
    b = F.lit(_RQ) * F.sqrt(F.lit(2.0) / (F.lit(1.0) + F.lit(math.sin(_BETA0)) * F.sin(beta)
                                         + F.lit(math.cos(_BETA0)) * F.cos(beta) * F.cos(dl)))
    east = F.lit(LAEA_FE) + b * F.lit(_D) * F.cos(beta) * F.sin(dl)
    north = F.lit(LAEA_FN) + (b / F.lit(_D)) * (F.lit(math.cos(_BETA0)) * F.sin(beta)
                                                - F.lit(math.sin(_BETA0)) * F.cos(beta) * F.cos(dl))
    return F.struct(east.alias("x"), north.alias("y"))


def _geodetic_airy_to_grid(v: Column) -> Column:
    """Airy latitude/longitude in degrees straight to the grid (no datum shift)."""
    return F.struct((v["y"] * F.lit(DEG)).alias("phi"), (v["x"] * F.lit(DEG)).alias("lam"))


WGS84_TO_BNG: list[Stage] = [_geodetic_to_ecef, _helmert, _ecef_to_airy_start, _refine_latitude,
                             _refine_latitude, _tm_prepare, _tm_finish]
AIRY_TO_BNG: list[Stage] = [_geodetic_airy_to_grid, _tm_prepare, _tm_finish]
LAEA_TO_WGS84: list[Stage] = [_laea_inverse]
WGS84_TO_LAEA: list[Stage] = [_laea_forward]

PIPELINES: dict[tuple[int, int], list[Stage]] = {
    (4326, 27700): WGS84_TO_BNG,
    (3035, 4326): LAEA_TO_WGS84,
    (3035, 27700): LAEA_TO_WGS84 + WGS84_TO_BNG,
    (4326, 3035): WGS84_TO_LAEA,
}


def stages(source: int, target: int) -> list[Stage]:
    if source == target:
        return []
    try:
        return PIPELINES[(source, target)]
    except KeyError as exc:
        raise ValueError(f"no transform from EPSG:{source} to EPSG:{target}") from exc


def transform_geometry(g: Column | str, source: int, target: int) -> Column:
    """Reproject every vertex of a geometry column."""
    chain = stages(source, target)
    out = F.col(g) if isinstance(g, str) else g
    return map_vertices(out, *chain) if chain else out


def transform_point(x: Column | str, y: Column | str, source: int, target: int) -> Column:
    """Reproject a point given as two columns; returns ``struct<x, y>``.

    The point is wrapped in a one-element array so each stage runs as its own
    ``transform``: a stage then sees the previous result as a lambda variable
    and the expression tree grows linearly with the number of stages.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    arr = F.array(F.struct(xc.alias("x"), yc.alias("y")))
    for stage in stages(source, target):
        arr = F.transform(arr, stage)
    return arr[0]
