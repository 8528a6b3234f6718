"""Distances on the WGS84 ellipsoid as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from incident_grid.functions.crs import DEG, WGS84_A, WGS84_E2


def _ecef(lon_deg: float, lat_deg: float) -> tuple[float, float, float]:
    lam, phi = math.radians(lon_deg), math.radians(lat_deg)
    nu = WGS84_A / math.sqrt(1 - WGS84_E2 * math.sin(phi) ** 2)
    return (nu * math.cos(phi) * math.cos(lam), nu * math.cos(phi) * math.sin(lam),
            nu * (1 - WGS84_E2) * math.sin(phi))


def distance_to_point(lon: Column | str, lat: Column | str, lon0: float, lat0: float) -> Column:
    """Geodesic distance in metres from each row's point to a fixed point.

    The straight chord between the two points on the ellipsoid is exact; the
    arc over it is taken on a sphere with the Gaussian mean radius at the
    mid-latitude, ``sqrt(M * N)``. Against Vincenty's inverse this agrees to
    millimetres at tens of kilometres, far below the 1 km search radii.
    """
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    x0, y0, z0 = _ecef(lon0, lat0)
    lam = lon * F.lit(DEG)
    phi = lat * F.lit(DEG)
    nu = F.lit(WGS84_A) / F.sqrt(F.lit(1.0) - F.lit(WGS84_E2) * F.pow(F.sin(phi), 2))
    cos_phi = F.cos(phi)
    chord = F.sqrt(F.pow(nu * cos_phi * F.cos(lam) - F.lit(x0), 2)
                   + F.pow(nu * cos_phi * F.sin(lam) - F.lit(y0), 2)
                   + F.pow(nu * F.lit(1 - WGS84_E2) * F.sin(phi) - F.lit(z0), 2))
    s2 = F.pow(F.sin((phi + F.lit(math.radians(lat0))) / F.lit(2.0)), 2)
    w = F.lit(1.0) - F.lit(WGS84_E2) * s2
    radius = F.lit(WGS84_A * math.sqrt(1 - WGS84_E2)) / w
    return F.lit(2.0) * radius * F.asin(F.least(F.lit(1.0), chord / (F.lit(2.0) * radius)))


def search_box(lon0: float, lat0: float, radius_m: float) -> tuple[float, float, float | None, float | None]:
    """A latitude/longitude box that surely holds every point within ``radius_m``.

    Returns (lat_min, lat_max, lon_min, lon_max); the longitude bounds are
    None near the poles or when the box would cross the antimeridian.
    """
    dlat = radius_m / 110_500.0 * 1.01 + 1e-9
    lat_min, lat_max = lat0 - dlat, lat0 + dlat
    far = max(abs(lat_min), abs(lat_max))
    if far >= 89.0:
        return lat_min, lat_max, None, None
    dlon = radius_m / (111_000.0 * math.cos(math.radians(far))) * 1.01 + 1e-9
    if lon0 - dlon < -180 or lon0 + dlon > 180:
        return lat_min, lat_max, None, None
    return lat_min, lat_max, lon0 - dlon, lon0 + dlon
