"""Geometry as column expressions: distances, coordinates, projections and regions.

Everything here builds Spark Columns, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius used for distances (km); the destination-point formula uses 6371 km.
DISTANCE_RADIUS_KM = 6373.0
PROJECTION_RADIUS_KM = 6371.0


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else (x if isinstance(x, Column) else F.lit(x))


def haversine_km(lat1, lon1, lat2, lon2, radius: float = DISTANCE_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees; null in, null out."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = p2 - p1
    dlon = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(radius) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def ddmm_to_degrees(value, places: int | None = 5) -> Column:
    """``DDMM.mmm`` (degrees times 100 plus minutes) to signed decimal degrees.

    The absolute value is converted and the sign put back, so negative
    coordinates work.
    """
    v = _c(value)
    a = F.abs(v)
    deg = F.signum(v) * (F.floor(a / 100) + (a - F.floor(a / 100) * 100) / 60)
    return F.round(deg, places) if places is not None else deg


def destination_point(lat, lon, bearing_deg, dist_km, radius: float = PROJECTION_RADIUS_KM) -> Column:
    """Great-circle destination reached from (lat, lon) along a bearing; a struct(lat, lon)."""
    p1 = F.radians(_c(lat))
    l1 = F.radians(_c(lon))
    th = F.radians(_c(bearing_deg))
    d = _c(dist_km) / F.lit(radius)
    p2 = F.asin(F.sin(p1) * F.cos(d) + F.cos(p1) * F.sin(d) * F.cos(th))
    l2 = l1 + F.atan2(F.sin(th) * F.sin(d) * F.cos(p1), F.cos(d) - F.sin(p1) * F.sin(p2))
    return F.struct(F.degrees(p2).alias("lat"), F.degrees(l2).alias("lon"))


# The five named sea regions as (lon, lat) rings, in order of priority: a point in
# several takes the last.  Points in none are in the default sea.
SEA_REGIONS: list[tuple[str, list[tuple[float, float]]]] = [
    ("Bothnian Bay", [(22, 66), (25.6, 65.9), (26, 65), (22.5, 63.1), (19.7, 63.6)]),
    ("Bothnian Sea", [(16.6, 63), (16.6, 60.5), (18, 60.5), (21.5, 60.7), (22.5, 63.1), (19.7, 63.6)]),
    ("Archipelago Sea", [(18, 60.5), (21.5, 60.7), (23, 60.5), (23, 60), (21.8, 59.4), (18.6, 59.7)]),
    ("Gulf of Finland", [(23, 60), (21.8, 59.4), (23.5, 58.8), (30.8, 59.5), (29.5, 61)]),
    ("Saimaa and Laatokka", [(30.8, 59.5), (29.5, 61), (26, 61), (26, 63.5), (31, 63.5), (34, 60)]),
]
DEFAULT_SEA = "Baltic Sea"


def in_ring(lat, lon, ring: list[tuple[float, float]]) -> Column:
    """Point-in-polygon by ray casting, with points on an edge counted as inside."""
    x, y = _c(lon), _c(lat)
    xs = [float(p[0]) for p in ring]
    ys = [float(p[1]) for p in ring]
    n = len(ring)
    crossings = F.lit(0)
    on_edge = F.lit(False)
    for i in range(n):
        xi, yi, xj, yj = xs[i], ys[i], xs[(i + 1) % n], ys[(i + 1) % n]
        if yi != yj:
            x_at = F.lit(xj - xi) * (y - F.lit(yi)) / F.lit(yj - yi) + F.lit(xi)
            cross = ((y > F.lit(yi)) != (y > F.lit(yj))) & (x < x_at)
            crossings = crossings + F.when(cross, 1).otherwise(0)
        cross_prod = (F.lit(xj - xi) * (y - F.lit(yi))) - (F.lit(yj - yi) * (x - F.lit(xi)))
        within = (x >= min(xi, xj)) & (x <= max(xi, xj)) & (y >= min(yi, yj)) & (y <= max(yi, yj))
        on_edge = on_edge | ((F.abs(cross_prod) <= F.lit(1e-12)) & within)
    box = (x >= min(xs)) & (x <= max(xs)) & (y >= min(ys)) & (y <= max(ys))
    return box & (on_edge | (F.pmod(crossings, F.lit(2)) == 1))


def _d(v: float) -> str:
    """A double literal in SQL text (a bare decimal would be typed DECIMAL)."""
    return f"{float(v)!r}D"


def _in_ring_sql(x: str, y: str, ring: list[tuple[float, float]]) -> str:
    """The ``in_ring`` test as SQL text over the column references ``x`` (lon) and ``y`` (lat)."""
    xs = [float(p[0]) for p in ring]
    ys = [float(p[1]) for p in ring]
    n = len(ring)
    crossings, edges = [], []
    for i in range(n):
        xi, yi, xj, yj = xs[i], ys[i], xs[(i + 1) % n], ys[(i + 1) % n]
        if yi != yj:
            x_at = f"{_d(xj - xi)} * ({y} - {_d(yi)}) / {_d(yj - yi)} + {_d(xi)}"
            crossings.append(f"CASE WHEN (({y} > {_d(yi)}) != ({y} > {_d(yj)})) AND ({x} < {x_at}) THEN 1 ELSE 0 END")
        cross_prod = f"({_d(xj - xi)} * ({y} - {_d(yi)})) - ({_d(yj - yi)} * ({x} - {_d(xi)}))"
        within = (f"{x} >= {_d(min(xi, xj))} AND {x} <= {_d(max(xi, xj))} AND "
                  f"{y} >= {_d(min(yi, yj))} AND {y} <= {_d(max(yi, yj))}")
        edges.append(f"(abs({cross_prod}) <= 1.0E-12D AND {within})")
    box = f"{x} >= {_d(min(xs))} AND {x} <= {_d(max(xs))} AND {y} >= {_d(min(ys))} AND {y} <= {_d(max(ys))}"
    odd = f"pmod({' + '.join(crossings) or '0'}, 2) = 1"
    return f"(({box}) AND ({' OR '.join(edges)} OR {odd}))"


def _sql_ref(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def sea_region(lat, lon, regions=SEA_REGIONS, default: str = DEFAULT_SEA) -> Column:
    """Name of the last region containing the point, the default sea if none, null for no position.

    With column names the whole test is written as one SQL expression and parsed
    once, which keeps plan building cheap; Column arguments are composed directly.
    """
    if isinstance(lat, str) and isinstance(lon, str):
        y, x = _sql_ref(lat), _sql_ref(lon)
        cases = " ".join(f"WHEN {_in_ring_sql(x, y, ring)} THEN '{name}'" for name, ring in reversed(regions))
        return F.expr(f"CASE WHEN {y} IS NULL OR {x} IS NULL OR isnan({y}) OR isnan({x}) THEN CAST(NULL AS STRING) "
                      f"ELSE CASE {cases} ELSE '{default}' END END")
    expr = None
    for name, ring in reversed(regions):
        cond = in_ring(lat, lon, ring)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = expr.otherwise(F.lit(default))
    return F.when(_c(lat).isNull() | _c(lon).isNull() | F.isnan(_c(lat)) | F.isnan(_c(lon)),
                  F.lit(None).cast("string")).otherwise(expr)


def km_per_degree_lat(radius: float = DISTANCE_RADIUS_KM) -> float:
    return radius * math.pi / 180.0
