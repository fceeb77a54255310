"""Threat scoring of vessels against gliders.

Classes, first match wins: 99 VIP; 5 within 10 km; 4 stationary (speed 0);
3 within the one-hour reach; 2 reach circle touches the glider's plan; 1 the
vessel is in, bound for or must transit a sea region of the glider; 0 otherwise.

Every test is an equi-join against the (small) glider side: distances through
grid cells, plan contact through the cells each plan segment crosses, and region
sharing through the region name.  No vessel-glider product is formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatrack.functions.geo import DISTANCE_RADIUS_KM, PROJECTION_RADIUS_KM
from seatrack.operators.proximity import CELL_DEG, search_cells, within_radius_pairs

VIP_MMSI = [230145000, 230149210]
NEAR_KM = 10.0
LOGGED_CLASSES = [2, 3, 5]

# Class -> (colour, category).
CLASS_STYLE = {99: ("#26f018", "VIP"), 5: ("purple", "Very close"), 4: ("grey", "Stationary"),
               3: ("red", "Within range"), 2: ("orange", "Path intersecting"), 1: ("yellow", "Region sharing"),
               0: ("#8ED6FF", "Uncategorized")}

# Transit rules: for a glider in `region`, a vessel on one side bound for the other crosses it.
TRANSIT_RULES = [
    ("Bothnian Sea", ["Bothnian Bay"],
     ["Baltic Sea", "Archipelago Sea", "Gulf of Finland", "Saimaa and Laatokka"]),
    ("Archipelago Sea", ["Bothnian Bay", "Bothnian Sea"],
     ["Baltic Sea", "Gulf of Finland", "Saimaa and Laatokka"]),
    ("Gulf of Finland", ["Saimaa and Laatokka"],
     ["Baltic Sea", "Archipelago Sea", "Bothnian Bay", "Bothnian Sea"]),
]


def plan_segments(plans: DataFrame) -> DataFrame:
    """Consecutive plan points as segments (asset, seq, lat1, lon1, lat2, lon2); a one-point plan is a point."""
    from pyspark.sql import Window
    w = Window.partitionBy("asset").orderBy("seq")
    p = plans.select("asset", "seq", "lat", "lon", F.lead("lat").over(w).alias("lat2"),
                     F.lead("lon").over(w).alias("lon2"), F.count("*").over(
                         w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"))
    seg = p.filter(F.col("lat2").isNotNull() | (F.col("_n") == 1))
    return seg.select("asset", "seq", F.col("lat").alias("lat1"), F.col("lon").alias("lon1"),
                      F.coalesce("lat2", "lat").alias("lat2"), F.coalesce("lon2", "lon").alias("lon2"))


def planar_segment_km(lat0: Column, lon0: Column, lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance from (lat0, lon0) to a segment on a plane centred there (x east, y north, km)."""
    k = PROJECTION_RADIUS_KM
    c = F.cos(F.radians(lat0))
    x1, y1 = k * F.radians(lon1 - lon0) * c, k * F.radians(lat1 - lat0)
    x2, y2 = k * F.radians(lon2 - lon0) * c, k * F.radians(lat2 - lat0)
    dx, dy = x2 - x1, y2 - y1
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), -(x1 * dx + y1 * dy) / len2))).otherwise(0.0)
    cx, cy = x1 + t * dx, y1 + t * dy
    return F.sqrt(cx * cx + cy * cy)


def _segment_cells(seg: DataFrame) -> DataFrame:
    lo_y, hi_y = F.floor(F.least("lat1", "lat2") / CELL_DEG), F.floor(F.greatest("lat1", "lat2") / CELL_DEG)
    lo_x, hi_x = F.floor(F.least("lon1", "lon2") / CELL_DEG), F.floor(F.greatest("lon1", "lon2") / CELL_DEG)
    n = int(round(360 / CELL_DEG))
    return (seg.withColumn("cy", F.explode(F.sequence(lo_y.cast("int"), hi_y.cast("int"))))
            .withColumn("cx", F.explode(F.transform(F.sequence(lo_x.cast("int"), hi_x.cast("int")),
                                                    lambda x: F.pmod(x, F.lit(n))))))


def touching_plans(vessels: DataFrame, plans: DataFrame) -> DataFrame:
    """(mmsi, asset) whose reach circle touches the asset's plan polyline, with the distance.

    The planar test of ``planar_segment_km`` decides; cells only select candidates,
    so a segment farther than the reach never meets the vessel.
    """
    seg = _segment_cells(plan_segments(plans))
    # Margin so that the planar distance and the great-circle cells agree near the rim.
    radius = F.col("reach_km") * 1.01 + 0.5
    v = (vessels.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("reach_km") > 0))
         .withColumn("_c", F.explode(search_cells(F.col("lat"), F.col("lon"), radius)))
         .select("mmsi", "lat", "lon", "reach_km", F.col("_c.cy").alias("cy"), F.col("_c.cx").alias("cx")))
    pairs = v.join(seg, ["cy", "cx"])
    d = planar_segment_km(F.col("lat"), F.col("lon"), F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))
    per = pairs.groupBy("mmsi", "asset").agg(F.min(d).alias("plan_km"), F.first("reach_km").alias("_r"))
    return per.filter(F.col("plan_km") <= F.col("_r")).select("mmsi", "asset", "plan_km")


def implied_regions(vessels: DataFrame, rules=TRANSIT_RULES) -> DataFrame:
    """(mmsi, region): regions a vessel is in, is bound for, or must transit.

    ``vessels`` carries ``region`` and ``dest_regions`` (array of strings).
    """
    own = vessels.select("mmsi", F.col("region").alias("r"))
    bound = vessels.select("mmsi", F.explode_outer("dest_regions").alias("r"))
    transit = []
    for target, side_a, side_b in rules:
        a, b = F.array(*[F.lit(x) for x in side_a]), F.array(*[F.lit(x) for x in side_b])
        here_a = F.array_contains(a, F.col("region"))
        here_b = F.array_contains(b, F.col("region"))
        to_a = F.arrays_overlap(F.coalesce("dest_regions", F.array().cast("array<string>")), a)
        to_b = F.arrays_overlap(F.coalesce("dest_regions", F.array().cast("array<string>")), b)
        cond = F.coalesce((here_a & to_b) | (here_b & to_a), F.lit(False))
        transit.append(vessels.filter(cond).select("mmsi", F.lit(target).alias("r")))
    out = own
    for part in [bound, *transit]:
        out = out.unionByName(part)
    return out.filter(F.col("r").isNotNull()).select("mmsi", F.col("r").alias("region")).distinct()


def region_sharers(vessels: DataFrame, asset_regions: DataFrame) -> DataFrame:
    """(mmsi) of vessels that share a region with any asset under the in / bound-for / transit rules.

    The assets' regions are a handful of names, so no vessel is paired with the assets of its region.
    """
    watched = asset_regions.select(F.explode("regions").alias("region")).distinct()
    return implied_regions(vessels).join(watched, "region", "left_semi").select("mmsi").distinct()


def scored_pairs(vessels: DataFrame, assets: DataFrame, plans: DataFrame) -> DataFrame:
    """The (vessel, asset) pairs that distance or plan contact brings together, with their class.

    ``vessels``: mmsi, lat, lon, sog, reach_km.
    ``assets``: asset, lat, lon (latest position).  Returns mmsi, asset,
    distance_km (null when not near), threat_class.
    """
    v = vessels.withColumn("_radius", F.greatest(F.col("reach_km"), F.lit(NEAR_KM)))
    near = within_radius_pairs(v.select("mmsi", "lat", "lon", "reach_km", "_radius"), assets, "_radius") \
        .select("mmsi", "asset", "distance_km")
    touch = touching_plans(vessels.select("mmsi", "lat", "lon", "reach_km"), plans).select("mmsi", "asset")
    keys = near.select("mmsi", "asset").unionByName(touch).distinct()
    j = (keys.join(near, ["mmsi", "asset"], "left")
         .join(touch.withColumn("touches", F.lit(True)), ["mmsi", "asset"], "left")
         .join(vessels.select("mmsi", "sog", "reach_km"), "mmsi"))
    d = F.col("distance_km")
    cls = (F.when(F.col("mmsi").isin(VIP_MMSI), 99)
           .when(d < NEAR_KM, 5)
           .when(F.col("sog") == 0, 4)
           .when((F.col("reach_km") > 0) & (d < F.col("reach_km")), 3)
           .when(F.coalesce("touches", F.lit(False)), 2)
           .otherwise(0))
    return j.select("mmsi", "asset", "distance_km", cls.alias("threat_class"))


def vessel_class(vessels: DataFrame, pairs: DataFrame, sharers: DataFrame, n_assets: Column | None = None) -> DataFrame:
    """Highest class per vessel over all assets; stationary and VIP vessels need no pair.

    ``sharers`` (mmsi) are in a region of an asset, which alone makes class 1.
    """
    best = (pairs.select("mmsi", "threat_class").unionByName(sharers.select("mmsi", F.lit(1).alias("threat_class")))
            .groupBy("mmsi").agg(F.max("threat_class").alias("_best")))
    j = vessels.join(best, "mmsi", "left")
    cls = (F.when(F.col("mmsi").isin(VIP_MMSI), 99)
           .when(F.col("_best") == 5, 5)
           .when(F.col("sog") == 0, 4)
           .otherwise(F.coalesce("_best", F.lit(0))))
    if n_assets is not None:
        cls = F.when(n_assets > 0, cls)
    return j.withColumn("threat_class", cls).drop("_best")


def with_style(df: DataFrame) -> DataFrame:
    """Colour and category of the class; without a class, VIP or the vessel's sea region."""
    colour = F.create_map(*[x for k, (c, _) in CLASS_STYLE.items() for x in (F.lit(k), F.lit(c))])
    category = F.create_map(*[x for k, (_, n) in CLASS_STYLE.items() for x in (F.lit(k), F.lit(n))])
    cls = F.col("threat_class")
    unscored_cat = F.when(F.col("mmsi").isin(VIP_MMSI), "VIP").otherwise(F.col("region"))
    return df.withColumns({
        "class_colour": F.coalesce(F.try_element_at(colour, cls), F.lit(CLASS_STYLE[0][0])),
        "category": F.when(cls.isNull(), unscored_cat).otherwise(F.try_element_at(category, cls))})


def distance_radius() -> float:
    return DISTANCE_RADIUS_KM
