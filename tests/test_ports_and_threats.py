"""Destination matching, aliases and threat pairs against straightforward Python versions."""

from __future__ import annotations

import os
import re

import pandas as pd
from pyspark.sql import functions as F

from seatrack.functions.geo import haversine_km
from seatrack.operators import threats as T
from seatrack.plans import destinations, threats
from seatrack.plans.vessel_traffic import vessels_near_gliders

STOP = {"RUSSIA", "RESCUE", "HARBOR", "HEL", "BALTIC"}


def _ports(base):
    p = pd.read_parquet(os.path.join(base, "port_codes.parquet"))
    p = p[(p.location.fillna("").str.strip() != "") & p.function.fillna("").str.contains("[0168]")]
    return p.sort_values("row_num")


def test_destination_codes_by_regex(spark, sf001):
    ports = _ports(sf001)
    # One alternation in gazetteer order: at a start position the first entry wins.
    alt = "|".join(f"{re.escape(c)}\\s*{re.escape(loc)}" for c, loc in zip(ports.country, ports.location))
    pat = re.compile(rf"\b(?:{alt})\b")
    got = {r.destination: r for r in destinations.match_destination_codes(spark, sf001).collect()}
    dests = pd.read_parquet(os.path.join(sf001, "vessel_updates.parquet")).destination.dropna().unique()
    assert set(got) == set(dests)
    for d in dests:
        found = [re.sub(r"\s", "", m.group(0)) for m in pat.finditer(d.replace("_", " "))]
        r = got[d]
        assert r.n_codes == len(found), d
        assert [r.code_1, r.code_2, r.code_3] == (found + [None] * 3)[:3], d


def _parse(coord):
    m = re.match(r"^\s*(\d{2})(\d{2})([NS])\s+(\d{3})(\d{2})([EW])\s*$", coord or "")
    if not m:
        return None, None
    lat = int(m.group(1)) + int(m.group(2)) / 60
    lon = int(m.group(4)) + int(m.group(5)) / 60
    return (-lat if m.group(3) == "S" else lat), (-lon if m.group(6) == "W" else lon)


def test_aliases_by_hand(spark, sf001):
    ports = _ports(sf001)
    by_alias: dict[str, list] = {}
    for row in ports.itertuples():
        name = re.sub(r"[^A-Z/( ]", "", (row.name_wo_diacritics or "").upper())
        parts = [re.sub(r"\s+", " ", p).strip() for p in re.split(r"[(/]", name)]
        parts = [p for p in parts if p]
        lat, lon = _parse(row.coordinates)
        for i, p in enumerate(parts):
            if p in STOP:
                continue
            by_alias.setdefault(p, []).append((row.row_num, row.country + row.location, i == 0, lat, lon))
    want = {}
    for alias, hits in by_alias.items():
        ports_ = {}
        for rn, code, canon, lat, lon in hits:
            prev = ports_.get(rn)
            ports_[rn] = (rn, code, canon or (prev[2] if prev else False), lat, lon)
        cands = sorted(ports_.values())
        if len(cands) == 1:
            want[alias] = cands[0][:3]
        else:
            inside = [c for c in cands if c[3] is not None and 25 < c[3] < 75 and -25 < c[4] < 45]
            if inside:
                want[alias] = inside[0][:3]
    got = {r.alias: (r.row_num, r.locode, r.is_canonical) for r in destinations.port_name_aliases(spark, sf001).collect()}
    assert got == want


def test_near_pairs_equal_all_pairs(spark, sf001):
    """The grid join finds exactly the pairs a full comparison finds."""
    got = {(r.mmsi, r.asset) for r in vessels_near_gliders(spark, sf001).collect()}
    inp = threats.Inputs(spark, sf001)
    v = threats.vessel_state(inp, with_destinations=False)
    a, _, _ = threats.glider_state(inp)
    every = v.select("mmsi", "lat", "lon", "reach_km").crossJoin(
        a.select("asset", F.col("lat").alias("alat"), F.col("lon").alias("alon")))
    d = haversine_km("lat", "lon", "alat", "alon")
    brute = {(r.mmsi, r.asset) for r in every.filter(d < F.greatest("reach_km", F.lit(10.0))).collect()}
    pairs = T.scored_pairs(v, a, inp.plans)
    grid = {(r.mmsi, r.asset) for r in pairs.filter(F.col("distance_km").isNotNull()).collect()}
    assert grid == brute
    assert isinstance(got, set)


def test_snapshot_one_row_per_active_vessel(spark, sf001):
    snap = threats.threat_snapshot(spark, sf001)
    rows = snap.collect()
    assert len(rows) == len({r.mmsi for r in rows})
    for r in rows:
        if r.mmsi in T.VIP_MMSI:
            assert r.threat_class == 99
        assert r.threat_class in (0, 1, 2, 3, 4, 5, 99)
        assert r.category == T.CLASS_STYLE[r.threat_class][1]


def test_threat_log_has_no_repeats(spark, sf001):
    log = threats.threat_log_append(spark, sf001)
    keys = [tuple(r) for r in log.select(*threats.LOG_KEY).collect()]
    assert len(keys) == len(set(keys))
    assert all(r.threat_class in T.LOGGED_CLASSES for r in log.collect())


def test_reach_pairs_same_in_broadcast_batches(spark, sf001):
    from conftest import rows_of_spark
    from seatrack.plans.threats import reach_intersects_plan
    whole = reach_intersects_plan(spark, sf001)
    batched = reach_intersects_plan(spark, sf001, max_broadcast=3)
    assert whole.count() > 0
    assert rows_of_spark(batched) == rows_of_spark(whole)


def test_class_of_each_rule(spark):
    """Made-up vessels around one glider with a plan: near, in reach, plan contact, region only, at rest, far away."""
    vessels = spark.createDataFrame([
        (1, 60.0, 20.05, 5.0, 9.0, "A", []), (2, 60.0, 20.4, 20.0, 40.0, "B", []),
        (3, 61.0, 20.3, 10.0, 20.0, "B", []), (4, 70.0, 5.0, 1.0, 2.0, "B", ["A"]),
        (5, 70.0, 5.0, 0.0, 0.0, "A", []), (6, 70.0, 5.0, 1.0, 2.0, "B", None)],
        "mmsi long, lat double, lon double, sog double, reach_km double, region string, dest_regions array<string>")
    assets = spark.createDataFrame([("g", 60.0, 20.0)], "asset string, lat double, lon double")
    plans = spark.createDataFrame([("g", 0, 61.0, 20.0), ("g", 1, 61.2, 20.0)], "asset string, seq int, lat double, lon double")
    regions = spark.createDataFrame([("g", ["A"])], "asset string, regions array<string>")
    pairs = T.scored_pairs(vessels, assets, plans)
    scored = T.vessel_class(vessels, pairs, T.region_sharers(vessels, regions))
    assert {r.mmsi: r.threat_class for r in scored.collect()} == {1: 5, 2: 3, 3: 2, 4: 1, 5: 4, 6: 0}


def test_corrected_ports_and_other_spellings(spark):
    """Made-up ports: one with other coordinates in the corrections, one that only they have."""
    from seatrack.operators.ports import gazetteer, patched_codes
    from seatrack.plans.destinations import resolved_destinations
    schema = "row_num long, country string, location string, name string, name_wo_diacritics string, function string, coordinates string"
    codes = spark.createDataFrame([(1, "FI", "HEL", "Helsinki", "Helsinki", "1-------", "6009N 02458E"), (2, "FI", "OLD", "Vanha", "Vanha", "1-------", "6000N 02000E")], schema)
    fixes = spark.createDataFrame([(1, "FI", "OLD", "Vanha", "Vanha", "1-------", "6030N 02000E"), (2, "RU", "BNU", "Ust'-Luga", "Ust'-Luga", "1-------", "5948N 02957E"),
                                   (3, "FI", "OLD", "Vanha", "Vanha", "1-------", "6030N 02030E")], schema)
    index = spark.createDataFrame([], "locode string, port_name string, latitude double, longitude double")
    patched = patched_codes(codes, fixes)
    assert sorted((r.row_num, r.locode, r.lat, r.lon) for r in gazetteer(patched, index).collect()) == [
        (1, "FIHEL", 60.15, 24.96667), (2, "FIOLD", 60.5, 20.5), (4, "RUBNU", 59.8, 29.95)]
    texts = spark.createDataFrame([("UST-LUGA",), ("ust luga / helsinki",), ("LUGA",)], "destination string")
    got = {r.destination: (r.dest_1, r.dest_2) for r in resolved_destinations(texts, patched, index).collect()}
    assert got == {"UST-LUGA": ("RUBNU", None), "ust luga / helsinki": ("RUBNU", "FIHEL"), "LUGA": (None, None)}
