"""Vessel metadata: the type-1 vessel dimension, ETA decoding, type labels and lookups."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatrack.operators.reports import AS_OF, ts_lit

# Every column of a metadata record, used as the final tiebreak of "newest record".
_UPDATE_COLUMNS = ("ts_ms", "name", "call_sign", "imo", "ship_type", "draught", "eta", "pos_type",
                   "ref_a", "ref_b", "ref_c", "ref_d", "destination")


def newest_record(updates: DataFrame, tiebreak: tuple[str, ...] = ("name",),
                  values: tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``mmsi``: its record with the greatest ``ts_ms``.

    Ties go to the greatest ``tiebreak`` columns, nulls counting as smallest, then
    to the remaining columns so the result never depends on input order.
    """
    present = [c for c in _UPDATE_COLUMNS if c in updates.columns]
    order = ["ts_ms"] + [c for c in tiebreak if c in present]
    order += [c for c in present if c not in order]
    carried = [c for c in (values or present) if c in updates.columns and c != "mmsi"]
    return (updates.groupBy("mmsi")
            .agg(F.max_by(F.struct(*carried), F.struct(*order)).alias("_r"))
            .select("mmsi", *[F.col(f"_r.{c}").alias(c) for c in carried]))


def upsert(current: DataFrame, updates: DataFrame, key: str = "mmsi") -> DataFrame:
    """Type-1 merge: an update replaces the whole row of its key, new keys are inserted."""
    return current.join(updates.select(key), key, "left_anti").unionByName(updates)


def eta_timestamp(eta: Column, meta_ts_ms: Column, as_of: datetime = AS_OF) -> Column:
    """Decode the bit-packed ETA (month 19-16, day 15-11, hour 10-6, minute 5-0).

    Null for code 1596, a zero or impossible month or day, or metadata over 30
    days older than ``as_of``.  The year is ``as_of``'s, plus one when the date
    would fall more than 180 days before ``as_of``; 29 February of a common year
    becomes 28 February.
    """
    month = F.shiftright(eta, 16).bitwiseAND(15)
    day = F.shiftright(eta, 11).bitwiseAND(31)
    hour = F.pmod(F.shiftright(eta, 6).bitwiseAND(31), F.lit(24))
    minute = F.pmod(eta.bitwiseAND(63), F.lit(60))

    def at(year: int) -> Column:
        leap = (year % 4 == 0 and year % 100 != 0) or year % 400 == 0
        d = day if leap else F.when((month == 2) & (day == 29), F.lit(28)).otherwise(day)
        return F.try_make_timestamp(F.lit(year), month, d, hour, minute, F.lit(0).cast("decimal(16,6)"),
                                    F.lit("UTC"))

    first = at(as_of.year)
    chosen = F.when(first < ts_lit(as_of - timedelta(days=180)), at(as_of.year + 1)).otherwise(first)
    as_of_ms = int(as_of.timestamp() * 1000)
    valid = (eta.isNotNull() & (eta != 1596) & (month >= 1) & (month <= 12) & (day >= 1)
             & (meta_ts_ms >= F.lit(as_of_ms - 30 * 86400 * 1000)))
    return F.when(valid, chosen)


# AIS ship type codes and their category names.
SHIP_TYPE_LABELS = [
    (20, 29, "Wing in ground"), (30, 30, "Fishing"), (31, 32, "Towing"),
    (33, 33, "Dredging or underwater ops"), (34, 34, "Diving ops"), (35, 35, "Military ops"),
    (36, 36, "Sailing"), (37, 37, "Pleasure Craft"), (40, 49, "High speed craft"),
    (50, 50, "Pilot Vessel"), (51, 51, "Search and Rescue vessel"), (52, 52, "Tug"),
    (53, 53, "Port Tender"), (54, 54, "Anti-pollution equipment"), (55, 55, "Law Enforcement"),
    (56, 57, "Spare - Local Vessel"), (58, 58, "Law Enforcement"), (59, 59, "Noncombatant"),
    (60, 69, "Passenger"), (70, 79, "Cargo"), (80, 89, "Tanker"), (90, 99, "Other"),
]


def ship_type_label(code: Column) -> Column:
    """Category name of an AIS type code; anything else, null included, is 'None'."""
    expr = None
    for lo, hi, label in SHIP_TYPE_LABELS:
        cond = code.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("None"))


def clean_name(name: Column) -> Column:
    """Vessel name without padding spaces and trailing '@' fill."""
    return F.trim(F.regexp_replace(name, r"[@\s]+$", ""))
