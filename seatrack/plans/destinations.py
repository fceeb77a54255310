"""Port and destination jobs: the gazetteer, name aliases, codes in destinations and their sea regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.functions.geo import sea_region
from seatrack.operators.ports import (EXTRA_ALIASES, EXTRA_SPELLINGS, gazetteer, match_codes, match_names, patched_codes,
                                      port_aliases)
from seatrack.operators.vessels import newest_record
from seatrack.session import materialize, utc
from seatrack.sources.tables import read_table


def port_gazetteer(spark: SparkSession, base: str) -> DataFrame:
    utc(spark)
    return gazetteer(read_table(spark, base, "port_codes"), read_table(spark, base, "port_index"))


def port_name_aliases(spark: SparkSession, base: str) -> DataFrame:
    utc(spark)
    return port_aliases(read_table(spark, base, "port_codes"))


def match_destination_codes(spark: SparkSession, base: str) -> DataFrame:
    utc(spark)
    return match_codes(read_table(spark, base, "vessel_updates").select("destination"),
                       read_table(spark, base, "port_codes"))


def with_extra_aliases(aliases: DataFrame, ports: DataFrame, extra: dict[str, str] = EXTRA_ALIASES) -> DataFrame:
    """Add extra spellings for ports present in the gazetteer; table names win over extras."""
    spark = aliases.sparkSession
    ex = spark.createDataFrame(list(extra.items()), "alias string, locode string")
    spelled = spark.createDataFrame(list(EXTRA_SPELLINGS.items()), "spelling string, alias string")
    ex = ex.unionByName(spelled.join(aliases, "alias").select(F.col("spelling").alias("alias"), "locode"))
    ex = ex.join(ports.groupBy("locode").agg(F.min("row_num").alias("row_num")), "locode") \
        .join(aliases.select("alias"), "alias", "left_anti") \
        .select("alias", "locode", "row_num", F.lit(False).alias("is_canonical"))
    return aliases.unionByName(ex)


def resolved_destinations(destinations: DataFrame, codes: DataFrame, index: DataFrame) -> DataFrame:
    """Each distinct destination text resolved to up to three ports, by code or else by name.

    Names are only tried for texts in which no code matched.  Each port gets the
    sea region of its gazetteer position; an unresolved slot has a null region.
    """
    # Both are small and feed several branches: the gazetteer is fixed-size, and the code
    # matches have one row per distinct destination text.
    gaz = materialize(gazetteer(codes, index))
    by_code = materialize(match_codes(destinations, codes))
    aliases = with_extra_aliases(port_aliases(codes), gaz)
    no_code = by_code.filter(F.col("n_codes") == 0).select("destination")
    by_name = match_names(no_code, aliases)
    j = by_code.join(by_name, "destination", "left")
    dest = {i: F.when(F.col("n_codes") > 0, F.col(f"code_{i}")).otherwise(F.col(f"name_{i}")) for i in (1, 2, 3)}
    how = F.when(F.col("n_codes") > 0, "code").when(F.col("name_1").isNotNull(), "name")
    out = j.select("destination", *[dest[i].alias(f"dest_{i}") for i in (1, 2, 3)], how.alias("matched_by"))
    regions = gaz.groupBy("locode").agg(F.min_by(F.struct("lat", "lon"), "row_num").alias("_p")).select(
        "locode", sea_region("_p.lat", "_p.lon").alias("region"))
    # The region lookup has one row per port code: a fixed-size reference table.
    for i in (1, 2, 3):
        r = F.broadcast(regions.select(F.col("locode").alias(f"dest_{i}"), F.col("region").alias(f"dest_{i}_region")))
        out = out.join(r, f"dest_{i}", "left")
    return out.select("destination", "dest_1", "dest_2", "dest_3", "dest_1_region", "dest_2_region",
                      "dest_3_region", "matched_by")


def resolve_destinations(spark: SparkSession, base: str) -> DataFrame:
    """Destinations of each vessel's newest metadata record, resolved to ports and sea regions."""
    utc(spark)
    updates = read_table(spark, base, "vessel_updates")
    newest = newest_record(updates, ("destination", "name", "eta"), ("destination",))
    codes = patched_codes(read_table(spark, base, "port_codes"), read_table(spark, base, "port_fixes"))
    res = resolved_destinations(newest.select("destination"), codes, read_table(spark, base, "port_index"))
    return newest.join(res, "destination", "left").select("mmsi", "destination", "dest_1", "dest_2", "dest_3",
                                                          "dest_1_region", "dest_2_region", "dest_3_region",
                                                          "matched_by")


PORT_GAZETTEER_SQL = r"""
WITH p AS (
  SELECT row_num, country || location AS locode,
    CASE WHEN upper(trim(name_wo_diacritics)) IN ('RUSSIA', 'RESCUE', 'HARBOR', 'HEL', 'BALTIC') THEN NULL
         ELSE name_wo_diacritics END AS name,
    CASE WHEN regexp_matches(coalesce(coordinates, ''), '^\s*\d{4}[NS]\s+\d{5}[EW]\s*$') THEN
      (CAST(substr(trim(coordinates), 1, 2) AS DOUBLE) + CAST(substr(trim(coordinates), 3, 2) AS DOUBLE) / 60)
      * CASE WHEN substr(trim(coordinates), 5, 1) = 'S' THEN -1 ELSE 1 END END AS clat,
    CASE WHEN regexp_matches(coalesce(coordinates, ''), '^\s*\d{4}[NS]\s+\d{5}[EW]\s*$') THEN
      (CAST(substr(trim(coordinates), length(trim(coordinates)) - 5, 3) AS DOUBLE)
       + CAST(substr(trim(coordinates), length(trim(coordinates)) - 2, 2) AS DOUBLE) / 60)
      * CASE WHEN right(trim(coordinates), 1) = 'W' THEN -1 ELSE 1 END END AS clon
  FROM port_codes
  WHERE coalesce(trim(location), '') <> '' AND regexp_matches(function, '[0168]')),
i AS (SELECT replace(replace(locode, ' ', ''), chr(9), '') AS locode, arg_min(latitude, latitude) AS ilat,
             arg_min(longitude, latitude) AS ilon
      FROM port_index WHERE latitude IS NOT NULL GROUP BY 1)
SELECT row_num, p.locode, name,
  round(CASE WHEN clat IS NOT NULL AND clon IS NOT NULL THEN clat ELSE ilat END, 5) AS lat,
  round(CASE WHEN clat IS NOT NULL AND clon IS NOT NULL THEN clon ELSE ilon END, 5) AS lon,
  NOT (clat IS NOT NULL AND clon IS NOT NULL) AS from_index
FROM p LEFT JOIN i ON p.locode = i.locode
WHERE CASE WHEN clat IS NOT NULL AND clon IS NOT NULL THEN clat ELSE ilat END IS NOT NULL
  AND CASE WHEN clat IS NOT NULL AND clon IS NOT NULL THEN clon ELSE ilon END IS NOT NULL"""
