"""Port gazetteer, port-name aliases and destination matching.

The gazetteer is a fixed-size reference list (one row per port of the code list),
so it is broadcast to the joins that use it; the vessel side is reduced to its
distinct destination strings first, so matching work grows with distinct texts,
not with reports.

Destination matching works on candidate spans: every position of a text that
could start a code (or a name) is exploded into a row, candidates are looked up
by an equi-join against the gazetteer, and a fold over the candidates sorted by
position keeps the leftmost non-overlapping matches, the lowest gazetteer row
winning at a shared start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names never used to recognise a destination.
STOP_NAMES = ["RUSSIA", "RESCUE", "HARBOR", "HEL", "BALTIC"]
PORT_FUNCTION = r"[0168]"
# A name shared by several ports goes to the first port inside this box.
ALIAS_BOX = (25.0, 75.0, -25.0, 45.0)  # lat_lo, lat_hi, lon_lo, lon_hi
# Extra spellings of ports, mapped to their codes.
EXTRA_ALIASES = {"PETERSBURG": "RULED", "PETERBURG": "RULED", "SPB": "RULED", "TALLIN": "EETLL",
                 "ANTWERP": "BEANR", "PANSIO": "FITKU"}
# Other spellings of names as aliases have them.
EXTRA_SPELLINGS = {"UST LUGA": "USTLUGA"}
_WORD = r"[\p{L}\p{N}_]"


def patched_codes(codes: DataFrame, fixes: DataFrame) -> DataFrame:
    """The code list with corrections: a fix replaces the row of its port, or adds the port at the end of the list.

    Where a port has several fixes, the last one counts.
    """
    key = ["country", "location"]
    fixes = fixes.groupBy(*key).agg(F.max_by(F.struct(*fixes.columns), "row_num").alias("_f")).select("_f.*")
    place = codes.groupBy(*key).agg(F.min("row_num").alias("_at"))
    end = codes.agg(F.coalesce(F.max("row_num"), F.lit(0))).scalar()
    fixes = fixes.join(place, key, "left").withColumn("row_num", F.coalesce("_at", F.col("row_num") + end))
    return codes.join(fixes, key, "left_anti").select(codes.columns).unionByName(fixes.select(codes.columns))


def port_rows(codes: DataFrame) -> DataFrame:
    """Code-list rows that are ports: a location and a port function flag."""
    return (codes.filter((F.coalesce(F.trim("location"), F.lit("")) != "") & F.col("function").rlike(PORT_FUNCTION))
            .withColumn("locode", F.concat("country", "location")))


def parse_coordinates(text: Column) -> tuple[Column, Column]:
    """'DDMMH DDDMMH' to signed decimal degrees; minutes are taken as written."""
    pat = r"^\s*(\d{2})(\d{2})([NS])\s+(\d{3})(\d{2})([EW])\s*$"

    def part(i: int) -> Column:
        return F.regexp_extract(text, pat, i)

    ok = text.rlike(pat)
    lat = part(1).try_cast("double") + part(2).try_cast("double") / 60
    lon = part(4).try_cast("double") + part(5).try_cast("double") / 60
    lat = F.when(part(3) == "S", -lat).otherwise(lat)
    lon = F.when(part(6) == "W", -lon).otherwise(lon)
    return F.when(ok, lat), F.when(ok, lon)


def gazetteer(codes: DataFrame, index: DataFrame) -> DataFrame:
    """Ports with decimal coordinates, filled from the second list where the code list has none."""
    ports = port_rows(codes)
    lat, lon = parse_coordinates(F.coalesce(F.col("coordinates"), F.lit("")))
    ports = ports.select("row_num", "locode", "name_wo_diacritics", lat.alias("_lat"), lon.alias("_lon"))
    idx = (index.select(F.regexp_replace("locode", r"\s", "").alias("locode"), "latitude", "longitude")
           .groupBy("locode")
           .agg(F.min_by(F.struct("latitude", "longitude"), "latitude").alias("_i")))
    # The second list is a fixed-size reference table.
    j = ports.join(F.broadcast(idx), "locode", "left")
    have = F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
    lat_ = F.when(have, F.col("_lat")).otherwise(F.col("_i.latitude"))
    lon_ = F.when(have, F.col("_lon")).otherwise(F.col("_i.longitude"))
    name = F.when(~F.upper(F.trim("name_wo_diacritics")).isin(STOP_NAMES), F.col("name_wo_diacritics"))
    out = j.select("row_num", "locode", name.alias("name"), F.round(lat_, 5).alias("lat"),
                   F.round(lon_, 5).alias("lon"), (~have).alias("from_index"))
    return out.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def name_parts(name: Column) -> Column:
    """Normalised name parts: upper case, only A-Z, '/', '(' and spaces, split at '(' and '/'."""
    clean = F.regexp_replace(F.upper(name), r"[^A-Z/( ]", "")
    parts = F.transform(F.split(clean, r"[(/]"), lambda p: F.trim(F.regexp_replace(p, r"\s+", " ")))
    return F.filter(parts, lambda p: p != "")


def port_aliases(codes: DataFrame) -> DataFrame:
    """One row per alias: the port it names (a shared name goes to the first port in the box)."""
    ports = port_rows(codes)
    lat, lon = parse_coordinates(F.coalesce(F.col("coordinates"), F.lit("")))
    p = ports.select("row_num", "locode", lat.alias("lat"), lon.alias("lon"),
                     F.posexplode(name_parts(F.col("name_wo_diacritics"))).alias("_i", "alias"))
    p = p.filter(~F.col("alias").isin(STOP_NAMES))
    per_port = p.groupBy("alias", "row_num", "locode", "lat", "lon").agg(F.max(F.col("_i") == 0).alias("is_canonical"))
    lat_lo, lat_hi, lon_lo, lon_hi = ALIAS_BOX
    inside = (F.col("lat") > lat_lo) & (F.col("lat") < lat_hi) & (F.col("lon") > lon_lo) & (F.col("lon") < lon_hi)
    per_port = per_port.withColumn("_in", F.coalesce(inside, F.lit(False)))
    chosen = per_port.groupBy("alias").agg(
        F.count("*").alias("_n"),
        F.min_by(F.struct("locode", "row_num", "is_canonical"), "row_num").alias("_only"),
        F.min_by(F.struct("locode", "row_num", "is_canonical"), F.when(F.col("_in"), F.col("row_num"))).alias("_box"))
    pick = F.when(F.col("_n") == 1, F.col("_only")).otherwise(F.col("_box"))
    return (chosen.select("alias", pick.alias("_p")).filter(F.col("_p").isNotNull())
            .select("alias", "_p.locode", "_p.row_num", "_p.is_canonical"))


def _fold_non_overlapping(cands: Column) -> Column:
    """Keep candidates (sorted by start, then row_num) that start at or after the last kept end."""
    init = F.array().cast("array<struct<s:int,e:int,r:bigint,code:string>>")

    def step(acc: Column, c: Column) -> Column:
        last_end = F.coalesce(F.element_at(acc, -1)["e"], F.lit(0))
        return F.when((F.size(acc) == 0) | (c["s"] >= last_end), F.concat(acc, F.array(c))).otherwise(acc)

    return F.aggregate(cands, init, step)


def code_candidates(texts: DataFrame, ports: DataFrame) -> DataFrame:
    """Every position of each text where a port code (country, optional space, location) fits."""
    t = texts.select("destination", F.regexp_replace("destination", "_", " ").alias("_t"))
    pos = t.select("destination", "_t", F.explode(F.sequence(F.lit(1), F.greatest(F.length("_t"), F.lit(1))))
                   .alias("s"))
    rest = F.substring(F.col("_t"), F.col("s"), 1 << 20)
    pat = r"^([A-Z]{2})(\s*)([A-Z0-9]{3})(?!" + _WORD + ")"
    before = F.when(F.col("s") == 1, F.lit("")).otherwise(F.substring(F.col("_t"), F.col("s") - 1, 1))
    ok = rest.rlike(pat) & ~before.rlike(_WORD)
    c = pos.filter(ok).select(
        "destination", F.col("s").cast("int").alias("s"),
        (F.col("s") + F.length(F.regexp_extract(rest, pat, 0))).cast("int").alias("e"),
        F.regexp_extract(rest, pat, 1).alias("country"), F.regexp_extract(rest, pat, 3).alias("location"))
    p = ports.select("country", "location", "row_num", "locode")
    # The gazetteer is a fixed-size reference table.
    return c.join(F.broadcast(p), ["country", "location"])


def match_codes(destinations: DataFrame, codes: DataFrame, keep: int = 3) -> DataFrame:
    """First codes written in each distinct destination, left to right and non-overlapping."""
    texts = destinations.filter(F.col("destination").isNotNull()).select("destination").distinct()
    cands = code_candidates(texts, port_rows(codes))
    per = cands.groupBy("destination").agg(F.array_sort(F.collect_list(F.struct(
        "s", "e", F.col("row_num").alias("r"), F.col("locode").alias("code")))).alias("_c"))
    kept = per.select("destination", _fold_non_overlapping(F.col("_c")).alias("_k"))
    out = texts.join(kept, "destination", "left")
    return out.select("destination", *[F.try_element_at("_k", F.lit(i + 1))["code"].alias(f"code_{i + 1}")
                                       for i in range(keep)],
                      F.coalesce(F.size("_k"), F.lit(0)).cast("int").alias("n_codes"))


def match_names(texts: DataFrame, aliases: DataFrame, keep: int = 3) -> DataFrame:
    """First port names or aliases written in each text, as whole words, left to right.

    Word n-grams of the normalised text are looked up against the alias table;
    at one start the lowest gazetteer row wins, not the longest name.  Aliases have lost
    the hyphens of their names (SAINTMALO), so words that a hyphen joins in the text are
    also looked up as one.
    """
    max_words = aliases.agg(F.max(F.size(F.split("alias", " ")))).first()[0] or 1
    # A part of a hyphenated name adds a word that the alias doesn't have.
    max_words = F.lit(max_words) + F.size(F.split("destination", "-")) - 1
    norm = F.trim(F.regexp_replace(F.regexp_replace(F.upper("destination"), r"[^A-Z ]", " "), r"\s+", " "))
    words = texts.select("destination", F.split(norm, " ").alias("_w"))
    grams = words.select("destination", "_w", F.posexplode("_w").alias("i", "_x")).drop("_x")
    grams = grams.select("destination", "i", F.explode(F.sequence(F.lit(1), max_words)).alias("k"), "_w")
    grams = grams.filter(F.col("i") + F.col("k") <= F.size("_w")).select(
        "destination", F.col("i").cast("int").alias("s"), (F.col("i") + F.col("k")).cast("int").alias("e"),
        F.slice("_w", F.col("i") + 1, F.col("k")).alias("_g"))
    hyphened = F.when((F.size("_g") > 1) & F.upper("destination").contains(F.array_join("_g", "-")), F.array_join("_g", ""))
    grams = grams.select("destination", "s", "e", F.explode(F.array_compact(F.array(F.array_join("_g", " "), hyphened))).alias("alias"))
    hits = grams.join(F.broadcast(aliases.select("alias", "row_num", "locode")), "alias")
    per = hits.groupBy("destination").agg(F.array_sort(F.collect_list(F.struct(
        "s", "e", F.col("row_num").alias("r"), F.col("locode").alias("code")))).alias("_c"))
    kept = per.select("destination", _fold_non_overlapping(F.col("_c")).alias("_k"))
    return kept.select("destination", *[F.try_element_at("_k", F.lit(i + 1))["code"].alias(f"name_{i + 1}")
                                        for i in range(keep)])
