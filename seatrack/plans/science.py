"""Science series jobs: quality control, cleaning, dive numbering, depth products and reshaping.

The series of an asset is its distinct rows ordered by time; where distinct rows
share a time, the one with the smallest (temperature, salinity, conductivity)
stays.  NaN counts as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.operators import qc
from seatrack.operators.order import lower_envelope, quantiles
from seatrack.operators.series import nan_to_null, trailing_stats, with_adjacent, with_neighbours
from seatrack.operators.qc_run import run_qc
from seatrack.functions.seawater import density
from seatrack.functions.sql import nan_safe
from seatrack.session import materialize, scratch_path, utc
from seatrack.sources.tables import read_table

SCIENCE_VALUES = ["latitude", "longitude", "depth", "conductivity", "temperature", "salinity",
                  "oxygen_concentration", "chlorophyll", "profile_index"]
_PICK = ["temperature", "salinity", "conductivity", "latitude", "longitude", "depth",
         "oxygen_concentration", "chlorophyll", "profile_index"]


def _science(spark: SparkSession, base: str) -> DataFrame:
    utc(spark)
    return read_table(spark, base, "science_series")


def series_rows(science: DataFrame) -> DataFrame:
    """One row per (asset, time) under the series rule, NaN as null, plus ``t`` in epoch seconds."""
    clean = science.select("asset", "time", *[nan_to_null(F.col(c)).alias(c) for c in SCIENCE_VALUES])
    picked = (clean.groupBy("asset", "time")
              .agg(F.min_by(F.struct(*SCIENCE_VALUES), F.struct(*_PICK)).alias("_r"))
              .select("asset", "time", "_r.*"))
    return picked.withColumn("t", F.unix_micros("time") / 1e6)


def _neighbours(rows: DataFrame, cols: list[str], before: int = 1, after: int = 1) -> DataFrame:
    """Values of rows before and after each series row (one row per asset and time)."""
    if before <= 1 and after <= 1:
        return with_adjacent(rows, ["asset"], "t", cols + ["t"])
    return with_neighbours(rows, ["asset"], "t", ["t"], cols + ["t"], before, after)


def qc_wide(rows: DataFrame, config=qc.QC_CONFIG) -> DataFrame:
    """Series rows with one ``<variable>_<test>`` flag column per configured point test."""
    variables = list(config)
    nb = _neighbours(rows, variables + ["latitude", "longitude"])
    has_both = F.col("t_m1").isNotNull() & F.col("t_p1").isNotNull()
    cols: dict[str, Column] = {}
    for var, tests in config.items():
        v = F.col(var)
        if "gross_range" in tests:
            p = tests["gross_range"]
            cols[f"{var}_gross_range"] = qc.gross_range(v, p["suspect_span"], p["fail_span"])
        if "spike" in tests:
            p = tests["spike"]
            cols[f"{var}_spike"] = qc.spike(v, F.col(f"{var}_m1"), F.col(f"{var}_p1"), has_both,
                                            p["suspect_threshold"], p["fail_threshold"])
        if "rate_of_change" in tests:
            cols[f"{var}_rate_of_change"] = qc.rate_of_change(
                v, F.col(f"{var}_m1"), F.col("t") - F.col("t_m1"), tests["rate_of_change"]["threshold"])
    cols["location"] = qc.location(F.col("latitude"), F.col("longitude"), F.col("latitude_m1"),
                                   F.col("longitude_m1"))
    keep = ["asset", "time", "t", *SCIENCE_VALUES]
    return nb.select(*keep, *[c.alias(n) for n, c in cols.items()])


def _test_long(spark: SparkSession, base: str, test: str) -> DataFrame:
    wide = qc_wide(series_rows(_science(spark, base)))
    pairs = {var: (var, f"{var}_{test}") for var, tests in qc.QC_CONFIG.items() if test in tests}
    return qc.long_flags(wide, ["asset", "time"], pairs)


def qc_gross_range(spark: SparkSession, base: str) -> DataFrame:
    return _test_long(spark, base, "gross_range")


def qc_spike(spark: SparkSession, base: str) -> DataFrame:
    return _test_long(spark, base, "spike")


def qc_rate_of_change(spark: SparkSession, base: str) -> DataFrame:
    return _test_long(spark, base, "rate_of_change")


def qc_location(spark: SparkSession, base: str) -> DataFrame:
    wide = qc_wide(series_rows(_science(spark, base)))
    return wide.select("asset", "time", "latitude", "longitude", F.col("location").alias("flag"))


def _first_times(rows: DataFrame) -> DataFrame:
    return rows.groupBy("asset").agg(F.min("t").alias("_first_t"))


def flat_line_flags(rows: DataFrame, config=qc.QC_CONFIG) -> DataFrame:
    """Flat-line flags per configured variable, from the spread of trailing time ranges."""
    variables = [v for v, t in config.items() if "flat_line" in t]
    out = rows.join(_first_times(rows), "asset")
    seconds = sorted({int(config[v]["flat_line"][k]) for v in variables for k in ("suspect_s", "fail_s")})
    out = trailing_stats(out, ["asset"], "t", [(v, s, stat) for v in variables for s in seconds
                                                for stat in ("max", "min")])
    out = out.withColumns({f"_span_{v}_{s}": F.col(f"_max_{v}_{s}") - F.col(f"_min_{v}_{s}")
                           for v in variables for s in seconds})
    cols = {}
    for v in variables:
        p = config[v]["flat_line"]
        short, long_ = p["suspect_s"], p["fail_s"]
        cols[f"{v}_flat_line"] = qc.flat_line(
            F.col(v), F.col(f"_span_{v}_{short}"), F.col(f"_span_{v}_{long_}"),
            F.col("_first_t") <= F.col("t") - short, F.col("_first_t") <= F.col("t") - long_, p["tolerance"])
    return out.select("asset", "time", *variables, *[c.alias(n) for n, c in cols.items()])


def qc_flat_line(spark: SparkSession, base: str) -> DataFrame:
    wide = flat_line_flags(series_rows(_science(spark, base)))
    pairs = {v: (v, f"{v}_flat_line") for v, t in qc.QC_CONFIG.items() if "flat_line" in t}
    return qc.long_flags(wide, ["asset", "time"], pairs)


def attenuated_flags(rows: DataFrame, variable: str = "temperature", config=qc.QC_CONFIG) -> DataFrame:
    p = config[variable]["attenuated_signal"]
    sec = int(p["period_s"])
    w = trailing_stats(rows, ["asset"], "t", [(variable, sec, "std"), (variable, sec, "count")])
    flag = qc.attenuated_signal(F.col(variable), F.col(f"_std_{variable}_{sec}"), F.col(f"_count_{variable}_{sec}"),
                                p["suspect_threshold"], p["fail_threshold"], p["min_obs"])
    return w.select("asset", "time", variable, flag.alias(f"{variable}_attenuated_signal"))


def qc_attenuated_signal(spark: SparkSession, base: str) -> DataFrame:
    wide = attenuated_flags(series_rows(_science(spark, base)))
    return qc.long_flags(wide, ["asset", "time"], {"temperature": ("temperature", "temperature_attenuated_signal")})


def rolled_up(wide: DataFrame, tests=("gross_range", "spike")) -> DataFrame:
    """Per variable the worst flag over the given tests, as ``<variable>_qc``."""
    cols = {}
    for var in qc.VARIABLES:
        present = [f"{var}_{t}" for t in tests if f"{var}_{t}" in wide.columns]
        cols[f"{var}_qc"] = qc.rollup([F.col(c) for c in present])
    return wide.withColumns(cols)


def qc_rollup(spark: SparkSession, base: str) -> DataFrame:
    wide = rolled_up(qc_wide(series_rows(_science(spark, base))))
    return qc.long_flags(wide, ["asset", "time"], {v: (v, f"{v}_qc") for v in qc.VARIABLES})


def qc_flag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Flag counts per glider, variable and test over the gross range and spike tests."""
    wide = qc_wide(series_rows(_science(spark, base)))
    items = [F.struct(F.lit(var).alias("variable"), F.lit(test).alias("test"), F.col(f"{var}_{test}").alias("flag"))
             for var, tests in qc.QC_CONFIG.items() for test in ("gross_range", "spike") if test in tests]
    long = wide.select("asset", F.explode(F.array(*items)).alias("_f")).select("asset", "_f.*")
    counts = {name: F.count_if(F.col("flag") == code).alias(name) for name, code in (
        ("n_pass", qc.PASS), ("n_not_evaluated", qc.NOT_EVALUATED), ("n_suspect", qc.SUSPECT),
        ("n_fail", qc.FAIL), ("n_missing", qc.MISSING))}
    return long.groupBy("asset", "variable", "test").agg(*counts.values())


# Expected values in the northern Baltic by month and depth; a later rule overrides an earlier one.
CLIMATOLOGY = {
    "temperature": [{"period": "month", "times": (1, 12), "depths": (0.0, 1000.0), "span": (-2.0, 25.0)},
                    {"period": "month", "times": (1, 4), "depths": (0.0, 30.0), "span": (-1.0, 8.0)},
                    {"period": "month", "times": (1, 4), "depths": (30.0, 1000.0), "span": (0.0, 10.0)}],
    "salinity": [{"period": "month", "times": (1, 12), "depths": (0.0, 1000.0), "span": (2.0, 20.0)}],
    "oxygen_concentration": [{"period": "month", "times": (1, 12), "depths": (0.0, 1000.0), "span": (0.0, 450.0)}],
}


def qc_climatology(spark: SparkSession, base: str) -> DataFrame:
    """Climatology test: spans by calendar period and depth band, one flag per row and variable."""
    config = {v: {"climatology": {"rules": rules}} for v, rules in CLIMATOLOGY.items()}
    flagged = run_qc(series_rows(_science(spark, base)), config)
    return qc.long_flags(flagged, ["asset", "time"], {v: (v, f"{v}_climatology") for v in CLIMATOLOGY})


def qc_density_inversion(spark: SparkSession, base: str, suspect: float = -0.03, fail: float = -0.1) -> DataFrame:
    """Density inversion: flag a row and the one before when density falls with depth beyond a threshold."""
    rows = series_rows(_science(spark, base))
    rows = rows.withColumn("density", density(F.col("salinity"), F.col("temperature"), F.col("depth")))
    config = {"density": {"density_inversion": {"suspect_threshold": suspect, "fail_threshold": fail}}}
    return qc.long_flags(run_qc(rows, config), ["asset", "time"], {"density": ("density", "density_density_inversion")})


# Two ways to judge the same series: spans that hold in any sea, and those expected where the gliders fly.
COMMUNITY_QC = {v: {"gross_range": qc.QC_CONFIG[v]["gross_range"], "spike": qc.QC_CONFIG[v]["spike"],
                    "location": {"box": qc.LOCATION_BOX, "range_km": qc.LOCATION_RANGE_KM}} for v in ("temperature", "oxygen_concentration")}
PROJECT_QC = {
    "temperature": {"gross_range": {"suspect_span": (2.0, 15.0), "fail_span": (1.0, 16.0)}, "spike": {"suspect_threshold": 5.0, "fail_threshold": 10.0},
                    "location": {"box": (17.0, 59.0, 25.0, 62.0)}, "flat_line": {"tolerance": 0.1, "suspect_s": 3600, "fail_s": 86400}},
    "oxygen_concentration": {
        "gross_range": {"suspect_span": (150.0, 400.0), "fail_span": (0.0, 600.0)}, "spike": {"suspect_threshold": 50.0, "fail_threshold": 100.0},
        "location": {"box": (17.0, 59.0, 25.0, 62.0)}, "flat_line": {"tolerance": 1.0, "suspect_s": 3600, "fail_s": 86400},
        "climatology": {"rules": [
            {"period": "dayofweek", "times": (0, 4), "depths": (0.0, 100.0), "span": (150.0, 400.0), "fail_span": (0.0, 600.0)},
            {"period": "dayofweek", "times": (5, 6), "depths": (0.0, 50.0), "span": (270.0, 290.0), "fail_span": (250.0, 300.0)}]}}}


def qc_preset_comparison(spark: SparkSession, base: str) -> DataFrame:
    """How often two configurations agree and differ on the same values, as pairs of their worst flags."""
    rows = materialize(series_rows(_science(spark, base)))
    long = []
    for name, config in (("community_flag", COMMUNITY_QC), ("project_flag", PROJECT_QC)):
        flagged = run_qc(rows, config)
        worst = {f"{v}_qc": F.when(F.col(v).isNull(), F.lit(qc.MISSING)).otherwise(qc.rollup([F.col(f"{v}_{t}") for t in tests])) for v, tests in config.items()}
        long.append(qc.long_flags(flagged.withColumns(worst), ["asset", "time"], {v: (v, f"{v}_qc") for v in config}).drop("value").withColumnRenamed("flag", name))
    return long[0].join(long[1], ["asset", "time", "variable"]).groupBy("variable", "community_flag", "project_flag").agg(
        F.count("*").alias("n_values"), F.count_distinct("asset").alias("n_assets"))


# Derived variables and the measured variables whose flags they inherit.
DERIVED_FROM = {"salinity": ["conductivity"],
                "density": ["temperature", "conductivity", "salinity"],
                "potential_density": ["temperature", "conductivity", "salinity"],
                "potential_temperature": ["temperature", "conductivity", "salinity"]}


def qc_derived_flags(spark: SparkSession, base: str) -> DataFrame:
    """Derived variables carry the rolled-up flags of the variables they are computed from."""
    wide = rolled_up(qc_wide(series_rows(_science(spark, base))))
    cols = {f"{d}_qc": qc.rollup([F.col(f"{s}_qc") for s in src]) for d, src in DERIVED_FROM.items()}
    wide = wide.withColumns(cols)
    items = [F.struct(F.lit(d).alias("variable"), F.col(f"{d}_qc").alias("flag")) for d in DERIVED_FROM]
    return wide.select("asset", "time", F.explode(F.array(*items)).alias("_f")).select("asset", "time", "_f.*")


def qc_science_series(spark: SparkSession, base: str) -> DataFrame:
    """Run all configured tests and write the series with a ``<variable>_qc`` column, the worst flag, per variable.

    Each flag column's metadata holds the flag values and meanings, the valid
    range and the tests and parameters applied, so the attributes travel with
    the data into Parquet.
    """
    import json
    wide = run_qc(series_rows(_science(spark, base)), qc.QC_CONFIG)
    worst = {v: qc.rollup([F.col(f"{v}_{test}") for test in tests]) for v, tests in qc.QC_CONFIG.items()}
    out = wide.select("asset", "time", *SCIENCE_VALUES, *[worst[v].alias(f"{v}_qc") for v in qc.VARIABLES])
    for v in qc.VARIABLES:
        span = qc.QC_CONFIG[v]["gross_range"]["fail_span"]
        meta = {"flag_values": qc.FLAG_VALUES, "flag_meanings": qc.FLAG_MEANINGS,
                "valid_min": span[0], "valid_max": span[1], "tests": json.dumps(qc.QC_CONFIG[v])}
        out = out.withMetadata(f"{v}_qc", meta)
    return spark.read.parquet(write_qc(out, scratch_path(spark, "qc-series")))


def write_qc(df: DataFrame, path: str) -> str:
    """Save a QC'd series; column metadata (flag meanings, ranges, config) is kept in the Parquet schema."""
    df.write.mode("errorifexists").parquet(path)
    return path


# -- cleaning --------------------------------------------------------------

def temperature_series(science: DataFrame, variable: str = "temperature") -> DataFrame:
    return series_rows(science).select("asset", "time", "t", "depth", "profile_index",
                                       F.col(variable).alias("value"))


def iqr_masked(series: DataFrame, k: float = 1.5) -> DataFrame:
    """Null values outside the interquartile fences of each asset; counts per asset."""
    j = series.join(quantiles(series, ["asset"], "value", {"_q1": 0.25, "_q3": 0.75}), "asset", "left")
    q1, q3 = F.col("_q1"), F.col("_q3")
    masked = F.coalesce((F.col("value") < q1 - k * (q3 - q1)) | (F.col("value") > q3 + k * (q3 - q1)), F.lit(False))
    j = j.withColumn("masked", masked).withColumn("cleaned", F.when(~F.col("masked"), F.col("value")))
    counts = j.groupBy("asset").agg(F.count_if("masked").alias("n_masked"))
    return j.drop("_q1", "_q3").join(counts, "asset")


def mask_iqr(spark: SparkSession, base: str) -> DataFrame:
    m = iqr_masked(temperature_series(_science(spark, base)))
    return m.select("asset", "time", "value", "cleaned", "masked", "n_masked")


def median3(a: Column, b: Column, c: Column) -> Column:
    return F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))


def despiked(series: DataFrame, value: str = "value", method: str = "median", width: int = 3) -> DataFrame:
    """Add ``baseline`` and ``spike``: by a three-point median, or as the ``minmax`` curve under spikes over ``width`` rows."""
    if method == "minmax":
        return lower_envelope(series, ["asset"], "t", value, width).withColumn("spike", F.col(value) - F.col("baseline"))
    nb = with_adjacent(series, ["asset"], "t", [value])
    a, b, c = F.col(f"{value}_m1"), F.col(value), F.col(f"{value}_p1")
    # least and greatest skip nulls, so a missing neighbour must null the baseline explicitly.
    base_ = F.when(a.isNotNull() & b.isNotNull() & c.isNotNull(), median3(a, b, c))
    return nb.withColumn("baseline", base_).withColumn("spike", F.col(value) - F.col("baseline"))


def despike(spark: SparkSession, base: str) -> DataFrame:
    d = despiked(temperature_series(_science(spark, base)))
    return d.select("asset", "time", "value", "baseline", "spike")


# Savitzky-Golay weights of an 11-point quadratic fit, over 429.
SAVGOL_11_2 = [-36, 9, 44, 69, 84, 89, 84, 69, 44, 9, -36]


def smoothed(series: DataFrame, value: str = "value") -> DataFrame:
    half = len(SAVGOL_11_2) // 2
    nb = with_neighbours(series, ["asset"], "t", ["t"], [value], half, half)
    terms = []
    for i, w in enumerate(SAVGOL_11_2):
        k = i - half
        c = F.col(value) if k == 0 else F.col(f"{value}_m{-k}") if k < 0 else F.col(f"{value}_p{k}")
        terms.append(c * w)
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    inner = (F.col("_pos") >= half) & (F.col("_pos") < F.col("_n") - half)
    return nb.withColumn("smoothed", F.when(inner, total / 429).otherwise(F.col(value)))


def smooth_savgol(spark: SparkSession, base: str) -> DataFrame:
    s = smoothed(temperature_series(_science(spark, base)))
    return s.select("asset", "time", "value", "smoothed")


def outlier_dives(series: DataFrame, value: str = "value", k: float = 1.5, min_depth: float = 50.0,
                  frac: float = 0.2, bin_m: float = 5.0) -> DataFrame:
    """Mask dives whose deep bins deviate from the cross-dive mean by more than z deviations."""
    z = 0.67 * (1 + 2 * k)
    p = F.col("profile_index")
    whole = p.isNotNull() & (p == F.floor(p)) & (p >= 1)
    s = series.withColumn("dive", F.when(whole, F.ceil(p / 2)))
    s = s.withColumn("depth_bin", F.floor(F.col("depth") / bin_m) * bin_m)
    deep = s.filter(F.col("dive").isNotNull() & (F.col("depth") >= min_depth) & F.col(value).isNotNull())
    cells = deep.groupBy("asset", "dive", "depth_bin").agg(F.avg(value).alias("_m"))
    stats = cells.groupBy("asset", "depth_bin").agg(F.avg("_m").alias("_mu"), F.stddev_samp("_m").alias("_sd"))
    dev = cells.join(stats, ["asset", "depth_bin"]).withColumn(
        "_out", F.coalesce(F.abs(F.col("_m") - F.col("_mu")) > z * F.col("_sd"), F.lit(False)))
    bad = (dev.groupBy("asset", "dive").agg((F.count_if("_out") / F.count("*")).alias("_frac"))
           .filter(F.col("_frac") > frac).select("asset", "dive", F.lit(True).alias("dive_masked")))
    out = s.join(bad, ["asset", "dive"], "left").withColumn("dive_masked", F.coalesce("dive_masked", F.lit(False)))
    return out.withColumn("dive_cleaned", F.when(~F.col("dive_masked"), F.col(value)))


def mask_outlier_dives(spark: SparkSession, base: str) -> DataFrame:
    o = outlier_dives(temperature_series(_science(spark, base)))
    return o.select("asset", "time", "dive", "depth", "value", "dive_masked", "dive_cleaned")


def cleaned_physics(series: DataFrame, iqr: bool = True, spikes: bool = True, dives: bool = True,
                    smooth: bool = True, name: str = "temperature") -> DataFrame:
    """IQR masking, despiking, outlier-dive masking and smoothing, each optional, in that order."""
    cur = series.withColumn("_v", F.col("value"))
    if iqr:
        cur = iqr_masked(cur.drop("value").withColumnRenamed("_v", "value")).withColumn("_v", F.col("cleaned")) \
            .drop("cleaned", "masked", "n_masked")
    if spikes:
        cur = despiked(cur.select("asset", "time", "t", "depth", "profile_index", "value", "_v"), "_v") \
            .withColumn("_v", F.col("baseline")).drop("baseline", "spike", "_v_m1", "_v_p1", "_pos", "_n", "t_m1",
                                                      "t_p1")
    if dives:
        cur = outlier_dives(cur, "_v").withColumn("_v", F.col("dive_cleaned")) \
            .drop("dive", "depth_bin", "dive_masked", "dive_cleaned")
    if smooth:
        cur = smoothed(cur.select("asset", "time", "t", "value", "_v"), "_v").withColumn("_v", F.col("smoothed"))
    return cur.select("asset", "time", "value", F.col("_v").alias(f"{name}_processed"))


def cleaned_salinity_section(spark: SparkSession, base: str, bin_m: float = 5.0) -> DataFrame:
    """Original, cleaned and difference means of salinity per dive and depth bin, as section plots show them side by side."""
    series = materialize(temperature_series(_science(spark, base), "salinity"))
    cleaned = cleaned_physics(series, dives=False, name="salinity").select("asset", "time", F.col("salinity_processed").alias("cleaned"))
    p, both = F.col("profile_index"), F.col("cleaned") - F.col("value")
    rows = series.join(cleaned, ["asset", "time"]).filter(_whole_profile(p) & F.col("depth").isNotNull())
    return rows.groupBy("asset", F.ceil(p / 2).cast("long").alias("dive"), (F.floor(F.col("depth") / bin_m) * bin_m).cast("double").alias("depth_bin")).agg(
        F.avg("value").alias("mean_original"), F.avg("cleaned").alias("mean_cleaned"), F.avg(both).alias("mean_difference"),
        F.count("value").alias("n_original"), F.count("cleaned").alias("n_cleaned"))


def clean_physics(spark: SparkSession, base: str) -> DataFrame:
    return cleaned_physics(temperature_series(_science(spark, base)))


# -- dives, depth products, extents and long form -------------------------

def _distinct_rows(science: DataFrame) -> DataFrame:
    return science.distinct()


def _whole_profile(p: Column) -> Column:
    return p.isNotNull() & ~F.isnan(p) & (p == F.floor(p)) & (p >= 1)


def number_dives(spark: SparkSession, base: str) -> DataFrame:
    """One row per profile: its dive (descent 2k-1 with climb 2k), direction, size, span and depth."""
    rows = _distinct_rows(_science(spark, base)).filter(_whole_profile(F.col("profile_index")))
    p = F.col("profile_index").cast("long")
    return (rows.groupBy("asset", p.alias("profile"))
            .agg(F.count("*").alias("n_rows"), F.min("time").alias("start_time"), F.max("time").alias("end_time"),
                 F.max(nan_to_null(F.col("depth"))).alias("max_depth"))
            .select("asset", "profile", F.ceil(F.col("profile") / 2).cast("long").alias("dive"),
                    F.when(F.col("profile") % 2 == 1, 1).otherwise(-1).alias("direction"),
                    "n_rows", "start_time", "end_time", "max_depth"))


NUMBER_DIVES_SQL = nan_safe("""
SELECT asset, CAST(profile_index AS BIGINT) AS profile, CAST(ceil(profile_index / 2) AS BIGINT) AS dive,
       CASE WHEN CAST(profile_index AS BIGINT) % 2 = 1 THEN 1 ELSE -1 END AS direction,
       count(*) AS n_rows, min(time) AS start_time, max(time) AS end_time,
       max(CASE WHEN NOT isnan(depth) THEN depth END) AS max_depth
FROM (SELECT DISTINCT * FROM science_series) s
WHERE profile_index IS NOT NULL AND NOT isnan(profile_index) AND profile_index = floor(profile_index)
  AND profile_index >= 1
GROUP BY asset, profile_index""")


def depth_section(spark: SparkSession, base: str, bin_m: float = 5.0) -> DataFrame:
    """Dive by depth-bin mean temperature per glider."""
    rows = _distinct_rows(_science(spark, base))
    ok = (_whole_profile(F.col("profile_index")) & F.col("depth").isNotNull() & ~F.isnan("depth")
          & F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    r = rows.filter(ok)
    return (r.groupBy("asset", F.ceil(F.col("profile_index") / 2).cast("long").alias("dive"),
                      (F.floor(F.col("depth") / bin_m) * bin_m).cast("double").alias("depth_bin"))
            .agg(F.avg("temperature").alias("mean_temperature"), F.count("*").alias("n")))


DEPTH_SECTION_SQL = nan_safe("""
SELECT asset, CAST(ceil(profile_index / 2) AS BIGINT) AS dive, CAST(floor(depth / 5) * 5 AS DOUBLE) AS depth_bin,
       avg(temperature) AS mean_temperature, count(*) AS n
FROM (SELECT DISTINCT * FROM science_series) s
WHERE profile_index IS NOT NULL AND NOT isnan(profile_index) AND profile_index = floor(profile_index)
  AND profile_index >= 1 AND depth IS NOT NULL AND NOT isnan(depth)
  AND temperature IS NOT NULL AND NOT isnan(temperature)
GROUP BY ALL""")


def depth_envelope(spark: SparkSession, base: str) -> DataFrame:
    """Temperature interpolated to whole metres within each profile, then min and max across profiles.

    Each profile's depth points form segments; a segment emits the whole metres
    it covers, so the work is proportional to the depth range, not to
    samples times profiles.
    """
    rows = _distinct_rows(_science(spark, base))
    ok = (_whole_profile(F.col("profile_index")) & F.col("depth").isNotNull() & ~F.isnan("depth")
          & F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    pts = (rows.filter(ok).groupBy("asset", F.col("profile_index").cast("long").alias("profile"), "depth")
           .agg(F.avg("temperature").alias("temp")))
    nb = with_neighbours(pts, ["asset", "profile"], "depth", ["depth"], ["depth", "temp"], before=0, after=1,
                         bucket_s=1e9)
    multi = nb.filter(F.col("_n") >= 2)
    d0, d1, v0, v1 = F.col("depth"), F.col("depth_p1"), F.col("temp"), F.col("temp_p1")
    last = F.col("depth_p1").isNull()
    lo = F.ceil(d0)
    hi = F.when(last, F.floor(d0)).otherwise(F.ceil(d1) - 1)
    seg = multi.filter(lo <= hi).select("asset", "profile", d0.alias("d0"), d1.alias("d1"), v0.alias("v0"),
                                        v1.alias("v1"), F.explode(F.sequence(lo.cast("long"), hi.cast("long")))
                                        .alias("d"))
    seg = seg.filter(F.col("d1").isNull() | (F.col("d") < F.col("d1")))
    val = F.when(F.col("d") == F.col("d0"), F.col("v0")).otherwise(
        F.col("v0") + (F.col("v1") - F.col("v0")) * (F.col("d") - F.col("d0")) / (F.col("d1") - F.col("d0")))
    vals = seg.select("asset", "profile", F.col("d").cast("int").alias("d"), val.alias("v"))
    return vals.groupBy("asset", "d").agg(F.min("v").alias("t_min"), F.max("v").alias("t_max"),
                                          F.count("*").alias("n_profiles"))


def series_extents(spark: SparkSession, base: str) -> DataFrame:
    """Spatial and depth extents of each glider's science series."""
    s = _science(spark, base)
    lat, lon, dep = (nan_to_null(F.col(c)) for c in ("latitude", "longitude", "depth"))
    e = s.groupBy("asset").agg(F.min(lat).alias("min_lat"), F.max(lat).alias("max_lat"),
                               F.min(lon).alias("min_lon"), F.max(lon).alias("max_lon"),
                               F.max(dep).alias("max_depth"))
    return e.withColumn("cos_mid_lat", F.cos(F.radians((F.col("min_lat") + F.col("max_lat")) / 2)))


SERIES_EXTENTS_SQL = nan_safe("""
SELECT asset, min(la) AS min_lat, max(la) AS max_lat, min(lo) AS min_lon, max(lo) AS max_lon, max(de) AS max_depth,
       cos(radians((min(la) + max(la)) / 2)) AS cos_mid_lat
FROM (SELECT asset, CASE WHEN NOT isnan(latitude) THEN latitude END AS la,
             CASE WHEN NOT isnan(longitude) THEN longitude END AS lo,
             CASE WHEN NOT isnan(depth) THEN depth END AS de FROM science_series) s
GROUP BY asset""")


def science_long_form(spark: SparkSession, base: str) -> DataFrame:
    """One row per series row and variable; NaN as null, nulls kept."""
    rows = series_rows(_science(spark, base))
    items = [F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value")) for v in SCIENCE_VALUES]
    return rows.select("asset", "time", F.explode(F.array(*items)).alias("_v")).select("asset", "time", "_v.*")
