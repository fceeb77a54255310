"""Mixing sources to target weights by hierarchical budgeting.

Sources hang in a tree: domain, language, source.  The token budget is passed down by weight.  A node can supply its
tokens ``max_epochs`` times; what it can't supply goes to its siblings first, and to other branches only when all of them
are full.  Each leaf then gives whole epochs, and of one more epoch, in a seeded order, the longest prefix that fits.  All
work is done by Spark's own expressions; texts are neither shuffled nor sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatrack.session import materialize
from seatrack.sources.tables import read_table

LEVELS = ("domain", "lang", "source")
BIN_ROWS = 4096                                  # documents of a leaf that are put in exact order together
TOKENS = "ceil(octet_length(text) / 4)"          # an estimate; pass a column with counts where there is one


def _share(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` by ``weight`` among its children, none above its ``room``.

    Children are taken in the order in which they fill up.  What is left, per weight that is left, rises until the first
    child that can hold its share, and falls after it; so its peak is the budget per weight of all that don't fill up.
    """
    family = Window.partitionBy(*parent)
    order = family.orderBy(F.col("room") / F.col("weight"), "name")
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    rate = (F.col("budget") - F.coalesce(F.sum("room").over(before), F.lit(0))) / F.sum("weight").over(rest)
    return (nodes.withColumn("rate", rate).withColumn("rate", F.max("rate").over(family))
            .withColumn("budget", F.least("room", F.col("rate") * F.col("weight"))).drop("rate"))


def leaf_budgets(leaves: DataFrame, total: float | None, weights: dict[str, float], smoothing: float, max_epochs: int) -> DataFrame:
    """Add ``budget`` in tokens to each leaf (domain, lang, source, tokens)."""
    weight: Column = F.greatest("tokens", F.lit(1)) ** smoothing
    if weights:
        given = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
        weight = F.coalesce(F.try_element_at(given, "name"), weight)
    budgets, above = None, []
    for level in LEVELS:
        keys = [*above, level]
        nodes = leaves.groupBy(*keys).agg(F.sum("tokens").cast("double").alias("tokens")).withColumns({"name": F.concat_ws("/", *keys), "room": F.col("tokens") * max_epochs})
        nodes = nodes.join(budgets, above) if above else nodes.withColumn("budget", F.lit(total).cast("double") if total else F.sum("tokens").over(Window.partitionBy()))
        budgets = _share(nodes.withColumn("weight", weight), above).select(*keys, "budget")
        above = keys
    return leaves.join(budgets, above)


def mix(docs: DataFrame, total: float | None = None, weights: dict[str, float] | None = None, smoothing: float = 0.7, max_epochs: int = 4, seed: int = 0, tokens: str = TOKENS) -> DataFrame:
    """The documents of a mix, each once for every epoch in which it is drawn, with the column ``epoch`` (from 0).

    ``total``: tokens of the mix, by default those of the input.  ``weights``: relative weights of nodes by their path
    (``web``, ``web/en``, ``web/en/crawl7``); any other node weighs its tokens to the power ``smoothing``.  A source's
    domain is its name up to the first digit.  Null languages and sources are nodes of their own.  Null and empty texts
    have no tokens and come with every whole epoch of their leaf, and with the part that is begun.  Rows that share
    source, language and doc_id stand at one place of the order and are drawn together.
    """
    name = lambda c: F.coalesce(F.col(f"row.{c}").cast("string"), F.lit("(none)"))
    place = F.shiftrightunsigned(F.xxhash64(F.col("row.doc_id"), F.lit(seed)), 1)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.greatest(F.lit(0), F.coalesce(F.expr(tokens), F.lit(0))).cast("long").alias("tokens"))
    rows = rows.select("row", "tokens", F.regexp_extract(name("source"), r"^\D*", 0).alias("domain"), name("lang").alias("lang"), name("source").alias("source"), place.alias("place"))
    slim = materialize(rows.drop("row"))
    leaves = slim.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n"))
    leaves = materialize(leaf_budgets(leaves, total, weights or {}, smoothing, max_epochs).withColumns({
        "whole": F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1),
        "bins": F.ceil(F.col("n") / BIN_ROWS)}).withColumn("part", F.greatest(F.lit(0), F.col("budget") - F.col("whole") * F.col("tokens"))))

    # The place up to which each leaf's last epoch goes: first the bin, then the exact place in it.
    binned = slim.join(leaves.select(*LEVELS, "bins", "part"), list(LEVELS)).withColumn("bin", F.floor(F.col("place") / F.lit(2.0 ** 63) * F.col("bins")))
    leaf = Window.partitionBy(*LEVELS)
    sums = binned.groupBy(*LEVELS, "bin").agg(F.sum("tokens").alias("size"), F.first("part").alias("part"))
    sums = sums.withColumn("upto", F.sum("size").over(leaf.orderBy("bin")))
    edge = sums.where("upto > part").groupBy(*LEVELS).agg(F.min("bin").alias("edge"), F.min_by(F.col("upto") - F.col("size"), "bin").alias("before"))
    inside = binned.join(edge, list(LEVELS)).where("bin = edge").withColumn("upto", F.col("before") + F.sum("tokens").over(leaf.orderBy("place")))
    cuts = inside.groupBy(*LEVELS).agg(F.max(F.when(F.col("upto") <= F.col("part"), F.col("place"))).alias("last"), F.min("place").alias("first"))
    plan = materialize(leaves.select(*LEVELS, "whole").join(cuts, list(LEVELS), "left").withColumn("cut", F.coalesce("last", F.col("first") - 1, F.lit(-1))))
    drawn = rows.join(plan, list(LEVELS)).withColumn("epochs", (F.col("whole") + (F.col("place") <= F.col("cut")).cast("int")).cast("int")).where("epochs > 0")
    return drawn.select("row.*", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)).alias("epoch")) if "epoch" not in docs.columns else (
        drawn.select(F.col("row").dropFields("epoch").alias("row"), F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)).alias("epoch")).select("row.*", "epoch"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn for a smoothed mix as large as the corpus, by its column ``n_tokens`` where there is one."""
    docs = read_table(spark, folder, "documents")
    return mix(docs, tokens="n_tokens" if "n_tokens" in docs.columns else TOKENS).select("doc_id", "source", "lang", "epoch")
