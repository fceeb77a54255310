"""Quality rules kept as a ledger: every rule is evaluated once, policies are applied to the stored bits afterwards.

``ledger`` measures each text and stores one bit for each rule that it fails.  A policy is a named, versioned set of
rules, so judging a corpus by another policy, or asking what a rule costs, needs no second look at the texts.  All work is
done by Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.sources.tables import read_table

#: Rules in bit order: a text fails where the condition holds.  New rules go to the end, so stored bits keep their meaning.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "too_many_words": "n_words > 100000",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}
POLICIES = {
    "base-1": ("few_words", "repeated_windows"),
    "standard-1": tuple(RULES),
}


def bits(rules) -> int:
    return sum(1 << list(RULES).index(r) for r in rules)


def measured(docs: DataFrame) -> DataFrame:
    """doc_id and the measurements of each whole text.

    Words are what stands between ASCII white space.  ``n_repeat_words`` counts the words inside three-word windows that
    occur twice or more in the text.  Windows are found by sorting their hashes, each with its position in the low bits,
    so the work grows as n log n however often a text repeats itself.
    """
    space = " \t\n\x0b\x0c\r"
    text = F.btrim(F.coalesce("text", F.lit("")), F.lit(space))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(space)) != "")
    # Each step refers to the columns before it more than once, so that Spark computes them once.
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, "[ \\t-\\r]+")).alias("words"))
            .select("doc_id", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"), lines.alias("lines"),
                    F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
            .withColumns({"n_lines": F.size("lines").cast("long"), "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
                          "windows": F.expr("if(n_words < 3, cast(array() as array<bigint>), transform(sequence(0, cast(n_words as int) - 3), i -> xxhash64(hashes[i], hashes[i + 1], hashes[i + 2])))"),
                          "low": F.expr("shiftleft(1L, length(bin(n_words))) - 1")})
            .drop("lines", "hashes")
            .withColumn("sorted", F.expr("if(size(array_distinct(windows)) = size(windows), cast(array() as array<bigint>), sort_array(transform(windows, (h, i) -> (h & ~low) | i)))"))
            .withColumn("places", F.expr("""sort_array(transform(filter(sorted, (x, i) ->
                (i > 0 and windows[cast(x & low as int)] = windows[cast(sorted[greatest(i - 1, 0)] & low as int)])
                or (i < size(sorted) - 1 and windows[cast(x & low as int)] = windows[cast(sorted[least(i + 1, size(sorted) - 1)] & low as int)])), x -> x & low))"""))
            .withColumn("n_repeat_words", F.expr("aggregate(places, named_struct('n', 0L, 'end', 0L), (s, p) -> named_struct('n', s.n + p + 3 - greatest(p, s.end), 'end', p + 3), s -> s.n)"))
            .drop("windows", "low", "sorted", "places"))


def ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements, and ``failed``: bit k is set where the text fails rule k of ``RULES``.

    A null or empty text has no words and fails only ``few_words``.  Repeated rows are judged one by one.
    """
    failed = " | ".join(f"if({rule}, {1 << k}, 0)" for k, rule in enumerate(RULES.values()))
    return measured(docs).withColumn("failed", F.expr(failed))


def apply_policy(judged: DataFrame, policy: str = "standard-1") -> DataFrame:
    """Add ``kept``: whether the text passes every rule of the policy."""
    return judged.withColumn("kept", F.col("failed").bitwiseAND(bits(POLICIES[policy])) == 0)


def ablation(judged: DataFrame, policy: str = "standard-1") -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts that only this rule removes."""
    mask = bits(POLICIES[policy])
    counts = judged.groupBy(F.col("failed").bitwiseAND(mask).alias("failed")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(bits([r])).alias("bit")) for r in POLICIES[policy])))
    return (counts.select("failed", "n", rules.alias("r")).groupBy("r.rule")
            .agg(F.sum(F.expr("if((failed & r.bit) != 0, n, 0)")).alias("n_failed"), F.sum(F.expr("if(failed = r.bit, n, 0)")).alias("n_only")))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdict of every document under the standard policy."""
    base = F.col("failed").bitwiseAND(bits(POLICIES["base-1"])) != 0
    return apply_policy(ledger(read_table(spark, folder, "documents"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"), "kept", "failed")
