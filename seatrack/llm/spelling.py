"""Spelling variants: words that differ by one letter, found by walking a trie with one edit to spend.

Words and their prefixes form a trie, kept as a table of edges (node, letter).  The frontier is a table of states (word,
position, node, edits): so much of the word is read, and it leads to that node after so many edits.  Level by level,
states join the edges of their node.  A state without an edit may also take another letter's edge or skip a letter of its
word, and has then spent its edit.  States that reach the end of a word with one edit are neighbours.

Near the root every letter has an edge, so an early edit would branch into everything.  Therefore each word is also
walked backwards in a trie of reversed words, and either walk tries only edits in the second half of its way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatrack.session import materialize

RUNS = "[A-Za-zÀ-ÿ]+"
END = "$"                       # ends every word in the trie; sorts before all letters
LONG = 48                       # longer words are matched without a walk, as the trie would have a level for each letter
SMALL, CAPITAL = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(docs: DataFrame) -> DataFrame:
    """doc_id and word, a row for each run of letters in each whole text; only A-Z are put in small letters."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUNS), F.lit(0))).alias("word"))
    # Most words have no capital, and testing for one is cheaper than translating.
    return runs.withColumn("word", F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(F.translate("word", CAPITAL, SMALL)))


def _letter(text: str, place: Column) -> Column:
    return F.substring(F.col(text), place, F.lit(1))


def _edges(spelled: DataFrame) -> DataFrame:
    """Edges (back, node, letter) of both tries with their depth, and all letters that may follow (none after an end)."""
    at = spelled.select("back", "word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("n"))
    nodes = at.groupBy("back", F.substring(F.col("word"), F.lit(1), F.col("n") - 1).alias("node")).agg(F.array_join(F.collect_set(_letter("word", F.col("n"))), "").alias("letters"))
    nodes = materialize(nodes)
    after = nodes.select("back", F.col("node").alias("child"), F.col("letters").alias("after"))
    edges = nodes.select("back", "node", F.explode(F.split("letters", "")).alias("letter")).where("letter <> ''")
    return materialize(edges.withColumn("child", F.concat("node", "letter")).join(after, ["back", "child"], "left").select(
        "back", "node", F.length("node").alias("depth"), "letter", F.coalesce("after", F.lit("")).alias("after")))


def walked_neighbours(counted: DataFrame) -> DataFrame:
    """Pairs (a, b) of words of up to ``LONG`` letters that differ by one edit; each pair comes in one order or both."""
    both = counted.select(F.explode(F.array(F.struct(F.lit(False).alias("back"), F.concat("word", F.lit(END)).alias("word")),
                                            F.struct(F.lit(True).alias("back"), F.concat(F.reverse("word"), F.lit(END)).alias("word")))).alias("s")).select("s.*")
    spelled = materialize(both)
    edges = _edges(spelled)
    longest, shortest = spelled.agg(F.max(F.length("word")), F.min(F.length("word"))).first()
    if longest is None:
        return counted.select(F.col("word").alias("a"), F.col("word").alias("b")).limit(0)
    size, own, coming = F.length("word"), _letter("word", F.col("position") + 1), _letter("word", F.col("position") + 2)
    half = F.floor((size - 1) / 2).cast("int")
    frontier, found = None, []
    for depth in range((shortest - 1) // 2, longest):
        states = spelled.where(half == depth).select("back", "word", F.lit(depth).alias("position"), F.substring("word", 1, depth).alias("node"), F.lit(0).alias("edits"))
        states = states if frontier is None else states.unionByName(frontier)
        # Skipping either of two equal letters is the same, so only the last of them is skipped.
        skipped = states.where((F.col("edits") == 0) & (own != coming)).withColumns({"position": F.col("position") + 1, "edits": F.lit(1)})
        # Another letter leads to the same pair from either word; the smaller letter's word finds it.
        same, other = F.col("letter") == own, (F.col("edits") == 0) & (F.col("letter") > own) & (F.instr("after", coming) > 0)
        moved = states.unionByName(skipped).join(edges.where(F.col("depth") == depth).drop("depth"), ["back", "node"]).where(same | other)
        moved = materialize(moved.select("back", "word", (F.col("position") + 1).alias("position"), F.concat("node", "letter").alias("node"), F.when(same, F.col("edits")).otherwise(1).alias("edits")))
        found.append(moved.where((F.col("position") == size) & (F.col("edits") == 1)).select("back", "word", "node"))
        frontier = moved.where(F.col("position") + 1 - F.col("edits") < size)
    ends = found[0]
    for more in found[1:]:
        ends = ends.unionByName(more)
    plain = lambda c: F.expr(f"if(back, reverse(left({c}, length({c}) - 1)), left({c}, length({c}) - 1))")
    return ends.select(plain("word").alias("a"), plain("node").alias("b"))


def long_neighbours(counted: DataFrame) -> DataFrame:
    """The same for pairs in which a word has more than ``LONG`` letters, by hashes of the word without each letter.

    Words that are equal without their n-th letter differ in it, and so do a word without a letter and the word that is left.
    """
    known = counted.where(F.length("word") >= LONG).select("word", F.xxhash64("word").alias("id"))
    gaps = known.where(F.length("word") > LONG).select("id", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("n"), "word")
    gaps = materialize(gaps.select("id", "n", F.xxhash64(F.concat(F.substring(F.col("word"), F.lit(1), F.col("n") - 1), F.substring(F.col("word"), F.col("n") + 1, F.length("word")))).alias("rest")))
    shorter = gaps.join(known.select(F.col("id").alias("rest")), "rest").select("id", F.col("rest").alias("other"))
    equal = gaps.join(gaps.withColumnRenamed("id", "other"), ["n", "rest"]).where("id < other").select("id", "other")
    pairs = shorter.unionByName(equal).distinct()
    pairs = pairs.join(known.withColumnRenamed("word", "a"), "id").join(known.select(F.col("id").alias("other"), F.col("word").alias("b")), "other")
    return pairs.select("a", "b").where(F.levenshtein("a", "b", 1) == 1)


def variants(words: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """Each frequent word with the more frequent word that it is probably a variant of.

    ``words`` has a row for each occurrence, in the column ``word``; other columns and nulls are ignored.  Words count from
    ``shortest`` letters and ``least`` occurrences on.  Returns word, n, n_near (words one letter away), form (the most
    frequent of them, by order of code points among equals, if it is at least twice as frequent as the word; else null),
    form_n, and root, to which forms lead in the end (the word itself without a form).  ``shortest`` must be 2 or more.
    """
    counted = materialize(words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least))
    pairs = walked_neighbours(counted.where(F.length("word") <= LONG)).unionByName(long_neighbours(counted))
    links = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select("p.*").distinct()
    near = links.join(counted.select(F.col("word").alias("b"), F.col("n").alias("m")), "b").groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("m")).alias("m"), "b")).alias("top"))
    formed = F.coalesce(-F.col("top.m") >= 2 * F.col("n"), F.lit(False))
    out = materialize(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("top.b")).alias("form"), F.when(formed, -F.col("top.m")).alias("form_n")))
    # Each form is twice as frequent, so chains are short; every turn doubles the way that is known.
    roots = materialize(out.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        further = materialize(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = further.drop("moved")
        if further.where("moved").isEmpty():
            break
    return out.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
