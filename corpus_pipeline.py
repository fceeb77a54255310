"""From raw documents to token ids: toxic texts out, near-duplicates and repeated passages out, sources mixed, encoded.

Each stage takes the documents that the one before it kept.  All but the last return the columns of ``documents``;
the third adds the token counts that the mix is budgeted in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.llm import bpe, mixing, near_duplicates, repeated_passages, toxicity
from seatrack.session import materialize
from seatrack.sources.tables import read_table

TOXIC = 0.7


def set_apart(docs: DataFrame) -> DataFrame:
    """The same columns, but those that operators don't read under names that none uses for its own columns."""
    return docs.withColumnsRenamed({c: f"given {c}" for c in docs.columns if c not in ("doc_id", "text", "n_chars")})


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows whose text scores below ``TOXIC``, learned from the table ``labels`` outside its held-out third."""
    labels = read_table(spark, sf_dir, "labels").where(~toxicity.held_out())
    rows = set_apart(docs)
    return toxicity.score(rows, labels, rows.columns).where(F.col("score") < TOXIC).select(rows.columns).toDF(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, on five-word shingles: that of the smallest doc_id.

    Rows are told apart by a number of their own, as a doc_id may be missing or stand for several texts.
    """
    rows = materialize(set_apart(docs).withColumn("row", F.monotonically_increasing_id()))
    found = near_duplicates.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = found.join(rows.select("row", "doc_id"), "row").groupBy("component_id").agg(F.min_by("row", order).alias("row"))
    return rows.join(first, "row", "left_semi").drop("row").toDF(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that occur more than once, and ``n_tokens`` of what is left.

    A column ``n_tokens`` of the input is replaced.
    """
    docs = docs.drop("n_tokens")
    return repeated_passages.remove_repeats(set_apart(docs), measure=bpe.token_counter(spark)).toDF(*docs.columns, "n_tokens")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A smoothed mix of as many tokens as its input; documents of small sources may come more than once."""
    rows = docs.withColumnRenamed("epoch", "given epoch")
    return mixing.mix(rows, tokens="n_tokens").select(rows.columns).toDF(*docs.columns).drop("n_tokens")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, in place of its text."""
    return bpe.encode(docs).drop("text")


STAGES = [
    ("toxicity", reject_toxic),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder, each written to the shared folder before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
