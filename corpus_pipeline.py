"""Preparing the documents of a source folder for training, from raw texts to packed sequences.

Toxic documents go first. Of each group of near duplicates one document stays, passages that
several documents share are removed, and then whatever comes from benchmark items, so that
the last step packs only text that is new to a model and fair to test it with.

Each stage takes the documents that its predecessor kept and returns documents with the same
columns, whatever these are named; the last one returns their places in packed sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.decontamination import find_items
from retailstar.llm.near_duplicates import near_duplicates
from retailstar.llm.packing import pack_documents
from retailstar.llm.repeats import remove_repeats
from retailstar.llm.toxicity import score_documents
from retailstar.operators.storage import work_root


def _narrow(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text` and all other columns as one, so that no operator meets a name of its own."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns
                                                                    if c not in ("doc_id", "text")]).alias("others"))


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs` from rows that `_narrow` made."""
    return rows.select(*[F.col(c) if c in ("doc_id", "text") else F.col(f"others.`{c}`") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the documents that score below 0.5; those without words stay."""
    return _restored(score_documents(spark, _narrow(docs), source).where("score < 0.5"), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each group, one with the lowest id; a missing id counts as highest.

    Documents without words are in no group and all stay."""
    grouped = near_duplicates(_narrow(docs))
    alone = F.col("n_shingles") == 0
    first = grouped.where(~alone & F.col("doc_id").eqNullSafe(F.col("component_id")))
    return _restored(first.dropDuplicates(["component_hash"]).unionByName(grouped.where(alone)), docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Cut passages of 35 words and more that occur again; other documents stay as they are.

    A document of which nothing is left goes."""
    found = remove_repeats(_narrow(docs)).where("n_removed = 0 OR n_removed < n_words")
    return _with_text(found, docs, F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text")))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the documents that hold no window of a benchmark item."""
    items = spark.read.parquet(f"{source}/benchmark.parquet")
    return _restored(find_items(_narrow(docs), items).where(~F.col("contaminated")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The place of every document's pieces in sequences of 4096 tokens."""
    return pack_documents(docs)


def _with_text(rows: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """The columns of `docs` from `rows` with another text, and n_chars to match it."""
    now = _restored(rows.withColumn("text", text), docs)
    if "n_chars" in docs.columns:
        now = now.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return now


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark passages", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`; each stage's result is a table in the
    session's shared work folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
