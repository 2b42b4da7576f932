"""Assigning rows to numbered shards by jump consistent hashing.

A key alone decides its shard, without a table of shards: pseudo-random jumps lead from
shard to shard, and the last one below the shard count is the key's. Adding a shard
moves only the rows that the new shard receives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Jumps tried first. A key needs about ln(shards) jumps; the rare key that needs more
#: runs through as many as there are shards.
USUAL_JUMPS = 48


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to shards - 1, of `key`; a null key counts as a value of its own.

    At shard b the next jump goes to floor((b + 1) / r), r being a number in (0, 1] drawn
    from the key and the jump's number.
    """
    def land(jumps: int) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))

        def jump(s: Column, i: Column) -> Column:
            r = (F.shiftrightunsigned(F.xxhash64(key, i), 33) + 1) / F.lit(float(2**31))
            go = s["next"] < shards
            # At most 2^31 times the shard count: no overflow.
            following = F.floor((s["next"] + 1) / r).cast("long")
            return F.struct(F.when(go, s["next"]).otherwise(s["at"]).alias("at"),
                            F.when(go, following).otherwise(s["next"]).alias("next"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), start, jump)

    usual = land(min(shards, USUAL_JUMPS))
    done = F.when(usual["next"] >= shards, usual["at"])
    if shards > USUAL_JUMPS:
        done = done.otherwise(land(shards)["at"])
    return done.cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int, name: str = "shard") -> DataFrame:
    """Add `name`, the shard of each row. Equal keys, nulls included, share a shard."""
    return rows.withColumn(name, jump_shard(F.col(key), shards))


def number_within_shards(rows: DataFrame, shard: str = "shard", name: str = "slot") -> DataFrame:
    """Add `name`, numbering the rows of each shard from 0 without gaps, in arbitrary order.

    A row's number is its place among its shard's rows of the same task, plus the rows of
    earlier tasks. So no task gathers a shard, however large, and only one count per task
    and shard is exchanged. The rows are written to the checkpoint folder first, as their
    places must not change; pass only the columns that are needed.
    """
    placed = rows.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftrightunsigned("_row", 33).alias("_task")
    sizes = placed.groupBy(shard, task).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(shard).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(shard).alias("_shard"), F.col("_task").alias("_of"),
                          F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(shard, "_task").orderBy("_row")
    return (placed.withColumn("_task", task)
            .withColumn("_place", F.row_number().over(within) - 1)
            .join(starts, F.col(shard).eqNullSafe(F.col("_shard")) & (F.col("_task") == F.col("_of")))
            .withColumn(name, (F.col("_start") + F.col("_place")).cast("long"))
            .drop("_row", "_task", "_place", "_shard", "_of", "_start"))


def document_shards(spark: SparkSession, source: str, shards: int = 16) -> DataFrame:
    """Every document's shard and number in it, and its shard if there were one more."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text).cast("long") + 1).alias("size"),
                        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    placed = number_within_shards(assign_shards(sized, "doc_id", shards))
    return assign_shards(placed, "doc_id", shards + 1, "grown_shard").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
