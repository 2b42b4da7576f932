"""Global positions and quantile buckets without a single-partition window.

`row_number()` or `ntile()` over a window without `partitionBy` moves every row to
one task, and a window partitioned by a hot key does the same for that key. Here a
global sort range-partitions the rows instead, so work spreads evenly whatever the
key distribution. Right after the sort each row is tagged with its partition and
its index inside it, and the tagged rows are written as a table in the session's
shared work folder: range boundaries are sampled, so the sort must not be
evaluated twice. A row's position is then its index plus the row count of all
earlier partitions, taken from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.operators.storage import new_folder

_PART, _SEQ, _START, _TOTAL, _TIE = "_part", "_seq", "_start", "_total", "_tie"


def with_ordinal(df: DataFrame, order_by: list[Column], name: str = "ordinal",
                 offset: Column | int = 0, total: str | None = None) -> DataFrame:
    """Add `name`, the 1-based position of each row in the order `order_by`, plus `offset`.

    Rows equal on every ordering column take consecutive positions in an arbitrary
    order, so order by a unique key whenever the positions must be repeatable.
    A row id is appended as a last sort key so that many equal rows still spread
    over several partitions. If `total` is given, that column receives the row count.
    """
    tie = df.withColumn(_TIE, F.monotonically_increasing_id())
    return with_position(tie.orderBy(*order_by, F.col(_TIE)).drop(_TIE), name, offset, total)


def with_position(arranged: DataFrame, name: str, offset: Column | int = 0, total: str | None = None) -> DataFrame:
    """Add `name`, the 1-based position of each row of `arranged`, plus `offset`.

    The rows count in the order that they are in: partition after partition, each as it is
    sorted. `total` is as for `with_ordinal`.
    """
    spark = arranged.sparkSession
    ranged = arranged.withColumns({
        _PART: F.spark_partition_id(),
        _SEQ: F.monotonically_increasing_id(),
    })
    path = new_folder(spark, "ordinal")
    ranged.write.parquet(path)
    tagged = spark.read.parquet(path)
    # One row per non-empty partition: bounded by the partition count, not the data.
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    starts = sizes.select(
        _PART,
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias(_START),
        F.sum("_rows").over(everything).alias(_TOTAL),
    )
    local_index = F.col(_SEQ) - F.shiftleft(F.col(_PART).cast("long"), 33)
    off = offset if isinstance(offset, Column) else F.lit(offset)
    out = (tagged.join(F.broadcast(starts), _PART)
           .withColumn(name, (F.col(_START) + local_index + 1 + off).cast("long")))
    if total:
        out = out.withColumn(total, F.col(_TOTAL).cast("long"))
    return out.drop(_PART, _SEQ, _START, _TOTAL)


def bucket_of(position: Column | str, count: Column | str, buckets: int) -> Column:
    """Bucket (1..buckets) of 1-based `position` among `count` rows, as `ntile` assigns it.

    With q = count div buckets and r = count mod buckets the first r buckets take
    q + 1 rows and the others q.
    """
    i = F.col(position) if isinstance(position, str) else position
    n = F.col(count) if isinstance(count, str) else count
    q = F.floor(n / buckets).cast("long")
    r = (n % buckets).cast("long")
    big = r * (q + 1)
    return (F.when(i <= big, F.floor((i - 1) / (q + 1)) + 1)
            .when(q > 0, r + F.floor((i - 1 - big) / q) + 1)).cast("int")


def with_buckets(df: DataFrame, order_by: list[Column], name: str,
                 buckets: int = 5) -> DataFrame:
    """Add `name`, the ntile bucket of each row in the order `order_by`."""
    pos, cnt = f"_{name}_pos", f"_{name}_cnt"
    ranked = with_ordinal(df, order_by, pos, total=cnt)
    return ranked.withColumn(name, bucket_of(pos, cnt, buckets)).drop(pos, cnt)


def rank_desc(value: str, *partition: str) -> Column:
    """1 plus the number of rows of the same partition with a larger `value`.

    Ties share a rank and leave gaps. A NULL value is never larger than another,
    so it ranks 1 and does not push other rows down. The window runs over
    aggregated rows in the analyses that use it.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc_nulls_last())
    return F.when(F.col(value).isNull(), F.lit(1)).otherwise(F.rank().over(w))


def top_ranked(df: DataFrame, value: str, partition: list[str], k: int, name: str) -> DataFrame:
    """The rows that `rank_desc` ranks `k` or better, with their rank as `name`.

    The rank is compared as it is, which lets Spark keep the best rows of each task before
    any of them move: no task gets a whole group. Rows without a value all rank 1, so each
    can be ranked on its own.
    """
    apart = F.when(F.col(value).isNull(), F.xxhash64(*df.columns))
    w = Window.partitionBy(*partition, apart).orderBy(F.col(value).desc())
    return df.withColumn(name, F.rank().over(w)).where(F.col(name) <= k)
