"""Streaming ingestion of later extracts.

The later extracts are read as a Structured Streaming source with a declared
schema. One `foreachBatch` processor handles each micro-batch:

1. It reduces the micro-batch to distinct rows (row_id and all 27 extract columns
   equal, NULLs equal) with the batch_seq and extracted_at of their first arrival.
   That is one `groupBy` with `min(struct)`, pre-aggregated map-side, so even a
   group of copies holding a large share of the rows costs one row per task.
2. It keeps only rows not seen in earlier micro-batches (an anti join on the line
   table) and appends them to the line table, partitioned by batch_seq.
3. From the same new rows it appends late-line alerts and per-batch quality
   metrics, and the changes to the keyed tables: daily sales per market and last
   activity per customer, aggregated per key within the micro-batch. A micro-batch
   writes only the keys it touches, never the whole table; readers combine the
   changes with one group-by (sums and maxima, partially aggregated before the
   shuffle), so the cost of a micro-batch follows its own rows, not the table.

Every write of micro-batch `m` goes to partitions of `m` alone and replaces them, and earlier micro-batches are read only below `m`. A micro-batch
re-run after a failure therefore rewrites exactly what it wrote before: together
with the query checkpoint, results are exactly once and do not depend on how rows
are cut into micro-batches or on restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar import schemas
from retailstar.functions.dates import parse_date_text
from retailstar.functions.numeric import as_double, exact_sum
from retailstar.operators.modelling import broadcast_limit
from retailstar.operators.storage import exists, new_folder, read_table
from retailstar.sources import read_delta_stream

KEY = schemas.EXTRACT_NAMES
MB = "mb"
LATE_DAYS = 30


def delta_source(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the later extracts stored at `path` (a Parquet file or folder)."""
    local = "://" not in path or path.startswith("file:")
    if local and os.path.isfile(path.replace("file:", "")):
        folder, name = os.path.split(path)
        return read_delta_stream(spark, folder, glob=name, files_per_trigger=files_per_trigger)
    return read_delta_stream(spark, path, files_per_trigger=files_per_trigger)


def _write_partition(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Replace only the partitions present in `df`, leaving all others alone."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    if not exists(spark, path):
        return None
    return read_table(spark, path).where(F.col(MB) < batch_id)


def _this_batch(spark: SparkSession, path: str, batch_id: int, like: DataFrame) -> DataFrame:
    """Rows written by micro-batch `batch_id`, or none with the columns of `like`."""
    if not exists(spark, path):
        return like.limit(0)
    return read_table(spark, path).where(F.col(MB) == batch_id).drop(MB).select(*like.columns)


def first_arrivals(rows: DataFrame) -> DataFrame:
    """Distinct rows over the 27 extract columns with their first arrival."""
    first = F.min(F.struct("batch_seq", "extracted_at")).alias("_first")
    return (rows.groupBy(*KEY).agg(first)
            .select(*KEY, F.col("_first.batch_seq").alias("batch_seq"),
                    F.col("_first.extracted_at").alias("extracted_at")))


def _unseen(new: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Rows of `new` whose 27 extract columns match no row of `seen` (NULLs equal).

    `seen` grows with the stream, so it is first narrowed to the row ids of this
    micro-batch by a broadcast semi join when those ids are few enough; only the
    narrowed rows are shuffled for the null-safe anti join.
    """
    if seen is None:
        return new
    ids = new.select("row_id").distinct()
    if ids.count() <= broadcast_limit(new.sparkSession):
        seen = seen.join(F.broadcast(ids), "row_id", "left_semi")
    s = seen.select(*[F.col(c).alias(f"_s_{c}") for c in KEY])
    cond = [new[c].eqNullSafe(s[f"_s_{c}"]) for c in KEY]
    return new.join(s, cond, "left_anti")


class DeltaProcessor:
    """The foreachBatch function of the delta stream, writing under `root`."""

    def __init__(self, root: str):
        self.root = root
        self.lines = f"{root}/lines"
        self.metrics = f"{root}/batch_metrics"
        self.alerts = f"{root}/late_alerts"
        self.daily = f"{root}/market_daily"
        self.customers = f"{root}/customer_activity"

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        rows = rows.persist()
        try:
            fresh = _unseen(first_arrivals(rows), _earlier(spark, self.lines, batch_id))
            _write_partition(fresh.withColumn(MB, F.lit(batch_id)), self.lines, ["batch_seq", MB])
            new = _this_batch(spark, self.lines, batch_id, fresh)
            new = new.withColumn("order_day", parse_date_text("order_date"))
            self._metrics(rows, new, batch_id)
            self._alerts(new, batch_id)
            self._daily(spark, new, batch_id)
            self._customers(spark, new, batch_id)
        finally:
            rows.unpersist()

    def _metrics(self, rows: DataFrame, new: DataFrame, batch_id: int) -> None:
        invalid = parse_date_text("order_date").isNull() | parse_date_text("ship_date").isNull()
        per = rows.groupBy("batch_seq").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(invalid).alias("invalid_date_count"),
            F.count_if(F.col("quantity") < 0).alias("negative_quantity_count"))
        firsts = new.groupBy("batch_seq").agg(F.count(F.lit(1)).alias("first_count"))
        out = (per.join(firsts, "batch_seq", "left")
               .select("batch_seq", "row_count", F.coalesce("first_count", F.lit(0)).alias("first_count"),
                       "invalid_date_count", "negative_quantity_count")
               .withColumn(MB, F.lit(batch_id)))
        _write_partition(out, self.metrics, [MB])

    def _alerts(self, new: DataFrame, batch_id: int) -> None:
        lag = F.datediff(F.to_date("extracted_at"), F.col("order_day"))
        out = (new.where(F.col("order_day").isNotNull() & (lag > LATE_DAYS))
               .select("row_id", "order_id", F.col("order_day").alias("order_date"),
                       "extracted_at", lag.alias("lag_days"))
               .withColumn(MB, F.lit(batch_id)))
        _write_partition(out, self.alerts, [MB])

    def _daily(self, spark: SparkSession, new: DataFrame, batch_id: int) -> None:
        changes = (new.where(F.col("order_day").isNotNull())
                   .groupBy("market", F.col("order_day").alias("order_date"))
                   .agg(F.count(F.lit(1)).alias("line_count"), exact_sum("sales").alias("total_sales"),
                        exact_sum("profit").alias("total_profit")))
        _write_partition(changes.withColumn(MB, F.lit(batch_id)), self.daily, [MB])

    def _customers(self, spark: SparkSession, new: DataFrame, batch_id: int) -> None:
        changes = (new.where(F.col("customer_id").isNotNull() & F.col("order_day").isNotNull())
                   .groupBy("customer_id")
                   .agg(F.max("order_day").alias("last_order_date"),
                        F.max("extracted_at").alias("last_extracted_at"),
                        F.count(F.lit(1)).alias("line_count")))
        _write_partition(changes.withColumn(MB, F.lit(batch_id)), self.customers, [MB])


def run_delta_stream(spark: SparkSession, source_path: str, root: str,
                     files_per_trigger: int | None = None) -> DeltaProcessor:
    """Process every extract available at `source_path` into the tables under
    `root`, resuming from the query checkpoint there, then stop."""
    processor = DeltaProcessor(root)
    query = (delta_source(spark, source_path, files_per_trigger).writeStream
             .foreachBatch(processor)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return processor


_SESSION_STREAMS: dict[tuple[str, str], str] = {}


def processed(spark: SparkSession, source_dir: str) -> DeltaProcessor:
    """The session's delta stream over `<source_dir>/store_lines_delta.parquet`,
    run (or resumed) until all available extracts are processed."""
    from retailstar.sources import table_path
    key = (spark.sparkContext.applicationId, source_dir)
    root = _SESSION_STREAMS.setdefault(key, new_folder(spark, "delta-stream"))
    return run_delta_stream(spark, table_path(source_dir, "store_lines_delta"), root)


# ---------------------------------------------------------------- results

def ingested_lines(spark: SparkSession, processor: DeltaProcessor) -> DataFrame:
    return read_table(spark, processor.lines, schemas.DELTA).select(*KEY, "batch_seq", "extracted_at")


def batch_metrics(spark: SparkSession, processor: DeltaProcessor) -> DataFrame:
    per = read_table(spark, processor.metrics, "batch_seq int, row_count long, first_count long, "
                     "invalid_date_count long, negative_quantity_count long").groupBy("batch_seq").agg(
        F.sum("row_count").alias("row_count"), F.sum("first_count").alias("first_count"),
        F.sum("invalid_date_count").alias("invalid_date_count"),
        F.sum("negative_quantity_count").alias("negative_quantity_count"))
    return per.select("batch_seq", "row_count",
                      (F.col("row_count") - F.col("first_count")).alias("repeat_count"),
                      "invalid_date_count", "negative_quantity_count")


def late_alerts(spark: SparkSession, processor: DeltaProcessor) -> DataFrame:
    return read_table(spark, processor.alerts, "row_id long, order_id string, order_date date, "
                      f"extracted_at timestamp_ntz, lag_days int, {MB} long").drop(MB)


def market_daily(spark: SparkSession, processor: DeltaProcessor) -> DataFrame:
    """Lines, sales and profit per market and order day: the sums of every
    micro-batch's changes."""
    t = (read_table(spark, processor.daily, "market string, order_date date, line_count long, "
                    "total_sales decimal(38,10), total_profit decimal(38,10)").groupBy("market", "order_date")
         .agg(F.sum("line_count").alias("line_count"), F.sum("total_sales").alias("s"),
              F.sum("total_profit").alias("p")))
    return t.select("market", "order_date", "line_count", as_double("s").alias("total_sales"),
                    as_double("p").alias("total_profit"))


def customer_activity(spark: SparkSession, processor: DeltaProcessor) -> DataFrame:
    """Latest order day, latest extraction and line count per customer, combined
    from every micro-batch's changes."""
    return (read_table(spark, processor.customers, "customer_id string, last_order_date date, "
                       "last_extracted_at timestamp_ntz, line_count long").groupBy("customer_id")
            .agg(F.max("last_order_date").alias("last_order_date"),
                 F.max("last_extracted_at").alias("last_extracted_at"),
                 F.sum("line_count").alias("line_count")))
