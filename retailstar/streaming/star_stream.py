"""Streaming form of the incremental star load.

Rows of the later extracts arrive in micro-batches that may cut an extract batch
anywhere. Each micro-batch's rows are kept in a pending table (replaced on a
re-run, so nothing is counted twice); an extract batch is applied, whole and in
`batch_seq` order, once a row of a later batch has arrived or the stream has
ended. If more rows of an applied batch arrive later, the star goes back to what it was
before that batch, which is applied again with all batches after it. Applying uses the incremental
load's batch step and its manifest, so a restart never skips or repeats a batch and
existing surrogate keys never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.operators.storage import Star, exists, new_folder, read_table, write_table
from retailstar.plans import incremental
from retailstar.plans.star import loaded_lines, star_of
from retailstar.sources import table_path
from retailstar.streaming.delta import MB, _write_partition, delta_source


class StarStreamProcessor:
    """foreachBatch function applying complete extract batches to a star."""

    def __init__(self, base: Star, root: str):
        self.base = base
        self.pending = f"{root}/pending"
        self.state = f"{root}/state"
        self.sizes = f"{root}/applied_rows"

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        _write_partition(rows.withColumn(MB, F.lit(batch_id)), self.pending, ["batch_seq", MB])
        self.apply_ready(rows.sparkSession, final=False)

    def current(self, spark: SparkSession, before: int | None = None) -> Star:
        return incremental.current_star(spark, self.base, self.state, before)

    def _applied_rows(self, spark: SparkSession) -> dict[int, int]:
        """How many rows each batch had when it was last applied; a batch only grows."""
        rows = read_table(spark, self.sizes, "batch_seq int, row_count long")
        return dict(rows.groupBy("batch_seq").agg(F.max("row_count")).collect())

    def apply_ready(self, spark: SparkSession, final: bool) -> None:
        """Apply, in order, every pending batch known to be complete."""
        if not exists(spark, self.pending):
            return
        pending = read_table(spark, self.pending)
        arrived = dict(pending.groupBy("batch_seq").count().collect())
        applied = self._applied_rows(spark)
        # A stop may have left a batch that was applied before an earlier one was applied again.
        order = [seq for seq, _ in incremental.applied_batches(spark, self.state)]
        again = False
        for at, seq in enumerate(sorted(arrived)):
            if seq == max(arrived) and not final:
                break
            again = again or arrived[seq] != applied.get(seq) or order[at:at + 1] != [seq]
            if not again:
                continue
            batch = pending.where(F.col("batch_seq") == seq).drop(MB)
            incremental.apply_batch(spark, self.current(spark, before=seq), batch, seq, self.state)
            done = spark.createDataFrame([(seq, arrived[seq])], "batch_seq int, row_count long")
            write_table(done, self.sizes, mode="append")


def run_star_stream(spark: SparkSession, base: Star, source_path: str, root: str,
                    files_per_trigger: int | None = None) -> Star:
    """Stream every available extract into the star, then apply the last batch."""
    processor = StarStreamProcessor(base, root)
    query = (delta_source(spark, source_path, files_per_trigger).writeStream
             .foreachBatch(processor)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    processor.apply_ready(spark, final=True)
    return processor.current(spark)


_SESSION_ROOTS: dict[tuple, str] = {}


def stream_star_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded lines after streaming every later extract batch into the star."""
    base = star_of(spark, source_dir)
    key = (spark.sparkContext.applicationId, source_dir, base.path)
    root = _SESSION_ROOTS.setdefault(key, new_folder(spark, "star-stream"))
    star = run_star_stream(spark, base, table_path(source_dir, "store_lines_delta"), root)
    return loaded_lines(star)
