"""Reading and writing warehouse tables.

Tables are Parquet folders. The fact is partitioned by order year and, inside
each year, range-partitioned and sorted by order date: a date-range scan skips
other years by folder and other dates by row-group statistics. Updated tables are
always written to new folders, never over a folder being read.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

DIMENSIONS = ("dim_location", "dim_product", "dim_customer", "dim_date")


def work_root(spark: SparkSession) -> str:
    """The shared folder this session may write to: its checkpoint folder.

    On a cluster this is the shared location named by `spark.checkpoint.dir`, and a
    session without one is refused. A local session without one gets a private
    folder, since all its tasks run on this machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="retailstar-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared folder")
    return root.rstrip("/")


def new_folder(spark: SparkSession, kind: str) -> str:
    """A fresh, never used folder under the session's work root."""
    return f"{work_root(spark)}/retailstar/{kind}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """The table at `path`. A partitioned table without rows has no file to tell its columns,
    and one that was never written has no folder: with `schema`, either is an empty table."""
    if schema is not None and not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def version_of(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Bytes, files and last change of the table at `path`, which tell whether it has changed
    since it was last read."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = files.getContentSummary(where)
    return size.getLength(), size.getFileCount(), files.getFileStatus(where).getModificationTime()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable table is at `path`."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


#: Most rows that a task is to sort: a few hundred MB of order lines.
SORTED_ROWS = 500_000


def in_ranges(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """`df` dealt to tasks by ranges of `columns`, each range small enough to be sorted in memory.

    `rows` is about how many rows `df` has. The session's number of shuffle partitions is used
    until they ask for more: tasks that outgrow their memory write all their rows to disk to sort them.
    """
    parts = -(-rows // SORTED_ROWS)
    if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartitionByRange(parts, *columns)
    return df.repartitionByRange(*columns)


def write_fact(fact: DataFrame, path: str, mode: str = "errorifexists", rows: int = 0) -> None:
    """Write fact rows partitioned by order_year, each file holding a narrow date range.

    The range exchange on (order_year, order_date, fact_key) spreads even a single
    busy year over many tasks and leaves every file sorted by date. The unique
    fact_key lets a range split inside one day, so the number of tasks is not
    bounded by the number of distinct days, and a day holding a large share of the
    lines still spreads over several tasks. `rows`, the most rows that the fact can have,
    keeps each task's share small enough to be sorted in memory.
    """
    laid_out = (in_ranges(fact, rows, "order_year", "order_date", "fact_key")
                .sortWithinPartitions("order_year", "order_date"))
    write_table(laid_out, path, ["order_year"], mode)


def scan_fact(spark: SparkSession, path: str, start: dt.date, end: dt.date) -> DataFrame:
    """Fact rows with order_date in [start, end]; reads only the years and row groups needed."""
    fact = spark.read.parquet(path)
    years = F.col("order_year").between(start.year, end.year)
    return fact.where(years & F.col("order_date").between(F.lit(start), F.lit(end)))


#: Folders that the keys of loaded order lines are dealt to, by a hash of the order.
KEY_PARTS = 128


def _key_part() -> Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(KEY_PARTS)).cast("int")


def write_order_keys(lines: DataFrame, path: str) -> None:
    """Write each line's (order_id, line_num), all lines of an order in one folder `key_part`."""
    keys = lines.select("order_id", "line_num", _key_part().alias("key_part"))
    write_table(keys.repartition("key_part"), path, ["key_part"])


def keys_of_orders(keys: DataFrame, orders: DataFrame) -> DataFrame:
    """The stored `keys` in those folders that lines of `orders` can be in; others aren't read.

    The driver learns which of the `KEY_PARTS` folders these are, and nothing of the orders."""
    parts = [r[0] for r in orders.select(_key_part()).distinct().collect()]
    return keys.where(F.col("key_part").isin(parts)).select("order_id", "line_num")


@dataclass(frozen=True)
class Star:
    """The five warehouse tables and load statistics: dimension row counts
    (`dim_location`, `dim_product`, `dim_customer`), the calendar bounds
    (`first_day`, `last_day`) and `latest_order_date`. A star that takes further batches
    also has `order_keys`, the fact's lines as `write_order_keys` stores them."""

    path: str
    dim_location: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    dim_date: DataFrame
    fact: DataFrame
    stats: dict
    order_keys: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.fact.sparkSession
