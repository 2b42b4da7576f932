"""Streaming results do not depend on micro-batching or restarts, and the streaming
star load equals the batch incremental load."""

import glob
import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from retailstar.operators.storage import new_folder, read_table
from retailstar.plans.incremental import star_incremental_load
from retailstar.sources import read_delta, table_path
from retailstar.streaming import delta
from retailstar.streaming.star_stream import stream_star_upsert


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split_by_batch(spark, source_dir, target, batches=None):
    """One Parquet file per extract batch in `target`, written in batch order."""
    rows = read_delta(spark, table_path(source_dir, "store_lines_delta"))
    seqs = sorted(r[0] for r in rows.select("batch_seq").distinct().collect())
    os.makedirs(target, exist_ok=True)
    for seq in seqs if batches is None else [s for s in seqs if s in batches]:
        scratch = f"{target}_tmp_{uuid.uuid4().hex}"
        rows.where(F.col("batch_seq") == seq).coalesce(1).write.parquet(scratch)
        part = glob.glob(f"{scratch}/part-*.parquet")[0]
        shutil.move(part, f"{target}/batch-{seq:03d}.parquet")


def _results(spark, processor):
    return [delta.ingested_lines(spark, processor), delta.batch_metrics(spark, processor),
            delta.late_alerts(spark, processor), delta.market_daily(spark, processor),
            delta.customer_activity(spark, processor)]


@pytest.fixture(scope="module")
def one_shot(spark, sf001):
    root = new_folder(spark, "test-stream")
    return delta.run_delta_stream(spark, table_path(sf001, "store_lines_delta"), root)


def test_results_do_not_depend_on_micro_batches(spark, sf001, tmp_path, one_shot):
    src = str(tmp_path / "delta")
    _split_by_batch(spark, sf001, src)
    per_file = delta.run_delta_stream(spark, src, new_folder(spark, "test-stream"),
                                      files_per_trigger=1)
    assert read_table(spark, per_file.lines).select("mb").distinct().count() > 1
    for a, b in zip(_results(spark, one_shot), _results(spark, per_file)):
        _same(a, b)


def test_restart_neither_loses_nor_repeats(spark, sf001, tmp_path, one_shot):
    src = str(tmp_path / "delta")
    root = new_folder(spark, "test-stream")
    _split_by_batch(spark, sf001, src, batches={1, 2})
    delta.run_delta_stream(spark, src, root, files_per_trigger=1)
    _split_by_batch(spark, sf001, src, batches={3, 4, 5, 6})
    resumed = delta.run_delta_stream(spark, src, root, files_per_trigger=2)
    again = delta.run_delta_stream(spark, src, root)
    for a, b, c in zip(_results(spark, one_shot), _results(spark, resumed), _results(spark, again)):
        _same(a, b)
        _same(a, c)


def test_stream_star_equals_batch_incremental_load(spark, sf001):
    _same(stream_star_upsert(spark, sf001), star_incremental_load(spark, sf001))
