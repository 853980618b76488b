"""Tests for the disk and memory usage of the corpus operators. Token ids are synthetic random bytes."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import slice_batches
from ledgerloom.llm.packing import pack_chunks
from ledgerloom.operators.frames import from_rows
from tests.support import collect_sorted_rows


def test_packing_stores_at_most_two_copies_of_chunks_on_disk(
    spark, settings, tmp_path, monkeypatch
):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": tmp_path,
        }
    )
    rows = [(i, i % 10 + 1, np.random.default_rng(i).bytes(20_000)) for i in range(200)]
    disk_usage_bytes = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        original_write(writer, path)
        disk_usage_bytes.append(
            sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    monkeypatch.setattr("ledgerloom.llm.packing.BYTES_PER_PASS", 2**21, raising=False)
    packed = pack_chunks(
        from_rows(spark, rows, "place int, length int, ids binary"), 11
    )
    assert collect_sorted_rows(packed.select("piece.*")) == rows
    assert collect_sorted_rows(
        packed.groupBy("sequence_id").agg(F.sum("piece.length"))
    ) == [(sequence_id, 11) for sequence_id in range(100)]
    assert max(disk_usage_bytes) < 2.5 * 200 * 20_000


def test_worker_releases_unused_memory_before_and_after_task(monkeypatch):
    memory_pool = Mock()
    monkeypatch.setattr(pa, "system_memory_pool", lambda: memory_pool)
    assert len(list(slice_batches([pa.record_batch({"text": ["one"]})], "text"))) == 1
    assert memory_pool.release_unused.call_count == 2
