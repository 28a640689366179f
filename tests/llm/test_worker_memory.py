"""Tests for memory retained by Python workers between tasks."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tests.support import values
from tillcast.llm import tasks
from tillcast.llm.texts import rolling_hashes


def test_workers_use_system_allocator_for_arrow(spark):
    def get_pool_backend(batches):
        for _ in batches:
            yield pa.record_batch({"pool": [pa.default_memory_pool().backend_name]})

    assert values(
        tasks.map_batches(spark.range(1), get_pool_backend, "pool string"), "pool"
    ) == ["system"]


def test_rolling_hashes_do_not_retain_input_sized_buffers():
    symbols = np.ones(3_000_001, np.uint8)
    (expected,) = rolling_hashes(symbols[:5], 5)
    tracemalloc.start()
    try:
        last_hash = rolling_hashes(symbols, 5)[-1]
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert last_hash == expected and retained_bytes < len(symbols)
