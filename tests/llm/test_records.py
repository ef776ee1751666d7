"""Test that a worker consumes all input before yielding results, regardless of output size."""

import pyarrow as pa
import pytest

from planremit.llm import records


@pytest.mark.parametrize("held_bytes", [100, 1 << 20])
def test_buffers_results_until_input_is_exhausted(monkeypatch, held_bytes):
    monkeypatch.setattr(records, "HELD_BYTES", held_bytes)
    batches = [
        pa.record_batch({"id": pa.array(range(size), pa.int64())})
        for size in (3, 0, 500)
    ]
    batch_iter = iter(batches)
    results = records.buffer_batches(batch_iter)
    first = next(results)
    assert list(batch_iter) == []
    assert [first, *results] == batches


def test_empty_input_yields_no_batches():
    assert list(records.buffer_batches(iter([]))) == []
