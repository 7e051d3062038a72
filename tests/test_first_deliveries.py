from __future__ import annotations

import os
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from repotide.sinks.dataset import Dataset
from repotide.sources.tables import read_stream
from repotide.streaming.first_deliveries import FirstDeliveryDeduplicator
from repotide.streaming.runner import RunMode, RunOptions, run_job
from tests.support.compare import collect_sorted_rows

SCHEMA = "key string, record_id bigint, arrived_at timestamp"


def test_reverse_order_backlog_is_published_in_bounded_batches(spark, tmp_path):
    source_dir = tmp_path / "source"
    state_dir = tmp_path / "state"
    source_dir.mkdir()
    output = Dataset(spark, str(tmp_path / "output"), SCHEMA)

    def write_source_file(
        file_number: int, *deliveries: tuple[str | None, int]
    ) -> None:
        rows = [
            {
                "key": key,
                "record_id": seconds,
                "arrived_at": datetime.fromtimestamp(seconds, UTC),
            }
            for key, seconds in deliveries
        ]
        path = source_dir / f"{file_number}.parquet"
        pq.write_table(pa.Table.from_pylist(rows), path)
        os.utime(path, (file_number, file_number))

    def run_and_collect_batches() -> list[list[tuple]]:
        stream_df = read_stream(spark, str(source_dir), SCHEMA, files_per_batch=1)
        deduplicator = FirstDeliveryDeduplicator(
            stream_df, ["key"], output.append, str(state_dir)
        )
        options = RunOptions(RunMode.CATCH_UP, restarts=0)
        run_job([[deduplicator.intake]], str(state_dir), options, deduplicator.advance)
        return [
            collect_sorted_rows(output.read([batch]), "key", "record_id")
            for batch in output.batches()
        ]

    write_source_file(1, ("a", 30), ("a", 31), ("b", 5), ("b", 5), (None, 32))
    write_source_file(2, ("a", 20), ("b", 21), ("c", 22))
    write_source_file(3, ("a", 10), ("c", 11), ("d", 12), (None, 13))
    expected_batches = [
        [(None, 32), ("a", 10), ("b", 5)],
        [("c", 11)],
        [(None, 13), ("d", 12)],
    ]
    assert run_and_collect_batches() == expected_batches
    assert not list((state_dir / "held").iterdir())

    write_source_file(4, ("a", 1), ("d", 40), ("e", 41))
    assert run_and_collect_batches() == [*expected_batches, [("e", 41)]]
