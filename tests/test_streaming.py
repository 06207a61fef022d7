from pathlib import Path

import pytest
from hearthcast.sources.batch_tables import BatchTable
from hearthcast.streaming.batches import run_foreach_batch

STREAMED_SOURCE = {
    "stream_feature_panel": "avg_temperature",
    "stream_county_temperature": "avg_temperature",
    "stream_score_monitor": "avg_temperature",
    "stream_climate_assembly": "climate_updates",
    "stream_update_monitor": "climate_updates",
    "stream_price_change": "home_value_updates",
}


def consume_and_stop(stream_df, write_batch, *args, **kwargs):
    """Fail after the second micro-batch is written but before it is committed, forcing a replay."""

    def write_and_interrupt(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped by the test")

    run_foreach_batch(stream_df, write_and_interrupt, *args, **kwargs)


def test_compaction_merges_all_batches_except_latest(spark, out_dir):
    table = BatchTable(spark, out_dir, "year int, id long")
    for batch_id in range(4):
        table.add(spark.range(batch_id).selectExpr("2000 AS year", "id"), batch_id)
    table.compact()
    Path(out_dir, "batch=4").mkdir()
    batch_dirs = {Path(file).parts[-3] for file in table.read().inputFiles()}
    assert batch_dirs == {"batch=through-2", "batch=3"}
    assert (table.read().count(), table.read(before=3).count()) == (6, 3)
