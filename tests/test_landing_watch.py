"""The landing watch: one ingest per landing, also when a batch runs again."""

import datetime as dt

from lakecurate.streaming.jobs import LAKE_FILES_SCHEMA, watch_landings


def listing(spark, folder):
    spark.createDataFrame([("raw/2025-05-01/s000/venda.json", 10, dt.datetime(2025, 5, 1))], LAKE_FILES_SCHEMA) \
        .coalesce(1).write.parquet(folder)
    return folder


def test_a_batch_that_runs_again_starts_no_second_ingest(spark, tmp_path):
    source, started = listing(spark, f"{tmp_path}/files"), []

    def watch():
        return watch_landings(spark, source, f"{tmp_path}/out", f"{tmp_path}/triggers", f"{tmp_path}/checkpoint",
                              on_landing=lambda batch, batch_id: started.append(batch_id))

    assert watch().count() == 1 and started == [0]
    for commit in (tmp_path / "checkpoint" / "commits").glob("*0*"):  # as if the stream had stopped before its commit
        commit.unlink()
    assert watch().count() == 1 and started == [0]


def test_a_continuous_watch_returns_its_query(spark, tmp_path):
    query = watch_landings(spark, listing(spark, f"{tmp_path}/files"), f"{tmp_path}/out", f"{tmp_path}/triggers",
                           f"{tmp_path}/checkpoint", available_now=False)
    try:
        assert query.isActive
        query.processAllAvailable()
        assert spark.read.parquet(f"{tmp_path}/out").count() == 1
    finally:
        query.stop()
