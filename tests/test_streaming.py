"""Streams must end with the batch result, however rows arrive and wherever a run is stopped."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from holdfast.queries import customers_sql, drift_sql, quality_sql, serving_sql
from holdfast.settings import Settings, StreamSettings
from holdfast.sources.commits import AppendTable
from holdfast.sources.registry import Registry
from holdfast.streaming import exports, production, risk, tables, traffic
from tests.comparing import assert_same_rows, run_sql
from tests.samples import read_rows, write_rows

STREAMS = [
    (
        exports.prepare_deliveries,
        "lines",
        "export_lines",
        customers_sql.STREAM_PREPARE_EXPORTS,
    ),
    (
        traffic.score_arrivals,
        "requests",
        "score_requests",
        serving_sql.STREAM_SCORE_REQUESTS,
    ),
    (
        traffic.count_rejections,
        "requests",
        "score_requests",
        serving_sql.STREAM_REJECTION_RATES,
    ),
    (risk.count_risks, "log", "prediction_log", serving_sql.STREAM_RISK_COUNTS),
    (risk.track_customers, "log", "prediction_log", serving_sql.STREAM_LATEST_RISK),
    (production.count_missing, "live", "live_set", quality_sql.STREAM_MISSING_VALUES),
    (production.watch_drift, "live", "live_set", drift_sql.STREAM_DRIFT_MONITOR),
]


@pytest.mark.parametrize(
    ("job", "option", "table", "sql"),
    STREAMS,
    ids=[job.__name__ for job, *_ in STREAMS],
)
def test_stream_survives_a_stop_and_late_repeated_rows(
    spark, small, tmp_path, out, monkeypatch, job, option, table, sql
):
    rows = read_rows(small, table)
    inbox = tmp_path / "inbox"
    options = {option: str(inbox), "out": out} | {
        traffic.score_arrivals: {"data": small, "registry": Registry(spark, small)},
        production.watch_drift: {"reference": f"{small}/train_set.parquet"},
    }.get(job, {})
    monkeypatch.setattr(tables, "COMMITS_PER_COMPACTION", 1)
    commit = AppendTable.commit

    def commit_and_stop(*arguments):
        commit(*arguments)
        raise RuntimeError("stopped between the table's commit and the stream's")

    write_rows(inbox / "first.parquet", table, rows[::2])
    with monkeypatch.context() as stopping, pytest.raises(StreamingQueryException):
        stopping.setattr(AppendTable, "commit", commit_and_stop)
        job(spark, **options)
    write_rows(inbox / "late.parquet", table, rows[1::2] + rows[::6])
    expected = run_sql(sql, small)
    assert_same_rows(
        job(spark, **options).table.select(expected.column_names), expected
    )


def test_running_stream_takes_up_files_as_they_land(
    spark, small, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(tables, "COMMITS_PER_COMPACTION", 2)
    rows = read_rows(small, "prediction_log")
    inbox = tmp_path / "inbox"
    settings = Settings(
        streams=StreamSettings(max_files_per_batch=1, interval_seconds=1)
    )
    inbox.mkdir()
    with ThreadPoolExecutor() as pool:
        running = pool.submit(risk.count_risks, spark, str(inbox), out, settings)
        while not spark.streams.active and not running.done():
            time.sleep(0.1)
        (stream,) = spark.streams.active
        try:
            for part in range(4):
                written = write_rows(
                    tmp_path / "next.parquet", "prediction_log", rows[part::3]
                )
                Path(written).rename(inbox / f"{part}.parquet")
            stream.processAllAvailable()
        finally:
            stream.stop()
    assert_same_rows(
        running.result().table, run_sql(serving_sql.STREAM_RISK_COUNTS, small)
    )


def test_only_the_parts_that_grow_are_read_and_compacted(spark, out, monkeypatch):
    monkeypatch.setattr(tables, "COMMITS_PER_COMPACTION", 2)
    table = tables.StreamTable(spark, out, "int(id DIV 100)")
    table.add(spark.range(5), 0)
    for number in (1, 2, 2, 3):
        table.add(spark.range(100 + number, 101 + number), number)

    def commits_read(part: int) -> set[int]:
        return {
            int(path.split("/")[-2][-4:])
            for path in table.read_parts([part], 3).inputFiles()
        }

    assert (commits_read(0), commits_read(1)) == ({0}, {3})
    assert sorted(row.id for row in table.read().collect()) == [
        0,
        1,
        2,
        3,
        4,
        101,
        102,
        103,
    ]
    assert table.read_parts([1, 7], 1).collect() == [(101,)]
