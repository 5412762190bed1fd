"""Streaming jobs: restarts from the checkpoint, late bars, out-of-order downloads."""

from __future__ import annotations

import datetime as dt
import os

from quotebook.operators import movers as M
from quotebook.operators import volume as V
from quotebook.operators.loads import latest_bars
from quotebook.plans import pipelines
from quotebook.schema import BAR_LOADS_SCHEMA, BARS_SCHEMA, PRICE_PAYLOADS_SCHEMA
from quotebook.streaming import ingest, top_rows
from quotebook.streaming.aggregates import start_running_aggregate
from quotebook.streaming.sources import read_csv_files_stream, read_parquet_stream
from tests.compare import assert_same_rows


def D(day):
    return dt.date(2024, 1, day)


WAVE_1 = [
    ("AAA", D(2), 10.0, 11.0, 9.0, 11.0, 100),
    ("BBB", D(2), 10.0, 11.0, 9.0, 9.0, 300),
    ("AAA", D(3), 10.0, 11.0, 9.0, 10.5, 200),
]
# Arrives later: a better mover and a bigger volume for a past day, a repeat, a NULL.
WAVE_2 = [
    ("CCC", D(2), 10.0, 14.0, 9.0, 13.0, 300),
    ("AAA", D(3), 10.0, 11.0, 9.0, 10.5, 200),
    ("BBB", D(3), None, 11.0, 9.0, 10.0, None),
]


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _run_in_two_waves(spark, scratch, waves, schema, start):
    landing = f"{scratch}/landing"
    for rows in waves:
        _land(spark, rows, schema, landing)
        start(read_parquet_stream(spark, landing, schema, max_files_per_trigger=1)).awaitTermination()


def test_running_average_survives_restart(spark, scratch):
    def start(stream):
        return start_running_aggregate(stream, V.average_volume, f"{scratch}/ck", f"{scratch}/out")

    _run_in_two_waves(spark, scratch, [WAVE_1, WAVE_2], BARS_SCHEMA, start)
    # A restart with nothing new must not count anything twice.
    start(read_parquet_stream(spark, f"{scratch}/landing", BARS_SCHEMA)).awaitTermination()
    expected = V.average_volume(spark.createDataFrame(WAVE_1 + WAVE_2, BARS_SCHEMA)).collect()
    assert_same_rows(spark.read.parquet(f"{scratch}/out").collect(), expected, "avg")


def test_daily_top_movers_take_late_bars(spark, scratch):
    def start(stream):
        return top_rows.start_daily_top_movers(stream, f"{scratch}/ck", f"{scratch}/state", f"{scratch}/out")

    _run_in_two_waves(spark, scratch, [WAVE_1, WAVE_2], BARS_SCHEMA, start)
    expected = M.daily_top_movers(spark.createDataFrame(WAVE_1 + WAVE_2, BARS_SCHEMA)).collect()
    got = spark.read.parquet(f"{scratch}/out").collect()
    assert_same_rows(got, expected, "movers")
    assert any(r["max_stock"] == "CCC" for r in got)
    assert sum(1 for r in got if r["trade_date"] == D(3)) == 4


def test_daily_most_traded_keeps_ties(spark, scratch):
    def start(stream):
        return top_rows.start_daily_most_traded(stream, f"{scratch}/ck", f"{scratch}/state", f"{scratch}/out")

    _run_in_two_waves(spark, scratch, [WAVE_1, WAVE_2], BARS_SCHEMA, start)
    expected = V.daily_most_traded(spark.createDataFrame(WAVE_1 + WAVE_2, BARS_SCHEMA)).collect()
    assert_same_rows(spark.read.parquet(f"{scratch}/out").collect(), expected, "traded")


def test_upsert_stream_ignores_older_late_downloads(spark, scratch):
    new = [(2, "AAA", D(2), 2.0, 2.0, 2.0, 2.0, 20, dt.datetime(2024, 1, 5))]
    old = [(1, "AAA", D(2), 1.0, 1.0, 1.0, 1.0, 10, dt.datetime(2024, 1, 3)),
           (1, "AAA", D(1), 1.0, 1.0, 1.0, 1.0, 10, dt.datetime(2024, 1, 3))]

    def start(stream):
        return ingest.start_upsert_latest_bars(stream, f"{scratch}/ck", f"{scratch}/bars")

    _run_in_two_waves(spark, scratch, [new, old], BAR_LOADS_SCHEMA, start)
    expected = latest_bars(spark.createDataFrame(new + old, BAR_LOADS_SCHEMA)).collect()
    assert_same_rows(pipelines.read_latest_bars(spark, f"{scratch}/bars").collect(), expected, "upsert")


def test_payload_ingest_latest_wins_whatever_the_order(spark, scratch):
    # Made-up responses: the newer one arrives first, an older one and an error later.
    body_new = '{"historical prices": [{"Date": "2024-01-02T00:00:00", "Open": 2.0, "Volume": 5}]}'
    body_old = '{"historical prices": [{"Date": "2024-01-01T00:00:00", "Open": 1.0, "Volume": 4}]}'
    newer = [(2, "AAA", 5, dt.datetime(2024, 2, 1), 200, body_new)]
    later = [(1, "AAA", 5, dt.datetime(2024, 1, 1), 200, body_old),
             (3, "BBB", 5, dt.datetime(2024, 1, 1), 429, '{"message": "quota"}'),
             (2, "AAA", 5, dt.datetime(2024, 2, 1), 200, body_new)]

    def start(stream):
        return ingest.start_payload_ingest(stream, f"{scratch}/ck", f"{scratch}/t")

    _run_in_two_waves(spark, scratch, [newer, later], PRICE_PAYLOADS_SCHEMA, start)
    got = ingest.read_ingested_bars(spark, f"{scratch}/t").collect()
    assert [(r["stock_name"], r["trade_date"], r["open"], r["payload_id"]) for r in got] == [
        ("AAA", D(2), 2.0, 2)
    ]
    assert [r["payload_id"] for r in ingest.read_ingest_quarantine(spark, f"{scratch}/t").collect()] == [3]


def test_file_ingest_once_per_file(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)

    def put(name, lines):
        with open(os.path.join(landing, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")

    def run():
        stream = read_csv_files_stream(spark, landing, max_files_per_trigger=1)
        ingest.start_symbol_file_ingest(stream, f"{scratch}/ck", f"{scratch}/t").awaitTermination()

    put("AAA.csv", [",Date,Open,High,Low,Close,Volume", "0,2024-01-02,1,2,0.5,1.5,10"])
    run()
    put("B.B.csv", [",Date,Open,Low,High,Close,Volume", "0,2024-01-02,1,0.5,2,1.5,10.0"])
    put("BAD.csv", [",Date,Open", "0,2024-01-02,1"])
    run()
    run()
    bars, rejected = ingest.read_file_ingest(spark, f"{scratch}/t")
    assert_same_rows(
        bars.collect(),
        [("AAA", D(2), 1.0, 2.0, 0.5, 1.5, 10), ("B.B", D(2), 1.0, 2.0, 0.5, 1.5, 10)],
        "files",
    )
    assert [r["file_name"] for r in rejected.collect()] == ["BAD.csv"]


def test_file_ingest_reads_files_once_for_all_outputs(spark, scratch, monkeypatch):
    """A batch keeps its lines for all its outputs, and lets go of them at its end."""
    lines_read, was_kept, bars_from_lines = [], [], ingest.bars_from_lines

    def watched(lines):
        lines_read.append(lines)
        was_kept.append(lines.storageLevel.useMemory)
        return bars_from_lines(lines)

    monkeypatch.setattr(ingest, "bars_from_lines", watched)
    os.makedirs(f"{scratch}/landing")
    with open(f"{scratch}/landing/AAA.csv", "w", encoding="utf-8") as fh:
        fh.write(",Date,Open,High,Low,Close,Volume\n0,2024-01-02,1,2,0.5,1.5,10\n")
    stream = read_csv_files_stream(spark, f"{scratch}/landing")
    ingest.start_symbol_file_ingest(stream, f"{scratch}/ck", f"{scratch}/t").awaitTermination()
    assert was_kept == [True] and not lines_read[0].storageLevel.useMemory


def _forget_last_commit(checkpoint):
    """Make the next start replay the last batch, as after a crash before its commit."""
    commits = sorted((int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit()))
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    checksum = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(checksum):
        os.remove(checksum)
    return commits[-1]


def test_replayed_batches_change_nothing(spark, scratch):
    rows = WAVE_1 + WAVE_2
    expected_movers = M.daily_top_movers(spark.createDataFrame(rows, BARS_SCHEMA)).collect()
    loads = [(i, "AAA", D(1 + i % 3), float(i), float(i), float(i), float(i), i, dt.datetime(2024, 1, 5, 0, i))
             for i in range(1, 7)]
    expected_bars = latest_bars(spark.createDataFrame(loads, BAR_LOADS_SCHEMA)).collect()

    def movers(stream):
        return top_rows.start_daily_top_movers(stream, f"{scratch}/m/ck", f"{scratch}/m/state", f"{scratch}/m/out")

    def upsert(stream):
        return ingest.start_upsert_latest_bars(stream, f"{scratch}/u/ck", f"{scratch}/u/bars")

    for name, data, schema, start in [("m", [WAVE_1, WAVE_2], BARS_SCHEMA, movers),
                                      ("u", [loads[:3], loads[3:]], BAR_LOADS_SCHEMA, upsert)]:
        landing = f"{scratch}/{name}/landing"
        for wave in data:
            _land(spark, wave, schema, landing)
            start(read_parquet_stream(spark, landing, schema, max_files_per_trigger=1)).awaitTermination()
        replayed = _forget_last_commit(f"{scratch}/{name}/ck")
        assert replayed >= 1
        start(read_parquet_stream(spark, landing, schema, max_files_per_trigger=1)).awaitTermination()
        assert os.path.exists(f"{scratch}/{name}/ck/commits/{replayed}")

    assert_same_rows(spark.read.parquet(f"{scratch}/m/out").collect(), expected_movers, "movers replay")
    assert_same_rows(pipelines.read_latest_bars(spark, f"{scratch}/u/bars").collect(), expected_bars, "upsert replay")


def test_replayed_ingest_batches_change_nothing(spark, scratch):
    # Made-up responses for the test.
    body = '{"historical prices": [{"Date": "2024-01-02T00:00:00", "Open": %s, "Volume": 5}]}'
    waves = [
        [(1, "AAA", 5, dt.datetime(2024, 1, 1), 200, body % "1.0")],
        [(2, "AAA", 5, dt.datetime(2024, 2, 1), 200, body % "2.0"), (3, "BBB", 5, dt.datetime(2024, 1, 1), 500, "<html>")],
    ]
    landing = f"{scratch}/p/landing"

    def payloads():
        stream = read_parquet_stream(spark, landing, PRICE_PAYLOADS_SCHEMA, max_files_per_trigger=1)
        ingest.start_payload_ingest(stream, f"{scratch}/p/ck", f"{scratch}/p/t").awaitTermination()

    for wave in waves:
        _land(spark, wave, PRICE_PAYLOADS_SCHEMA, landing)
        payloads()
    _forget_last_commit(f"{scratch}/p/ck")
    payloads()
    got = [(r["stock_name"], r["open"], r["payload_id"]) for r in ingest.read_ingested_bars(spark, f"{scratch}/p/t").collect()]
    assert got == [("AAA", 2.0, 2)]
    assert [r["payload_id"] for r in ingest.read_ingest_quarantine(spark, f"{scratch}/p/t").collect()] == [3]

    files = f"{scratch}/f/landing"
    os.makedirs(files)

    def csv_files():
        stream = read_csv_files_stream(spark, files, max_files_per_trigger=1)
        ingest.start_symbol_file_ingest(stream, f"{scratch}/f/ck", f"{scratch}/f/t").awaitTermination()

    for name in ("AAA.csv", "BBB.csv"):
        with open(os.path.join(files, name), "w", encoding="utf-8") as fh:
            fh.write(",Date,Open,High,Low,Close,Volume\n0,2024-01-02,1,2,0.5,1.5,10\n")
        csv_files()
    _forget_last_commit(f"{scratch}/f/ck")
    csv_files()
    bars, _rejected = ingest.read_file_ingest(spark, f"{scratch}/f/t")
    assert sorted(r["stock_name"] for r in bars.collect()) == ["AAA", "BBB"]


def test_replayed_running_aggregate_changes_nothing(spark, scratch):
    def start(stream):
        return start_running_aggregate(stream, V.volume_stddev, f"{scratch}/ck", f"{scratch}/out")

    _run_in_two_waves(spark, scratch, [WAVE_1, WAVE_2], BARS_SCHEMA, start)
    _forget_last_commit(f"{scratch}/ck")
    start(read_parquet_stream(spark, f"{scratch}/landing", BARS_SCHEMA, max_files_per_trigger=1)).awaitTermination()
    expected = V.volume_stddev(spark.createDataFrame(WAVE_1 + WAVE_2, BARS_SCHEMA)).collect()
    assert_same_rows(spark.read.parquet(f"{scratch}/out").collect(), expected, "stddev replay")


def test_new_checkpoints_lose_and_repeat_nothing(spark, scratch):
    """Two checkpoints in turn, two batches each, over one target."""
    # Made-up downloads, responses and files for the test.
    body = '{"historical prices": [{"Date": "2024-01-02T00:00:00", "Open": %s, "Volume": 5}]}'
    loads = [(i, s, D(2), float(i), 1.0, 1.0, 1.0, i, dt.datetime(2024, 1, 5, 0, i)) for i, s in enumerate("ABCD", 1)]
    payloads = [(i, s, 5, dt.datetime(2024, 1, i), 200, body % i) for i, s in enumerate("ABCA", 1)]
    files = f"{scratch}/files"
    os.makedirs(files)
    for checkpoint in range(2):
        for batch in range(2):
            i = 2 * checkpoint + batch
            _land(spark, [loads[i]], BAR_LOADS_SCHEMA, f"{scratch}/loads{checkpoint}")
            stream = read_parquet_stream(spark, f"{scratch}/loads{checkpoint}", BAR_LOADS_SCHEMA)
            ingest.start_upsert_latest_bars(stream, f"{scratch}/l{checkpoint}", f"{scratch}/bars").awaitTermination()
            _land(spark, [payloads[i]], PRICE_PAYLOADS_SCHEMA, f"{scratch}/payloads")
            stream = read_parquet_stream(spark, f"{scratch}/payloads", PRICE_PAYLOADS_SCHEMA)
            ingest.start_payload_ingest(stream, f"{scratch}/p{checkpoint}", f"{scratch}/responses").awaitTermination()
            with open(os.path.join(files, f"{'ABCD'[i]}.csv"), "w", encoding="utf-8") as fh:
                fh.write(",Date,Open,High,Low,Close,Volume\n0,2024-01-02,1,2,0.5,1.5,10\n")
            stream = read_csv_files_stream(spark, files)
            ingest.start_symbol_file_ingest(stream, f"{scratch}/f{checkpoint}", f"{scratch}/t").awaitTermination()
    assert sorted(r["stock_name"] for r in pipelines.read_latest_bars(spark, f"{scratch}/bars").collect()) == list("ABCD")
    current = ingest.read_ingested_bars(spark, f"{scratch}/responses").collect()
    assert sorted((r["stock_name"], r["open"]) for r in current) == [("A", 4.0), ("B", 2.0), ("C", 3.0)]
    assert sorted(r["stock_name"] for r in ingest.read_file_ingest(spark, f"{scratch}/t")[0].collect()) == list("ABCD")


def test_compacted_responses_stay_current(spark, scratch):
    """The same bars after compaction, and the stream goes on in the new folder."""
    # Made-up responses for the test.
    body = '{"historical prices": [{"Date": "2024-01-02T00:00:00", "Open": %s, "Volume": 5}]}'

    def ingest_one(i, symbol, text, target):
        _land(spark, [(i, symbol, 5, dt.datetime(2024, 1, i), 200, text)], PRICE_PAYLOADS_SCHEMA, f"{scratch}/landing")
        stream = read_parquet_stream(spark, f"{scratch}/landing", PRICE_PAYLOADS_SCHEMA)
        ingest.start_payload_ingest(stream, f"{scratch}/checkpoint", target).awaitTermination()

    def opens(target):
        return sorted((r["stock_name"], r["open"]) for r in ingest.read_ingested_bars(spark, target).collect())

    old, new = f"{scratch}/old", f"{scratch}/new"
    for i, (symbol, text) in enumerate([("A", body % 1), ("B", body % 2), ("A", body % 3), ("C", "<html>")], 1):
        ingest_one(i, symbol, text, old)
    ingest.compact_payload_ingest(spark, old, new)
    assert opens(new) == opens(old) == [("A", 3.0), ("B", 2.0)]
    ingest_one(5, "B", body % 5, new)
    assert opens(new) == [("A", 3.0), ("B", 5.0)]
    assert [r["payload_id"] for r in ingest.read_ingest_quarantine(spark, new).collect()] == [4]
