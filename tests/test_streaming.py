"""Streaming jobs on small file streams: batches, restarts, crashes and late rows."""

import datetime as dt
import io
import os

import pandas as pd
import pytest

from zonepulse.sources.lines import read_lines
from zonepulse.streaming import pipelines
from zonepulse.streaming.tables import KeyedDemandTable, RunningTotalsTable

UTC = dt.timezone.utc
ONCE = {"availableNow": True}
T0 = 1_700_000_000  # seconds; a multiple of 10, so each file below is its own batch

BATCH_FILES = [
    "downtown,airport,downtown\nsuburb\n",
    "downtown\n",
    "",
    "airport,airport,station\n",
]
FINAL_TABLE = {"downtown": (1, 1), "airport": (2, 3), "suburb": (1, 0), "station": (1, 3)}


def write_text_files(folder, contents, first=0):
    os.makedirs(folder, exist_ok=True)
    for i, text in enumerate(contents, start=first):
        path = os.path.join(folder, f"batch-{i:03d}.txt")
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
        os.utime(path, (T0 + 10 * i + 1, T0 + 10 * i + 1))


def final_table(spark, table):
    origin = dt.datetime.fromtimestamp(T0, UTC).replace(tzinfo=None)
    return {r.location: (r.demand_count, int((r.batch_start - origin).total_seconds()) // 10)
            for r in table.read(spark).collect()}


def run_lines_to_store(spark, src, run, raise_once_after=None):
    lines = read_lines(spark, src, max_files_per_trigger=1, arrival="file")
    sinks_table = KeyedDemandTable(f"{run}/table")
    sinks = [sinks_table]
    if raise_once_after is not None:
        marker = f"{run}/raised"

        def fail_once(counts, seq):
            if seq == raise_once_after and not os.path.exists(marker):
                open(marker, "w").close()
                raise RuntimeError("simulated failure after the table write")
        sinks.append(fail_once)
    query = pipelines.stream_batch_demand(pipelines.line_requests(lines), "received_at", sinks,
                                          f"{run}/checkpoint", trigger=ONCE)
    query.awaitTermination()
    return sinks_table


def test_latest_count_not_sum_and_quiet_location_keeps_row(spark, scratch):
    write_text_files(f"{scratch}/src", BATCH_FILES)
    table = run_lines_to_store(spark, f"{scratch}/src", scratch)
    assert final_table(spark, table) == FINAL_TABLE


def test_restart_from_checkpoint_gives_same_table(spark, scratch):
    src = f"{scratch}/src"
    write_text_files(src, BATCH_FILES[:2])
    run_lines_to_store(spark, src, scratch)
    write_text_files(src, BATCH_FILES[2:], first=2)
    table = run_lines_to_store(spark, src, scratch)
    assert final_table(spark, table) == FINAL_TABLE


def test_failed_batch_is_replayed_without_double_count(spark, scratch):
    write_text_files(f"{scratch}/src", BATCH_FILES)
    with pytest.raises(Exception):
        run_lines_to_store(spark, f"{scratch}/src", scratch, raise_once_after=2)
    table = run_lines_to_store(spark, f"{scratch}/src", scratch, raise_once_after=2)
    assert final_table(spark, table) == FINAL_TABLE


def test_console_prints_each_batch_under_its_header(spark, scratch):
    write_text_files(f"{scratch}/src", BATCH_FILES)
    lines = read_lines(spark, f"{scratch}/src", max_files_per_trigger=1, arrival="file")
    out = io.StringIO()
    query, report = pipelines.lines_to_console(lines, f"{scratch}/cp", out, f"{scratch}/report",
                                               lateness_ms=0, trigger=ONCE)
    query.awaitTermination()
    report.finish(spark)
    text = out.getvalue()
    rule = "-" * 43
    assert (f"{rule}\nTime: {(T0 + 10) * 1000} ms\n{rule}\n"
            "Location: downtown - Demand Count: 2\n"
            "Location: airport - Demand Count: 1\n"
            "Location: suburb - Demand Count: 1\n\n") in text
    assert f"Time: {(T0 + 40) * 1000} ms" in text
    assert f"Time: {(T0 + 30) * 1000} ms" not in text
    rows = {(r.rank, r.location) for r in report.table(spark).collect()}
    assert (1, "downtown") in rows and (1, "airport") in rows


INT_COLUMNS = {"partition": "int32", "timestampType": "int32"}


def _frame(rows, cols):
    frame = pd.DataFrame(rows, columns=cols)
    return frame.astype({c: t for c, t in INT_COLUMNS.items() if c in cols})


def _write_parquet_files(folder, files, schema_cols, first=0):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(files, start=first):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        _frame(rows, schema_cols).to_parquet(path, index=False, coerce_timestamps="us")
        os.utime(path, (T0 + i, T0 + i))


def at(seconds):
    return pd.Timestamp(dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=seconds))


WINDOW_FILES = [
    [(at(0), "downtown"), (at(9.999999), "downtown"), (at(10), "downtown"), (at(12), "airport")],
    [(at(45), "airport")],
    [(at(46), "station")],
    [(at(5), "suburb")],
]


def test_window_edges_and_late_rows_in_stream(spark, scratch):
    _write_parquet_files(f"{scratch}/src", WINDOW_FILES, ["requested_at", "location"])
    stream = (spark.readStream.schema("requested_at TIMESTAMP, location STRING")
              .option("maxFilesPerTrigger", "1").parquet(f"{scratch}/src"))
    q = pipelines.windowed_demand_stream(stream, "requested_at", f"{scratch}/cp",
                                         f"{scratch}/windows", trigger=ONCE)
    q.awaitTermination()
    got = {(r.window_start.second, r.location): r.demand_count
           for r in spark.read.parquet(f"{scratch}/windows").collect()}
    assert got == {(0, "downtown"): 2, (10, "downtown"): 1, (10, "airport"): 1}

    pipelines.late_rows(stream, "requested_at", f"{scratch}/cp2", f"{scratch}/split",
                        trigger=ONCE).awaitTermination()
    late = spark.read.parquet(f"{scratch}/split/late").collect()
    assert [(r.location, r.behind_seconds) for r in late] == [("suburb", 31.0)]


# Made-up requests: when the fourth file comes, windows that ended by 00:00:36 are over.
EDGE_FILES = [
    [(at(0), "a")],
    [(at(45), "b"), (None, "no time")],
    [(at(46), "c")],
    [(at(31), "d"), (at(5), "e"), (at(29.999999), "f"), (at(30), "g")],
    [(at(100), "h")],
]


@pytest.mark.parametrize("restart", [False, True])
def test_every_request_is_counted_in_its_window_or_set_apart(spark, scratch, restart):
    def run():
        stream = (spark.readStream.schema("requested_at TIMESTAMP, location STRING")
                  .option("maxFilesPerTrigger", "1").parquet(f"{scratch}/src"))
        pipelines.late_rows(stream, "requested_at", f"{scratch}/cp", f"{scratch}/split",
                            trigger=ONCE).awaitTermination()

    columns = ["requested_at", "location"]
    _write_parquet_files(f"{scratch}/src", EDGE_FILES[:3] if restart else EDGE_FILES, columns)
    run()
    if restart:
        _write_parquet_files(f"{scratch}/src", EDGE_FILES[3:], columns, first=3)
        run()
    late = {r.location for r in spark.read.parquet(f"{scratch}/split/late").collect()}
    counted = {r.location: r.demand_count
               for r in spark.read.parquet(f"{scratch}/split/windows").collect()}
    assert late == {"e", "f"} and counted == dict.fromkeys("abcdgh", 1)


def record(offset, seconds, name=b"downtown"):
    return (None, name, "t", 0, offset, at(seconds), 0)


RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def test_records_count_however_late_and_batches_print_once(spark, scratch):
    from zonepulse.sources.tables import SCHEMAS
    src = f"{scratch}/src"
    # Made-up records: the third file brings one that is a day late and one for a known batch.
    files = [[record(0, 90_000), record(1, 90_001)], [record(2, 95_000, b"airport")],
             [record(3, 5), record(4, 90_002), record(5, 95_001, b"airport")]]
    out = io.StringIO()

    def run():
        stream = (spark.readStream.schema(SCHEMAS["ride_messages"])
                  .option("maxFilesPerTrigger", "1").parquet(src))
        query, report, table = pipelines.messages_to_store(
            stream, f"{scratch}/table", f"{scratch}/cp", out, f"{scratch}/report", trigger=ONCE)
        query.awaitTermination()
        report.finish(spark)
        return {r.location: r.demand_count for r in table.read(spark).collect()}

    _write_parquet_files(src, files[:2], RECORD_COLUMNS)
    assert run() == {"downtown": 2, "airport": 1}
    printed = out.getvalue()
    assert printed.count("Time: ") == 2
    assert run() == {"downtown": 2, "airport": 1} and out.getvalue() == printed
    _write_parquet_files(src, files[2:], RECORD_COLUMNS, first=2)
    assert run() == {"downtown": 3, "airport": 2}
    # The late records print their batches anew, with the counts that the table has.
    assert [line for line in out.getvalue()[len(printed):].split("\n") if line[:1] == "L"] == [
        "Location: downtown - Demand Count: 1", "Location: downtown - Demand Count: 3",
        "Location: airport - Demand Count: 2"]
    parts = spark.read.parquet(f"{scratch}/report/counts")
    assert parts.selectExpr("sum(demand_count)").first()[0] == 6


def test_late_records_are_printed_as_corrections(spark, scratch):
    from zonepulse.sources.tables import SCHEMAS
    src = f"{scratch}/src"
    # Made-up records: the later files bring one for a printed batch and one for a batch never seen.
    files = [[record(0, 90_000)], [record(1, 95_000), record(2, 96_000)],
             [record(3, 90_001)], [record(4, 5, b"airport")], [record(5, 96_001)]]
    out = io.StringIO()

    def run():
        stream = (spark.readStream.schema(SCHEMAS["ride_messages"])
                  .option("maxFilesPerTrigger", "1").parquet(src))
        query, report = pipelines.messages_to_console(
            stream, f"{scratch}/cp", out, f"{scratch}/report", lateness_ms=0, trigger=ONCE)
        query.awaitTermination()
        before = out.getvalue()
        report.finish(spark)
        rows = report.table(spark).orderBy("batch_start").collect()
        return before, [(r.location, r.demand_count) for r in rows]

    def blocks(text):
        return [line for line in text.split("\n") if line.startswith("Location")]

    _write_parquet_files(src, files[:4], RECORD_COLUMNS)
    line = "Location: downtown - Demand Count: "
    before, rows = run()
    assert blocks(before) == [line + "1", line + "1", line + "2", "Location: airport - Demand Count: 1"]
    assert rows == [("airport", 1), ("downtown", 2), ("downtown", 1), ("downtown", 1)]
    printed = out.getvalue()
    assert blocks(printed[len(before):]) == [line + "1"]
    assert run()[1] == rows and out.getvalue() == printed
    _write_parquet_files(src, files[4:], RECORD_COLUMNS, first=4)
    assert run()[1] == rows[:3] + [("downtown", 2)]
    assert blocks(out.getvalue()[len(printed):]) == [line + "2"]


def test_distinct_record_first_seen_a_day_late_counts_once(spark, scratch):
    from zonepulse.sources.tables import SCHEMAS
    src = f"{scratch}/src"
    _write_parquet_files(src, [[record(0, 200_000)], [record(1, 5)], [record(1, 5)]], RECORD_COLUMNS)
    stream = (spark.readStream.schema(SCHEMAS["ride_messages"])
              .option("maxFilesPerTrigger", "1").parquet(src))
    pipelines.distinct_record_demand(stream, f"{scratch}/dist", f"{scratch}/cp",
                                     trigger=ONCE).awaitTermination()
    assert pipelines.read_distinct_records(spark, f"{scratch}/dist").first().records == 2


def test_first_deliveries_read_each_micro_batch_once(spark, scratch):
    """Made-up records: copies, one from far back, some without a topic and one without an offset."""
    reads, taken = spark.sparkContext.accumulator(0), []

    def read(row):
        reads.add(1)
        return row

    deliver = pipelines.first_deliveries(f"{scratch}/seen", lambda new, epoch: taken.append(
        sorted((r.topic or "", r.partition, r.offset, r.value) for r in new.collect())))
    batches = [[("t", 0, 5, "a"), ("t", 0, 6, "b"), ("t", 0, 6, "b"), ("t", 0, 9, None), (None, 0, 7, "c"),
                ("t", 0, None, "d")],
               [("t", 0, 9, None), ("t", 0, 200_000, "e"), ("t", 0, 2, "f"), ("t", 1, 6, "g"), (None, 0, 7, "c"),
                (None, 0, 8, "h")],
               [("t", 0, 7, "i"), ("t", 0, 200_000, "e"), ("t", 0, 199_999, ""), (None, 0, 8, "h")],
               []]
    for epoch, rows in enumerate(batches):
        stored = spark.sparkContext.parallelize(rows, 2).map(read)
        deliver(spark.createDataFrame(stored, "topic string, `partition` int, `offset` long, value string"), epoch)
    assert taken == [[("", 0, 7, "c"), ("t", 0, 5, "a"), ("t", 0, 6, "b"), ("t", 0, 9, None)],
                     [("", 0, 8, "h"), ("t", 0, 2, "f"), ("t", 0, 200_000, "e"), ("t", 1, 6, "g")],
                     [("t", 0, 7, "i"), ("t", 0, 199_999, "")], []]
    assert reads.value == sum(map(len, batches))


def test_seen_offsets_grow_by_runs_not_by_records(spark, scratch, monkeypatch):
    joined, with_offsets = [], pipelines.with_offsets

    def counted(seen, records):
        joined.append(records.count())
        return with_offsets(seen, records)

    monkeypatch.setattr(pipelines, "with_offsets", counted)
    deliver = pipelines.first_deliveries(f"{scratch}/seen", lambda new, epoch: None)
    for epoch, first in enumerate([0, 400]):
        deliver(spark.range(first, first + 500).selectExpr("'t' AS topic", "1 AS `partition`", "id AS `offset`"), epoch)
    assert joined == [1, 1]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/seen/epoch=1").collect()] == [("t", 1, 0, 899)]


def test_archive_and_dashboard_across_a_restart(spark, scratch):
    """A copy that comes a day late is archived once and counted twice, in its own period."""
    from zonepulse.operators.trends import dashboard_rows
    from zonepulse.sources.tables import SCHEMAS
    first, late, odd = [(b"key", *r[1:]) for r in (
        record(1, 5, b"Pier 4"), record(0, 2, None), record(2, 90_000, b"\xff"))]
    src = f"{scratch}/src"

    def run():
        stream = (spark.readStream.schema(SCHEMAS["ride_messages"])
                  .option("maxFilesPerTrigger", "1").parquet(src))
        pipelines.archive_topic(stream, f"{scratch}/archive", f"{scratch}/cp1",
                                trigger=ONCE).awaitTermination()
        pipelines.dashboard_feed(pipelines.record_requests(stream), "timestamp", f"{scratch}/counts",
                                 f"{scratch}/cp2", trigger=ONCE).awaitTermination()

    _write_parquet_files(src, [[first], [odd]], RECORD_COLUMNS)
    run()
    _write_parquet_files(src, [[first, late]], RECORD_COLUMNS, first=2)
    run()
    archive = pipelines.read_archive(spark, f"{scratch}/archive")
    assert sorted((r.offset, r.value and bytes(r.value)) for r in archive.collect()) == [
        (0, None), (1, b"Pier 4"), (2, b"\xff")]
    assert archive.select("day").distinct().count() == 2
    rows = dashboard_rows(pipelines.dashboard_table(f"{scratch}/counts").read(spark))
    days = rows.where("resolution = 'day' and all_locations").orderBy("period_start").collect()
    assert [(r.demand_count, r.locations) for r in days] == [(3, 2), (1, 1)]


def test_stream_jobs_read_tables_stored_as_folders(spark, data_dir, scratch):
    from zonepulse.plans import streams
    base = f"{data_dir}/sf0.001"
    for table in ("ride_messages", "request_lines"):
        spark.read.parquet(f"{base}/{table}.parquet").repartition(3) \
            .write.parquet(f"{scratch}/{table}.parquet")
    for job in (streams.messages_to_store, streams.lines_to_console, streams.read_lines):
        whole, parts = job(spark, base).collect(), job(spark, scratch).collect()
        assert whole and sorted(map(repr, whole)) == sorted(map(repr, parts))


def test_running_and_distinct_totals_survive_restart(spark, scratch):
    places = [b"Pier 4", b"Pier 4", b"Mill Lane", b"Old Mint", b"Pier 4", b"Mill Lane", b"Pier 4"]
    msgs = [record(offset, 3 * offset, place) for offset, place in enumerate(places)]
    msgs.append(msgs[3])  # a redelivered record
    cols = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    schema = ("key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, "
              "`timestamp` TIMESTAMP, timestampType INT")
    src = f"{scratch}/src"
    _write_parquet_files(src, [msgs[:5]], cols)

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src)
        q1 = pipelines.running_demand(pipelines.record_requests(stream), f"{scratch}/run",
                                      f"{scratch}/cp1", trigger=ONCE)
        q2 = pipelines.distinct_record_demand(stream, f"{scratch}/dist", f"{scratch}/cp2",
                                              trigger=ONCE)
        q1.awaitTermination()
        q2.awaitTermination()

    run()
    _write_parquet_files(src, [msgs[5:]], cols, first=1)
    run()
    running = {r.location: r.demand_count
               for r in pipelines.read_running_totals(spark, f"{scratch}/run").collect()}
    distinct = {r.location: r.records
                 for r in pipelines.read_distinct_records(spark, f"{scratch}/dist").collect()}
    assert running == {"Pier 4": 4, "Mill Lane": 2, "Old Mint": 2}
    assert distinct == {"Pier 4": 4, "Mill Lane": 2, "Old Mint": 1}


def test_arrival_chunked_replay_equals_single_backfill(spark, data_dir):
    from zonepulse.plans import streams
    from zonepulse.settings import DAY_MICROS
    base = f"{data_dir}/sf0.001"
    direct = streams.messages_to_store(spark, base).collect()
    chunked = streams.messages_to_store(spark, base, chunk_micros=DAY_MICROS).collect()
    assert sorted(map(tuple, direct), key=repr) == sorted(map(tuple, chunked), key=repr)
    lines_direct = streams.lines_to_console(spark, base).collect()
    lines_chunked = streams.lines_to_console(spark, base, chunk_micros=DAY_MICROS).collect()
    assert sorted(map(tuple, lines_direct), key=repr) == sorted(map(tuple, lines_chunked), key=repr)


def test_keyed_table_folds_itself_and_readers_open_few_folders(spark, scratch):
    """Twelve writes, a fold after every third; the reader's files stay few and its rows right."""
    schema = "location string, batch_start timestamp, demand_count long"
    table = KeyedDemandTable(f"{scratch}/table", fold_after=3)
    expected, opened = {}, []
    for epoch in range(12):
        start = at(10 * epoch).to_pydatetime()
        rows = [(f"place {epoch % 5}", start, epoch + 1), ("station", start, 7)]
        counts = spark.createDataFrame(rows, schema).coalesce(1)
        table.write(counts, 2 * epoch)
        table.write(counts, 2 * epoch)  # a restart repeats the last write, folded or not
        expected |= {place: count for place, _, count in rows}
        opened.append(len(table.rows(spark).select("seq").distinct().collect()))
        assert {r.location: r.demand_count for r in table.read(spark).collect()} == expected
    assert max(opened) <= 4 and table.since(spark) > 0


def test_fold_cut_short_by_a_crash_is_made_again(spark, scratch):
    schema = "location string, batch_start timestamp, demand_count long"
    table = KeyedDemandTable(f"{scratch}/table", fold_after=2)
    part = spark.createDataFrame([("pier", at(10).to_pydatetime(), 1)], schema)
    for epoch in range(3):
        table.write(part, 2 * epoch)
    assert table.since(spark) == 4
    os.remove(f"{scratch}/table/since=4/seq=4/_SUCCESS")
    assert table.since(spark) == -1 and table.read(spark).first().demand_count == 3
    table.write(part, 4)
    assert table.since(spark) == 4 and table.read(spark).first().demand_count == 3


def test_report_text_written_by_executors_matches_printed_text(spark, scratch):
    write_text_files(f"{scratch}/src", BATCH_FILES)
    lines = read_lines(spark, f"{scratch}/src", max_files_per_trigger=1, arrival="file")
    out = io.StringIO()
    query, report = pipelines.lines_to_console(lines, f"{scratch}/cp", out, f"{scratch}/report",
                                               lateness_ms=0, trigger=ONCE)
    query.awaitTermination()
    report.finish(spark)
    written = [r.value for r in spark.read.text(f"{scratch}/report/text").collect()]
    printed = out.getvalue().split("\n")[:-1]
    assert sorted(written) == sorted(printed)
    assert sum(1 for line in written if line.startswith("Time: ")) == 3


def test_windows_and_late_rows_of_a_replay_hold_every_request(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    from zonepulse.operators.demand import windowed_demand
    from zonepulse.plans import requests, streams
    from zonepulse.settings import DAY_MICROS
    base = f"{data_dir}/sf0.001"
    late = streams.late_rows_stream(spark, base, DAY_MICROS, f"{scratch}/run")
    assert late.where("behind_seconds > 0").count() == late.count() > 0
    found = (spark.read.parquet(f"{scratch}/run/windows").select("window_start", "location",
                                                                 "demand_count")
             .unionByName(windowed_demand(late).select("window_start", "location",
                                                                   "demand_count"))
             .groupBy("window_start", "location").agg(F.sum("demand_count").alias("demand_count")))
    whole = requests.windowed_demand(spark, base).select(*found.columns)
    assert found.count() == whole.count() and found.exceptAll(whole).count() == 0


@pytest.mark.parametrize("chunk_hours", [24, 60])
def test_last_count_of_a_window_holds_all_its_requests(spark, data_dir, scratch, chunk_hours):
    from pyspark.sql import functions as F

    from zonepulse.plans import requests, streams
    from zonepulse.settings import HOUR_MICROS
    base = f"{data_dir}/sf0.001"
    chunked = streams.window_corrections(spark, base, chunk_hours * HOUR_MICROS)
    whole = streams.window_corrections(spark, base, run_folder=f"{scratch}/run")
    assert sorted(map(repr, chunked.collect())) == sorted(map(repr, whole.collect()))
    last = whole.groupBy("window_start", "location").agg(
        F.max_by("demand_count", "published_at").alias("demand_count"))
    truth = requests.windowed_demand(spark, base).select(*last.columns)
    assert last.count() == truth.count() and last.exceptAll(truth).count() == 0
    again = streams.window_corrections(spark, base, run_folder=f"{scratch}/run")
    assert again.exceptAll(whole).count() == 0


def test_late_requests_correct_their_window(spark, scratch):
    """Made-up requests around the close of the window from 00:00:00, which is at 00:00:20."""
    from zonepulse.operators.demand import corrected_counts
    files = [[(at(1), at(2), "a"), (at(9), at(19.999999), "a"), (at(5), at(95), None)],
             [(at(3), at(20), "a"), (at(4), at(29), "a"), (None, at(29), "a")],
             [(at(3), at(47), "a"), (at(30), at(1), "a"), (at(2), at(3), "a")]]
    _write_parquet_files(f"{scratch}/src", files, ["requested_at", "received_at", "location"])
    stream = (spark.readStream.schema("requested_at TIMESTAMP, received_at TIMESTAMP, location STRING")
              .option("maxFilesPerTrigger", "1").parquet(f"{scratch}/src"))
    pipelines.window_corrections(stream, "requested_at", "received_at", f"{scratch}/table",
                                 f"{scratch}/cp", trigger=ONCE).awaitTermination()
    rows = corrected_counts(pipelines.publications_table(f"{scratch}/table").read(spark)).collect()
    seconds = {(r.window_start.second, r.location, r.published_at.minute * 60 + r.published_at.second):
               (r.new_requests, r.demand_count, r.late) for r in rows}
    assert seconds == {(0, "a", 20): (3, 3, False), (0, "a", 30): (2, 5, True),
                       (0, "a", 50): (1, 6, True), (0, None, 100): (1, 1, True),
                       (30, "a", 50): (1, 1, False)}


def test_backfill_prints_every_batch(spark, scratch):
    from zonepulse.streaming.sinks import ConsoleReport
    counts = spark.range(500).selectExpr(
        "timestamp_seconds(id * 10) AS batch_start", "'pier' AS location", "id + 1 AS demand_count")
    out = io.StringIO()
    report = ConsoleReport(f"{scratch}/report", out)
    report(counts, 0)
    report.finish(spark)
    printed = [line for line in out.getvalue().split("\n") if line.startswith("Location")]
    assert printed == [f"Location: pier - Demand Count: {i + 1}" for i in range(500)]


def test_report_reads_its_counts_once_and_marks_batches_with_more(spark, scratch):
    """Made-up counts: a batch of ten locations, one of eleven, and a count without a batch."""
    from zonepulse.streaming.sinks import ConsoleReport
    ten, eleven = at(0).to_pydatetime(), at(10).to_pydatetime()
    rows = [(ten, f"pier {i}", 1) for i in range(10)] + [(eleven, f"pier {i}", 20 - i) for i in range(10)]
    rows += [(eleven, None, 20), (None, "pier 0", 9)]
    out = io.StringIO()
    report = ConsoleReport(f"{scratch}/report", out)
    report(spark.createDataFrame(rows, "batch_start timestamp, location string, demand_count long"), 0)
    report.finish(spark)
    first, second = out.getvalue().split("\n\n")[:2]
    assert first.endswith("\nLocation: pier 9 - Demand Count: 1") and first.count("Location") == 10
    assert second.endswith("\nLocation: pier 8 - Demand Count: 12\n...") and second.count("Location") == 10
    table = report.table(spark)
    found = sorted((r.batch_start.second, r["rank"], r.location, r.batch_locations) for r in table.collect())
    assert found == ([(0, i + 1, f"pier {i}", 10) for i in range(10)]
                     + [(10, 1, "pier 0", 11), (10, 2, None, 11)] + [(10, i + 2, f"pier {i}", 11) for i in range(1, 9)])
    plan = table._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan") == 1


def test_report_reads_new_counts_and_open_batches_only(spark, scratch):
    """Old counts are out of reach, yet the report goes on; a late record needs its own span alone."""
    import shutil

    from zonepulse.streaming.sinks import ConsoleReport

    def part(hour, second):
        return spark.createDataFrame([(at(6 * 3600 * hour + second).to_pydatetime(), "pier", 1)],
                                     "batch_start timestamp, location string, demand_count long")

    out = io.StringIO()
    report = ConsoleReport(f"{scratch}/report", out, lateness_ms=0)
    for epoch, hour in enumerate([0, 1, 2]):
        report(part(hour, 0), 2 * epoch)
    first = min(os.listdir(f"{scratch}/report/counts"))
    shutil.move(f"{scratch}/report/counts/{first}", f"{scratch}/away")
    report(part(1, 0), 6)
    report(part(3, 0), 8)
    report.finish(spark)
    counts = [line[-1] for line in out.getvalue().split("\n") if line.startswith("Location")]
    assert counts == ["1", "1", "2", "1", "1"]


def test_line_files_arrive_in_order_and_a_stopped_run_goes_on(spark, data_dir, scratch, monkeypatch):
    from zonepulse.plans import streams
    base, arrived = f"{data_dir}/sf0.001", []
    append = streams._append

    def stop_at_third(stream, run, name):
        if len(arrived) == 2:
            arrived.append(None)
            raise RuntimeError("simulated stop")
        query = append(stream, run, name)
        query.awaitTermination()
        seen = {r.file_name for r in spark.read.parquet(f"{run}/{name}").collect()}
        arrived.append(seen)
        return query

    monkeypatch.setattr(streams, "_append", stop_at_third)
    with pytest.raises(RuntimeError):
        streams.read_lines(spark, base, 100, f"{scratch}/run")
    lines = streams.read_lines(spark, base, 100, f"{scratch}/run")
    stored = spark.read.parquet(f"{base}/request_lines.parquet").select("file_name", "value")
    assert sorted(map(repr, lines.select("file_name", "value").collect())) \
        == sorted(map(repr, stored.collect()))
    names = sorted({r.file_name for r in stored.collect()})
    assert arrived[:2] == [set(names[:100]), set(names[:200])] and arrived[-1] == set(names)


def test_text_lines_keep_carriage_returns_and_empty_lines(spark, scratch):
    src = f"{scratch}/src"
    write_text_files(src, ["a,b\r\n\nc,,\n"])
    lines = read_lines(spark, src, arrival="file")
    q = (lines.writeStream.format("memory").queryName("crlf_lines")
         .option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted(r.value for r in spark.sql("SELECT value FROM crlf_lines").collect())
    assert got == sorted(["a,b\r", "", "c,,"])


def test_running_totals_compaction_keeps_latest_totals(spark, scratch):
    table = RunningTotalsTable(f"{scratch}/totals", "demand_count")
    schema = "location string, demand_count long"
    table.write(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    table.write(spark.createDataFrame([("a", 3)], schema), 2)
    table.fold(spark, 2)
    assert table.since(spark) == 2
    table.write(spark.createDataFrame([("b", 5), (None, 1)], schema), 4)
    got = {r.location: r.demand_count for r in table.read(spark).collect()}
    assert got == {"a": 3, "b": 5, None: 1}
    assert table.rows(spark).count() == 4


def test_read_topic_starts_each_named_partition_at_its_offset(spark, data_dir):
    from pyspark.sql import functions as F

    from zonepulse.plans import streams
    base = f"{data_dir}/sf0.001"
    stored = spark.read.parquet(f"{base}/ride_messages.parquet")
    first = stored.where("`partition` = 0").select(F.min("offset")).first()[0]
    start = first + 50
    got = streams.read_topic(spark, base, starting_offsets={("trip-requests", 0): start})
    assert got.where(f"`partition` = 0 AND `offset` < {start}").count() == 0
    assert got.where("`partition` = 0").count() == \
        stored.where(f"`partition` = 0 AND `offset` >= {start}").count()
    assert got.where("`partition` <> 0").count() == stored.where("`partition` <> 0").count()
