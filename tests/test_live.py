"""Live jobs on text folders, and what topic readers and writers ask of the connector."""

import os
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest

from zonepulse.__main__ import main
from zonepulse.sources import topic


def drop(folder, name, text):
    """Move a finished file into a watched folder."""
    os.makedirs(folder, exist_ok=True)
    hidden = f"{folder}/.{name}"
    with open(hidden, "w", encoding="utf-8") as file:
        file.write(text)
    os.rename(hidden, f"{folder}/{name}")


def test_live_console_prints_new_lines_only_after_restart(spark, scratch, capsys):
    command = ["live", "lines_to_console", f"{scratch}/in", f"{scratch}/run", "--once"]
    drop(f"{scratch}/in", "a.txt", "harbour,mill\nharbour\n")
    assert main(command) == 0
    first = capsys.readouterr().out
    assert "Location: harbour - Demand Count: 2\nLocation: mill - Demand Count: 1\n" in first
    assert main(command) == 0
    assert "Location" not in capsys.readouterr().out


def test_live_store_resumes_from_its_run_folder(spark, scratch):
    command = ["live", "lines_to_store", f"{scratch}/in", f"{scratch}/run", "--once"]
    for name, text in [("a.txt", "quay,quay,mill\n"), ("b.txt", "tower\n")]:
        drop(f"{scratch}/in", name, text)
        assert main(command) == 0
    rows = spark.read.parquet(f"{scratch}/run/table").collect()
    assert sorted((r.location, r.demand_count) for r in rows) \
        == [("mill", 1), ("quay", 2), ("tower", 1)]


class Recorder:
    """Stands in for a reader or writer and keeps what it is asked for."""

    def __init__(self):
        self.options, self.kind, self.done = {}, None, None

    def format(self, kind):
        self.kind = kind
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return MagicMock()

    def save(self):
        self.done = "save"

    def start(self):
        self.done = "start"
        return self


def test_topic_reader_subscribes_to_all_topics_from_the_given_offsets():
    reader = Recorder()
    topic.read_topic(SimpleNamespace(readStream=reader), "one:9092,two:9092", ["north", "south"],
                     "earliest", group_id="counters", options={"maxOffsetsPerTrigger": "500"})
    assert reader.kind == "kafka"
    assert reader.options == {
        "kafka.bootstrap.servers": "one:9092,two:9092", "subscribe": "north,south",
        "startingOffsets": "earliest", "kafka.group.id": "counters", "maxOffsetsPerTrigger": "500"}


@pytest.mark.parametrize("streaming", [False, True])
def test_topic_writer_names_servers_topic_and_checkpoint(streaming):
    writer = Recorder()
    messages = SimpleNamespace(isStreaming=streaming, write=writer, writeStream=writer)
    started = topic.publish_messages(messages, "one:9092", "north", "/runs/publish")
    expected = {"kafka.bootstrap.servers": "one:9092", "topic": "north"}
    if streaming:
        expected["checkpointLocation"] = "/runs/publish"
    assert (writer.kind, writer.options) == ("kafka", expected)
    assert writer.done == ("start" if streaming else "save")
    assert started is (writer if streaming else None)


def test_messages_hold_each_location_as_utf8_bytes(spark):
    requests = spark.createDataFrame([("café",), (None,), ("café",)], "location string")
    rows = topic.to_messages(requests, topic="north").collect()
    assert [(r.key, r.value and bytes(r.value), r.topic) for r in rows] == [
        (None, "café".encode(), "north"), (None, None, "north"), (None, "café".encode(), "north")]
