"""Counting jobs on live sources, run until they are stopped.

``lines_*`` jobs follow a folder that text files are moved into, ``messages_*``
jobs a topic. Everything a job keeps lies in its run folder: the checkpoint,
the printed report (``report``) and the keyed table (``table``). Started again
with the same folder, a job goes on where it stopped.
"""

from __future__ import annotations

from typing import TextIO

from pyspark.sql import SparkSession

from zonepulse.settings import DEFAULT_TOPIC
from zonepulse.sources.lines import read_lines
from zonepulse.sources.topic import read_topic
from zonepulse.streaming import pipelines

LIVE_JOBS = ("lines_to_console", "lines_to_store", "messages_to_console", "messages_to_store")


def run_live(spark: SparkSession, job: str, source: str, run_folder: str,
             topics: str = DEFAULT_TOPIC, starting_offsets: str = "latest",
             lateness_ms: int = 0, once: bool = False, out: TextIO | None = None) -> None:
    """Run ``job`` on ``source``: a folder of text files, or the topic's servers.

    A batch is printed when one that is ``lateness_ms`` newer has begun. With
    ``once`` the job takes what is there, prints it all and returns.
    """
    if job not in LIVE_JOBS:
        raise ValueError(f"unknown live job {job!r}")
    trigger = {"availableNow": True} if once else None
    checkpoint, table = f"{run_folder}/checkpoint", f"{run_folder}/table"
    printing = {"out": out, "report_path": f"{run_folder}/report", "lateness_ms": lateness_ms,
                "trigger": trigger}
    report = None
    if job.startswith("lines"):
        lines = read_lines(spark, source)
        if job == "lines_to_store":
            query, _ = pipelines.lines_to_store(lines, table, checkpoint, trigger)
        else:
            query, report = pipelines.lines_to_console(lines, checkpoint, **printing)
    else:
        records = read_topic(spark, source, topics, starting_offsets)
        if job == "messages_to_store":
            query, report, _ = pipelines.messages_to_store(records, table, checkpoint, **printing)
        else:
            query, report = pipelines.messages_to_console(records, checkpoint, **printing)
    query.awaitTermination()
    if once and report:
        report.finish(spark)
