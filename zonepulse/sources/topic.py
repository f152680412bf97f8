"""The request topic: reading records and publishing requests.

Records have the fixed schema of a topic source: key, value, topic,
partition, offset, timestamp, timestampType. Progress is kept in the
streaming checkpoint, never in consumer-group commits, so a restart resumes
exactly where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.settings import DEFAULT_TOPIC
from zonepulse.sources.tables import SCHEMAS

RECORD_SCHEMA = SCHEMAS["ride_messages"]
RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def _topic_options(servers: str, topics: Iterable[str] | str, starting_offsets: str,
                   group_id: str | None, extra: dict[str, str] | None) -> dict[str, str]:
    topic_list = topics if isinstance(topics, str) else ",".join(topics)
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic_list,
        "startingOffsets": starting_offsets,
    }
    if group_id:
        options["kafka.group.id"] = group_id
    options.update(extra or {})
    return options


def read_topic(spark: SparkSession, servers: str, topics: Iterable[str] | str,
               starting_offsets: str = "latest", group_id: str | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topics`` as a stream of records.

    ``starting_offsets`` is ``latest``, ``earliest`` or a JSON offset map.
    Options such as ``maxOffsetsPerTrigger`` or ``minPartitions`` pass
    through ``options``. Needs the Kafka connector on the classpath.
    """
    reader = spark.readStream.format("kafka")
    for k, v in _topic_options(servers, topics, starting_offsets, group_id, options).items():
        reader = reader.option(k, v)
    return reader.load().select(*RECORD_COLUMNS)


def read_topic_batch(spark: SparkSession, servers: str, topics: Iterable[str] | str,
                     starting_offsets: str = "earliest", ending_offsets: str = "latest",
                     options: dict[str, str] | None = None) -> DataFrame:
    """Read a bounded offset range of ``topics`` as a batch DataFrame."""
    reader = spark.read.format("kafka")
    opts = _topic_options(servers, topics, starting_offsets, None, options)
    opts["endingOffsets"] = ending_offsets
    for k, v in opts.items():
        reader = reader.option(k, v)
    return reader.load().select(*RECORD_COLUMNS)


def to_messages(requests: DataFrame, location: Column | str = "location",
                topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """One keyless message per request; the value is the location's UTF-8 bytes.

    Repeated rows give repeated messages. A NULL location gives a NULL value.
    """
    loc = F.col(location) if isinstance(location, str) else location
    cols = [F.lit(None).cast("binary").alias("key"), F.encode(loc, "UTF-8").alias("value")]
    if topic is not None:
        cols.append(F.lit(topic).alias("topic"))
    return requests.select(*cols)


def publish_messages(messages: DataFrame, servers: str, topic: str | None = None,
                     checkpoint: str | None = None, trigger: dict | None = None):
    """Write messages to the topic; streams need a checkpoint folder.

    Returns the started ``StreamingQuery`` for a stream, else ``None``.
    """
    if messages.isStreaming:
        writer = (messages.writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", servers)
                  .option("checkpointLocation", checkpoint))
        if topic:
            writer = writer.option("topic", topic)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()
    writer = messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic:
        writer = writer.option("topic", topic)
    writer.save()
    return None
