"""Readers for stored tables, line files, sockets and the request topic."""

from zonepulse.sources.lines import read_lines, read_socket_lines
from zonepulse.sources.tables import SCHEMAS, read_table, table_path
from zonepulse.sources.topic import (
    RECORD_SCHEMA,
    read_topic,
    read_topic_batch,
    to_messages,
    publish_messages,
)

__all__ = [
    "RECORD_SCHEMA",
    "SCHEMAS",
    "publish_messages",
    "read_lines",
    "read_socket_lines",
    "read_table",
    "read_topic",
    "read_topic_batch",
    "table_path",
    "to_messages",
]
