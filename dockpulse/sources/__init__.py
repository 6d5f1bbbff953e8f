"""Readers of the landed tables and topic streams."""

from dockpulse.sources.tables import (
    read_docs,
    read_history,
    read_table,
    read_topic,
    stream_docs,
    stream_topic,
    topic_row_count,
)

__all__ = ["read_docs", "read_history", "read_table", "read_topic", "stream_docs", "stream_topic", "topic_row_count"]
