"""Writers: history and alert tables, message topics, per-batch stream outputs."""

from dockpulse.sinks.tables import (
    publish_messages,
    read_stored,
    with_audit_columns,
    write_batch,
    write_history,
)

__all__ = ["publish_messages", "read_stored", "with_audit_columns", "write_batch", "write_history"]
