"""The alert notifier as a stream: alert topic in, notification outbox out.

It resumes from its checkpoint after a restart, fills absent fields with the
defaults, renders one notification per alert per enabled channel and appends
them to an outbox table; values that are not JSON objects go to a rejects
table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockpulse.config import DEFAULTS, AlertDefaults
from dockpulse.operators.alerts import fill_alert_defaults, route_notifications
from dockpulse.operators.decode import decode_alert_values
from dockpulse.sinks.tables import write_batch


def notifications(
    decoded: DataFrame,
    *,
    discord_enabled: bool = False,
    telegram_enabled: bool = False,
    chat_id: str = "",
    defaults: AlertDefaults = DEFAULTS,
) -> tuple[DataFrame, DataFrame]:
    """(outbox rows, rejects) for decoded alert messages, in batch or streaming."""
    alerts = fill_alert_defaults(decoded.where(F.col("is_object")), defaults)
    outbox = route_notifications(alerts, discord_enabled=discord_enabled, telegram_enabled=telegram_enabled, chat_id=chat_id)
    rejects = decoded.where(~F.col("is_object")).select("topic", "partition", "offset", F.col("value_text").alias("value"))
    return outbox, rejects


def start_notifier(
    alert_msgs: DataFrame,
    outbox_path: str,
    rejects_path: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    discord_enabled: bool = False,
    telegram_enabled: bool = False,
    chat_id: str = "",
    defaults: AlertDefaults = DEFAULTS,
) -> StreamingQuery:
    """Render each micro-batch of alert messages into the outbox; resumes from its checkpoint."""
    decoded = decode_alert_values(alert_msgs, ["topic", "partition", "offset"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            outbox, rejects = notifications(
                batch, discord_enabled=discord_enabled, telegram_enabled=telegram_enabled, chat_id=chat_id, defaults=defaults
            )
            write_batch(outbox, outbox_path, batch_id)
            write_batch(rejects, rejects_path, batch_id)
        finally:
            batch.unpersist()

    return (
        decoded.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )
