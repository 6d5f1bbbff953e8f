"""Settings shared by the jobs. Every constant of the pipeline is a field here."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class JoinSettings:
    """How readings meet weather rows.

    A reading pairs with every weather row of the same epoch-aligned bucket whose
    time lies within ``band_seconds`` of it (inclusive). The band never removes a
    pair when the bucket is shorter than the band, but it is what lets a streaming
    join evict state, so it is always part of the condition.
    """

    bucket_seconds: int = 900
    band_seconds: int = 1800
    watermark: str = "10 minutes"
    # Streaming only: readings of the live bucket are spread over this many
    # salt values so that one bucket does not land on one state partition. None
    # takes one per shuffle partition. Keep it for as long as a checkpoint is used.
    salt_buckets: int | None = None
    # Batch only: the weather side is broadcast when its row count, read from
    # the topic capture, times this many bytes stays under broadcast_max_bytes.
    weather_row_bytes: int = 128
    broadcast_max_bytes: int = 64 * 1024 * 1024


@dataclass(frozen=True)
class OccupancySettings:
    """Capacity fallback and alert threshold."""

    default_capacity: int = 10
    alert_below: float = 10.0


@dataclass(frozen=True)
class WeatherClasses:
    """Rain and temperature classes of the weather reports."""

    rainy: str = "rainy"
    dry: str = "dry"
    cold: str = "cold"
    mild: str = "mild"
    warm: str = "warm"
    cold_below: float = 10.0
    warm_above: float = 20.0


@dataclass(frozen=True)
class AlertDefaults:
    """Values the notifier shows for fields an alert message leaves out."""

    name: str = "unknown"
    bikes_available: int = 0
    capacity: int = 10
    occupancy_rate: float = 0.0
    temp: float = 20.0
    rain: float = 0.0


JOIN = JoinSettings()
OCCUPANCY = OccupancySettings()
CLASSES = WeatherClasses()
DEFAULTS = AlertDefaults()
