"""Small topic-shaped inputs built by the tests."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import DataFrame, SparkSession

from dockpulse import schemas

EPOCH0 = 1704067200  # 2024-01-01 00:00 UTC, the start of a 15-minute bucket


def topic(spark: SparkSession, name: str, values: list, partition: int = 0, arrived: list[int] | None = None) -> DataFrame:
    """A topic capture: dicts are JSON-encoded, strings are taken as the raw value text."""
    rows = []
    for i, v in enumerate(values):
        text = v if isinstance(v, str) else json.dumps(v)
        at = arrived[i] if arrived else EPOCH0 + i
        rows.append((None, text.encode("utf-8"), name, partition, i, datetime.datetime.fromtimestamp(at, datetime.timezone.utc)))
    return spark.createDataFrame(rows, schemas.TOPIC)


# The worked example: four weather rows and eight station readings around one bucket boundary.
GOLDEN_WEATHER = [
    {"temp": 9.5, "rain": 0.0, "timestamp": EPOCH0 + 0},
    {"temp": 10.0, "rain": 0.25, "timestamp": EPOCH0 + 300},
    {"temp": 20.0, "rain": 0.0, "timestamp": EPOCH0 + 905},
    {"temp": None, "rain": None, "timestamp": EPOCH0 + 1800},
]


def _reading(sid, name, bikes, racks, free, t):
    return {"station_id": sid, "name": name, "bikes_available": bikes, "bike_racks": racks, "free_racks": free, "timestamp": EPOCH0 + t}


GOLDEN_READINGS = [
    _reading(1, "Alder", 5, 20, 15, 10),
    _reading(2, "Birch", 1, 16, 15, 899),
    _reading(3, "Cedar", 1, 10, 9, 900),
    _reading(4, "Dąb", 0, 12, 0, 910),
    _reading(5, None, 0, 0, 0, 1810),
    _reading(6, "Fir", 30, 20, None, 920),
    _reading(7, "Gum", None, 8, 3, 930),
    _reading(8, "Hazel", 0, 10, 10, 2700),
]
