"""dockpulse: bike-share station telemetry on Spark.

Decodes station and weather topic captures, pairs readings with the weather in
event time, computes capacity and occupancy, keeps an enriched history, turns
low-occupancy pairs into alerts and notifications, and reports on the history.
Every transformation is a DataFrame -> DataFrame function built from Spark's own
expressions, so the same code runs on stored tables and on Structured Streaming
inputs.
"""

__version__ = "0.1.0"
