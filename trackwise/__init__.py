"""trackwise: a Spark-native engine for vehicle and GPS-tracker telemetry.

It decodes and validates tracker messages, stores events by day, detects
anomalies (lost signal, data gaps, fuel jumps, power loss), keeps each
tracker's latest state and online flag, and answers fleet, history and
GeoJSON track queries. Every job is a DataFrame-to-DataFrame function, so the
same code runs on a laptop and on a cluster; streaming jobs reuse the batch
rules through Structured Streaming.
"""

__version__ = "0.1.0"
