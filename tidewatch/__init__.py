"""tidewatch: vessel telemetry analytics on Spark.

Reads broker-landed boat feeds (raw speedboat and sailboat reports, the unified
fleet topic, mixed topic traffic), decodes them strictly, derives velocity and
heading, merges the fleet, flags boats that come too close to one another and
monitors the feeds themselves. Every job is a DataFrame -> DataFrame function,
so the same plan runs as a batch or inside a streaming micro-batch.
"""

__all__ = ["session"]
