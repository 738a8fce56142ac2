"""slotscope: warehouse cost analytics as Spark jobs.

Ingests job-history, slot-usage and metadata telemetry of a cloud data
warehouse, prices every job the way it is billed, attributes spend to tables,
query families and directors, detects savings opportunities, scores and
de-overlaps them, and manages the resulting change sets through their
lifecycle. Every operator is a ``DataFrame -> DataFrame`` function built from
Spark built-ins so Catalyst and AQE plan the physical work.
"""

__version__ = "0.1.0"
