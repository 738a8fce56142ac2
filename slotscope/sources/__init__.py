"""Reading telemetry tables and collecting snapshots into written tables."""
