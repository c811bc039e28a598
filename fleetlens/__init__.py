"""fleetlens: vehicle-telemetry rollups on Apache Spark.

Reads fleet sensor readings (Parquet tables, CSV exports or JSON broker
messages), drops invalid ones, pairs each reading with its vehicle's previous
valid reading to get distance driven and lane changes, and summarises seven
measures per vehicle and hour (batch) or minute (batch and Structured
Streaming). Results go to Parquet or a JDBC table.
"""

__version__ = "0.1.0"
