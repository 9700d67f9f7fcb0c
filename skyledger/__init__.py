"""Weather station telemetry and imagery on Apache Spark."""

__version__ = "0.1.0"
