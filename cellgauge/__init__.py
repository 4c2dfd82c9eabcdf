"""Spark pipelines that turn mobile network logs and record streams into a KPI lake and reports."""

__version__ = "0.1.0"
