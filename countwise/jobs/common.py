"""Session set-up shared by the command-line jobs."""

from __future__ import annotations

from pyspark import SparkConf
from pyspark.sql import SparkSession

from countwise.session import apply_recommended_conf


def job_session(name: str) -> SparkSession:
    """The active session, or a new one configured by ``spark-submit`` / defaults.

    The web UI stays off unless the submitter turns it on with
    ``--conf spark.ui.enabled=true``: batch jobs need no web server.
    """
    builder = SparkSession.builder.appName(name)
    if not SparkConf().contains("spark.ui.enabled"):
        builder = builder.config("spark.ui.enabled", "false")
    return apply_recommended_conf(builder.getOrCreate())
