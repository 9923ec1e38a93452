"""SparkSession setup for the CLI."""

from pyspark.sql import SparkSession


def build_session(app_name: str = "starmart") -> SparkSession:
    """Build a session whose master and resources come from ``spark-submit`` or cluster defaults.

    Job results do not depend on these settings, so any other session can be used instead.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
