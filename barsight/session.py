"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every barsight session wants: adaptive execution for runtime
# re-planning (partition coalescing, skew splitting) and UTC session time so
# that dates never shift with the machine's zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "barsight", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with barsight's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is set."""
    root = checkpoint_root(spark)
    if root is None:
        spark.sparkContext.setCheckpointDir(fallback)
        root = spark.sparkContext.getCheckpointDir()
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared work root for written outputs and staging.

    The root is ``spark.barsight.workDir`` when set, else the session's
    checkpoint folder, else its warehouse folder.  It must be storage every
    executor can reach.
    """
    root = (spark.conf.get("spark.barsight.workDir", None) or checkpoint_root(spark)
            or spark.conf.get("spark.sql.warehouse.dir", None))
    if not root:
        raise ValueError(
            "no shared work folder: set spark.checkpoint.dir or spark.barsight.workDir")
    return "/".join([root.rstrip("/"), *parts])
