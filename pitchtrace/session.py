"""Session settings and shared-folder helpers.

Jobs that write intermediate or final tables need a folder every executor
can reach. On a cluster that is the folder named by ``spark.checkpoint.dir``;
the helpers here read it from the session and refuse to invent a
machine-local one unless Spark runs in local mode.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "pitchtrace.output.dir"

# Settings that suit the shuffles of these jobs: adaptive execution re-plans
# joins at runtime (broadcast when a side proves small, split skewed
# partitions) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "pitchtrace", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for what jobs write: ``spark.checkpoint.dir``.

    A folder set through ``setCheckpointDir`` counts as well; of that, Spark
    names a subfolder made for this session only, and its parent is returned,
    so that results outlive the session. When nothing is set and Spark runs in
    local mode, a fresh temporary folder is registered and later calls share it.
    On a cluster an unset folder is an error: a machine-local folder would not
    be visible to the executors.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named.rstrip("/")
    if not spark.sparkContext.getCheckpointDir():
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pitchtrace-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]


def output_dir(spark: SparkSession, job_name: str) -> str:
    """Where a job writes its tables: ``pitchtrace.output.dir`` or the shared folder.

    The path is fixed per job name, so a rerun overwrites its own output.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or f"{shared_dir(spark)}/pitchtrace-output"
    return f"{base.rstrip('/')}/{job_name}"


def stage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder.

    Any check inside the plan fails here, before anything else is written, and
    later steps read the result instead of recomputing it. Every call has files of
    its own; with ``spark.cleaner.referenceTracking.cleanCheckpoints`` Spark removes
    them once nothing refers to the result any more.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()
