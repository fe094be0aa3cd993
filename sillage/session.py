"""Session settings and the shared work folder every job writes under."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: instants are read and rendered in UTC, and a
# JSON object that repeats a key keeps the key's last value. Rows go to Python
# workers by the thousand, since texts may be long.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Applies :data:`SESSION_SETTINGS` to the session and returns it."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``. Only a local session without one gets
    a fresh private folder; a cluster session without it is an error, since
    a machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="sillage-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the shared folder, for one job run."""
    return f"{shared_dir(spark)}/sillage/{job}/{uuid.uuid4().hex}"


def model_registry(spark: SparkSession, tables_dir: str) -> str:
    """Where models fitted on the tables of ``tables_dir`` are kept by name, for later jobs to load."""
    return f"{shared_dir(spark)}/sillage/models/{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"
