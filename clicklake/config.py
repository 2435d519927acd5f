"""Run settings shared by the jobs: the load stamp, scratch space and sessions."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import date, datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Load stamp used when a run does not name its own: tables built from the same
# landing data are then identical from run to run.
DEFAULT_AS_OF = datetime(2026, 6, 1, 0, 0, 0, tzinfo=timezone.utc)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_utc(moment: datetime | None) -> datetime:
    """Return ``moment`` as an aware UTC datetime (naive values are taken as UTC)."""
    if moment is None:
        moment = DEFAULT_AS_OF
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def epoch_micros(moment: datetime) -> int:
    """Microseconds since the Unix epoch of an instant."""
    delta = to_utc(moment) - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def timestamp_lit(moment: datetime | None) -> Column:
    """A TIMESTAMP literal for an instant, independent of the session time zone."""
    return F.timestamp_micros(F.lit(epoch_micros(to_utc(moment))))


def date_lit(day: date) -> Column:
    """A DATE literal."""
    return F.lit(day)


def utc_date(moment: datetime | None) -> date:
    """UTC calendar date of an instant."""
    return to_utc(moment).date()


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for tables a job writes for itself.

    It is the cluster's checkpoint directory (``spark.checkpoint.dir``), so the
    files outlive a lost executor. A local session without one gets a fresh
    temporary folder, which is only valid because all its tasks share one
    machine; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="clicklake-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder under :func:`scratch_root` for one run of ``job``."""
    return f"{scratch_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int | None = None, app: str = "clicklake") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    cores = cores or int(os.environ.get("CLICKLAKE_CORES", "8"))
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
