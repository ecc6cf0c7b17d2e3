"""Run-wide settings: the run date, the shared folder for checkpoints and outputs, and a session builder."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session conf key that pins the run date of every job; see ``resolve_as_of``.
AS_OF_CONF = "tidewater.asOf"
# Run date used when neither the caller nor the session gives one. Pinning it keeps repeated
# runs of the same extracts identical (load stamps and the future-birth-date rule depend on it).
DEFAULT_AS_OF = "2026-01-01 00:00:00"


def resolve_as_of(spark: SparkSession, as_of: str | _dt.datetime | None = None) -> _dt.datetime:
    """Return the run timestamp: the argument, else the session setting, else ``DEFAULT_AS_OF``."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    if isinstance(as_of, _dt.datetime):
        return as_of
    if isinstance(as_of, _dt.date):
        return _dt.datetime(as_of.year, as_of.month, as_of.day)
    text = str(as_of).strip()
    if len(text) == 10:
        text += " 00:00:00"
    return _dt.datetime.fromisoformat(text)


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session.

    Uses the folder already set on the SparkContext or named by ``spark.checkpoint.dir``. Only when
    neither is set and the session runs in local mode is a fresh local folder created; on a
    cluster an unset folder is an error, because machine-local folders do not survive executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not named:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tidewater jobs")
        named = tempfile.mkdtemp(prefix="tidewater-ckpt-")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for outputs of one run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tidewater/{purpose}-{uuid.uuid4().hex[:12]}"


def build_session(app_name: str = "tidewater", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A SparkSession with the settings these jobs are designed for.

    AQE re-plans joins and partition counts at run time, its skew handling splits hot keys
    (one customer or product may carry a large share of all sales lines), and the session time
    zone is UTC so that dates never shift with the machine's zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if extra:
        settings.update(extra)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
