"""Session helpers: recommended settings and the shared storage folder."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. AQE re-plans joins at run time, splits
# skewed shuffle partitions (one movie carries a large share of all ratings)
# and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Names a shared folder for the stored tables, models and stream checkpoints.
# Processes with the same folder continue each other's work.
STORE_SETTING = "spark.reelspark.store"

_lock = threading.Lock()
_run_roots: dict[str, str] = {}


def build_session(master: str = "local[*]", app_name: str = "reelspark",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the recommended settings."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage. Only a local
    session without the setting gets a private folder, created once.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="reelspark-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def run_root(spark: SparkSession) -> str:
    """The folder that stored tables, models and stream checkpoints go to.

    The setting ``STORE_SETTING`` names one that later processes find again. Without
    it every process gets its own folder under the shared one, so that one run never
    reads another run's leftovers; jobs in the same process share it.
    """
    shared = spark.conf.get(STORE_SETTING, None)
    if shared:
        return shared.rstrip("/")
    base = checkpoint_dir(spark)
    with _lock:
        if base not in _run_roots:
            _run_roots[base] = base.rstrip("/") + "/reelspark-" + uuid.uuid4().hex[:12]
        return _run_roots[base]
