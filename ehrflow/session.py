"""Session settings and the shared folder that jobs write into.

Jobs never invent a machine-local scratch folder.  Written tables,
stream checkpoints and lineage checkpoints go below the folder the
cluster names in ``spark.checkpoint.dir``; when that is unset they go
below the SQL warehouse folder, which a cluster points at shared
storage as well.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

# Settings a job of this package benefits from.  ``recommended_conf`` is
# a plain dict so callers can merge it into their own builder.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "ehrflow", extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings; for scripts and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def refuse_local_folder(master: str, warehouse: str) -> None:
    """Stop where executors on other machines would each write to a disk of their own."""
    local_path = warehouse.startswith(("file:", "/")) or ":" not in warehouse
    if local_path and not master.startswith("local"):
        raise ValueError("Set spark.checkpoint.dir to a folder that all executors share: the SQL warehouse is a local path")


def shared_root(spark: SparkSession) -> str:
    """Root of the shared folder for this package's outputs."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        refuse_local_folder(spark.sparkContext.master, spark.conf.get("spark.sql.warehouse.dir"))
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ehrflow"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable without overriding a cluster setting."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/checkpoints")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing is ever overwritten."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table: a Parquet file or folder named after it."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
