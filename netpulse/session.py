"""Session conventions shared by every job.

All times in this library are UTC.  Job functions that receive a session call
:func:`use_utc` so that date formatting and hour truncation never depend on
the machine's zone.  Scratch output (stream checkpoints, lineage cuts) goes
under the cluster's shared checkpoint folder, read from the session.
"""

from __future__ import annotations

import sys
import uuid
from datetime import datetime, timezone

from pyspark import cloudpickle
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession, root: str | None = None) -> str:
    """The folder, shared by all executors, that scratch tables and lineage cuts go to.

    ``root`` if given, else ``spark.checkpoint.dir``, else a folder under the
    session's warehouse, which every executor reaches as well.
    """
    root = root or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str, root: str | None = None) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark, root).rstrip('/')}/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def ship_with_tasks(module_name: str) -> None:
    """Send a module's task functions to Python workers by value.

    Functions that run inside ``mapInArrow`` tasks are then usable on
    executors where this package is not installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
