"""Spark session configuration, checkpointing and concurrency helpers."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

BLOCK_ROWS_CONF = "spark.factorloom.blockRows"
BROADCAST_BYTES_CONF = "spark.factorloom.broadcastBytes"

Result = TypeVar("Result")


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Build a SparkSession tuned for these jobs. They also run on any other classic (non-Connect) session."""
    defaults = {
        "spark.app.name": "factorloom",
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # A study has hundreds of stages; these three settings reduce per-stage planning and codegen overhead.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    return SparkSession.builder.config(map=defaults | (settings or {})).getOrCreate()


def block_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group per task. Larger groups are split."""
    return int(spark.conf.get(BLOCK_ROWS_CONF, "100000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, for broadcasting a table that grows with the input."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(32 * 2**20)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="factorloom-"))
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result is computed once and survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps in a thread pool, so that small stages do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
