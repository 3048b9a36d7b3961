"""Versioned output tables with atomic commits on any Hadoop file system.

Every write goes to a new version directory and is committed by its ``_SUCCESS`` marker. An interrupted
job therefore leaves the table unchanged, and readers never see partial results. Versions are never
deleted: those before the latest ``full`` version are no longer read and can be expired at any time.
Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from factorloom.operators.skew import latest_per_key
from factorloom.session import get_checkpoint_dir

VERSION_PATTERN = re.compile(
    r"v(?P<number>\d{8})-(?P<kind>full|append|upsert)(?:-(?P<label>\w+))?"
)
# Compact the table with a full rewrite after this many upserts to keep reads cheap.
COMPACT_AFTER = 16


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def _apply_upserts(
    base_df: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    unchanged = base_df.join(changes, list(key), "left_anti").selectExpr(
        *base_df.columns
    )
    changed = latest_per_key(changes, key, ["_version"]).where(~col("_removed"))
    return unchanged.unionByName(changed.drop("_removed", "_version"))


@dataclass(frozen=True)
class Table:
    """A versioned table at ``path``. With a ``schema`` it reads as empty until written; upserts require a ``key``."""

    spark: SparkSession
    path: str
    schema: StructType | None = None
    key: Sequence[str] = ()

    def exists(self) -> bool:
        return bool(self._current())

    def has_applied(self, label: str) -> bool:
        """Return whether a version with this label is already committed, in which case a retry must skip it."""
        return any(
            version["label"] == label and self._committed(version)
            for version in self._versions()
        )

    def latest_folder(self) -> str:
        """Return the directory of the latest committed version. For an export, this is the current output."""
        return self._folder(self._current()[-1])

    def read(self) -> DataFrame:
        versions = self._current()
        if not versions:
            if self.schema is None:
                raise FileNotFoundError(f"No table has been written to {self.path}")
            return self.spark.createDataFrame([], self.schema).limit(0)
        upsert_dirs = [
            self._folder(version) for version in versions if version["kind"] == "upsert"
        ]
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        base_df = reader.parquet(
            *[
                self._folder(version)
                for version in versions
                if version["kind"] != "upsert"
            ]
        )
        if not upsert_dirs:
            return base_df
        if self.key:
            changelog_schema = (
                StructType(list(base_df.schema))
                .add("_removed", "boolean")
                .add("_version", "integer")
            )
            return _apply_upserts(
                base_df,
                self.spark.read.schema(changelog_schema).parquet(*upsert_dirs),
                self.key,
            )
        changes = self.spark.read.parquet(*upsert_dirs)
        return _apply_upserts(
            base_df, changes, changes.schema["_version"].metadata["key"]
        )

    def publish(
        self, write_fn: Callable[[str], None], kind: str = "full", label: str = ""
    ) -> str:
        """Call ``write_fn`` with the next version directory, commit the version, and return the directory."""
        version_dir = f"{self.path}/v{self._next_number():08}-{kind}" + (
            f"-{label}" if label else ""
        )
        write_fn(version_dir)
        fs, success_marker = resolve_hadoop_path(self.spark, f"{version_dir}/_SUCCESS")
        fs.createNewFile(success_marker)
        return version_dir

    def write(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table and return the data read back from storage."""
        if "month_end" in self.key:
            # Upserts look up a few months at a time, so clustering by month lets them skip the other files.
            df = df.hint("rebalance", "month_end").sortWithinPartitions("month_end")
        return self.spark.read.schema(df.schema).parquet(
            self.publish(df.write.parquet, "full", label)
        )

    def append(self, df: DataFrame, label: str) -> None:
        """Append rows to an unkeyed table, unless a version with this label is already committed."""
        if not self.has_applied(label):
            self.publish(df.write.parquet, "append", label)

    def upsert(
        self, df: DataFrame, label: str = "", removed: DataFrame | None = None
    ) -> None:
        """Upsert the rows of ``df`` and delete the ``removed`` keys, writing only these changes."""
        changes = df.withColumn("_removed", lit(False))
        if removed is not None:
            tombstones = removed.select(*self.key, lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        # Store the key in column metadata so that readers do not need to supply it.
        version_col = lit(self._next_number()).alias(
            "_version", metadata={"key": self.key}
        )
        changes = changes.select("*", version_col)
        n_versions = len(self._current())
        if n_versions == 0:
            self.write(df, label)
        elif n_versions > COMPACT_AFTER:
            self.write(_apply_upserts(self.read(), changes, self.key), label)
        else:
            self.publish(changes.write.parquet, "upsert", label)

    def _versions(self) -> list[re.Match]:
        fs, hadoop_path = resolve_hadoop_path(self.spark, self.path)
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        names = sorted(entry.getPath().getName() for entry in entries)
        return [version for version in map(VERSION_PATTERN.fullmatch, names) if version]

    def _current(self) -> list[re.Match]:
        """Return the committed versions, starting from the latest full snapshot."""
        current = []
        for version in filter(self._committed, reversed(self._versions())):
            current.insert(0, version)
            if version["kind"] == "full":
                break
        return current

    def _next_number(self) -> int:
        return 1 + max(
            (int(version["number"]) for version in self._versions()), default=0
        )

    def _committed(self, version: re.Match) -> bool:
        return path_exists(self.spark, f"{self._folder(version)}/_SUCCESS")

    def _folder(self, version: re.Match) -> str:
        return f"{self.path}/{version[0]}"


@dataclass(frozen=True)
class OutputFolder:
    """The output directory for a job's tables. With ``resume``, existing tables are not recomputed."""

    spark: SparkSession
    path: str
    resume: bool = False

    @classmethod
    def at(
        cls, spark: SparkSession, path: str | None, resume: bool = False
    ) -> OutputFolder:
        """Use ``path`` or, if None, a temporary directory under the checkpoint directory, deleted when Spark exits."""
        if path is None:
            path = f"{get_checkpoint_dir(spark)}/factorloom-{uuid.uuid4().hex}"
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
        return cls(spark, str(path), resume)

    def __truediv__(self, name: str) -> OutputFolder:
        return replace(self, path=f"{self.path}/{name}")

    def table(
        self, name: str, schema: StructType | None = None, key: Sequence[str] = ()
    ) -> Table:
        return Table(self.spark, f"{self.path}/{name}", schema, key)

    def is_done(self, name: str) -> bool:
        return self.resume and self.table(name).exists()

    def write(self, name: str, data: DataFrame | Callable[[], DataFrame]) -> DataFrame:
        """Write a table and read it back. Pass a callable if building the DataFrame itself triggers Spark jobs."""
        if self.is_done(name):
            return self.table(name).read()
        return self.table(name).write(data if isinstance(data, DataFrame) else data())
