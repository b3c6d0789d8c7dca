"""Crash-safe replacement of a table's files, with no data loss if a job is interrupted.

New files are first staged next to the table. Old files are moved to a new directory under
``<table>.retired`` rather than deleted, and are overwritten only when they must not be retained.
"""

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from kerbside.sources import storage

SUCCESS_MARKER = "_SUCCESS"

_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S"
_VERSION_NAME_PATTERN = re.compile(r"\d{8}T\d{6}-[0-9a-f]{8}")


@dataclass(frozen=True)
class TableSwap:
    """Stages, commits and recovers file swaps for the table at ``path``."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...]

    def whole(self, writer: DataFrameWriter) -> None:
        """Replace the entire table with the writer's output."""
        self._stage(writer)
        self.retire(self.path)
        storage.move(self.spark, self._staged, self.path)

    def partitions(
        self, writer: DataFrameWriter, partition_dirs: Iterable[str]
    ) -> None:
        """Replace partitions with the writer's output. Any in ``partition_dirs`` that get no rows are emptied."""
        self._stage(writer)
        for partition_dir in partition_dirs:
            storage.ensure_dir(self.spark, f"{self._staged}/{partition_dir}")
        # This rename is the commit point: from here on, ``finish`` can resume the swap after any interruption.
        storage.move(self.spark, self._staged, self._incoming)
        self.finish()

    def in_place(self, writer: DataFrameWriter) -> None:
        """Overwrite the partitions present in the writer's output, using a staged copy that survives a crash."""
        self._stage(writer)
        storage.move(self.spark, self._staged, self._overwriting)
        with storage.temporary_scratch():
            self._overwrite(
                spent=f"{storage.create_scratch_dir(self.spark, 'spent', self._retired)}/copy"
            )

    def is_unfinished(self) -> bool:
        """Return whether a swap is in progress or was interrupted, in which case the table may be missing rows."""
        pending_dirs = (self._incoming, self._overwriting)
        return (
            any(storage.exists(self.spark, path) for path in pending_dirs)
            or self._is_only_staged()
        )

    def finish(self) -> None:
        """Complete any swap that was interrupted after its new files were written."""
        spark = self.spark
        if self._is_only_staged():
            storage.move(spark, self._staged, self.path)
        if storage.exists(spark, self._incoming):
            retired_dir = self._new_retired_folder()
            for partition_dir in storage.list_partition_dirs(
                spark, self._incoming, len(self.partition_by)
            ):
                if storage.exists(spark, f"{self.path}/{partition_dir}"):
                    storage.move(
                        spark,
                        f"{self.path}/{partition_dir}",
                        f"{retired_dir}/{partition_dir}",
                    )
                storage.move(
                    spark,
                    f"{self._incoming}/{partition_dir}",
                    f"{self.path}/{partition_dir}",
                )
            storage.move(spark, self._incoming, f"{retired_dir}/_incoming")
        if storage.exists(spark, self._overwriting):
            self._overwrite(spent=self._new_retired_folder())

    def retire_abandoned(self) -> None:
        """Complete any committed swap, and retire the staged files left by an uncommitted one."""
        self.finish()
        self.retire(self._staged)

    def retire(self, path: str) -> None:
        """Archive a directory as a new retired version, if it exists."""
        if storage.exists(self.spark, path):
            storage.move(self.spark, path, self._new_retired_folder())

    def retired_versions(self, older_than: timedelta = timedelta(0)) -> list[str]:
        """Return the paths of versions retired at least ``older_than`` ago, oldest first."""
        cutoff = f"{datetime.now(timezone.utc) - older_than:{_TIMESTAMP_FORMAT}}"
        names = filter(
            _VERSION_NAME_PATTERN.fullmatch,
            storage.list_subdirs(self.spark, self._retired),
        )
        return [
            f"{self._retired}/{name}"
            for name in names
            if not older_than or name.partition("-")[0] <= cutoff
        ]

    def _overwrite(self, spent: str) -> None:
        writer = (
            self.spark.read.schema(self.schema)
            .parquet(self._overwriting)
            .write.partitionBy(*self.partition_by)
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        storage.move(self.spark, self._overwriting, spent)

    def _is_only_staged(self) -> bool:
        is_complete = storage.exists(self.spark, f"{self._staged}/{SUCCESS_MARKER}")
        return is_complete and not storage.exists(self.spark, self.path)

    def _stage(self, writer: DataFrameWriter) -> None:
        self.retire_abandoned()
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(self._staged)

    def _new_retired_folder(self) -> str:
        return f"{self._retired}/{datetime.now(timezone.utc):{_TIMESTAMP_FORMAT}}-{uuid.uuid4().hex[:8]}"

    @property
    def _staged(self) -> str:
        return f"{self.path}.staged"

    @property
    def _incoming(self) -> str:
        return f"{self.path}.incoming"

    @property
    def _overwriting(self) -> str:
        return f"{self.path}.overwriting"

    @property
    def _retired(self) -> str:
        """The root directory for retired versions. If this table is itself a retired version, its parent is used."""
        parent, _, name = self.path.rpartition("/")
        return (
            parent
            if parent.endswith(".retired") and _VERSION_NAME_PATTERN.fullmatch(name)
            else f"{self.path}.retired"
        )
