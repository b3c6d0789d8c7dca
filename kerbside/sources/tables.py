"""Parquet tables with idempotent loads."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    lit,
    octet_length,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from kerbside.operators.joins import (
    join_on_key,
    semi_join,
    aggregate_new_keys,
    anti_join,
)
from kerbside.sources import storage
from kerbside.sources.swaps import SUCCESS_MARKER, TableSwap

BROADCAST_KEY_BYTES = 32 * 1024 * 1024
SMALL_FILE_BYTES = 4 * 1024 * 1024

_BYTES_PER_BROADCAST_ROW = 48
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STREAM_MANIFEST = "_spark_metadata"


class TableError(RuntimeError):
    """Raised when a directory exists but cannot be used as the expected table."""


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files with a fixed schema and a single writer at a time.

    ``key`` identifies a row in ``append_new`` and ``merge``. Key comparison is null-safe;
    ``key_has_nulls=False`` declares the key non-null, which lets a load reuse an earlier
    shuffle on the key. Partition columns must be integers or dates. ``added`` lists the
    columns that may be missing from older files, where they are read as null.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    key_has_nulls: bool = True
    added: tuple[str, ...] = ()

    def read(self, *, missing_ok: bool = False) -> DataFrame:
        """Read the table's current rows. Stored column names are matched case-insensitively.

        Raises ``TableError`` if a file swap is unfinished, rather than returning partial data.
        """
        if self._swap.is_unfinished():
            raise TableError(
                f"{self.path} is in the middle of a swap; if its job has stopped, run the command recover"
            )
        if missing_ok and not storage.exists(self.spark, self.path):
            return self._no_rows()
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def recovered(self) -> "Table":
        """Complete any interrupted swap and return the table. Only for jobs allowed to write to the lake."""
        self._swap.finish()
        return self

    def stored(self) -> DataFrame | None:
        """Validate the table and return its existing rows, or None on an initial load.

        Only a missing or empty directory counts as an initial load. Treating an unreadable table
        as empty would load every row again, so all other errors are raised.
        """
        self._swap.finish()
        if not storage.exists(self.spark, self.path):
            return None
        try:
            stored_columns = {
                name.lower() for name in self.spark.read.parquet(self.path).columns
            }
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return None
            raise
        if missing := [
            name
            for name in self.schema.names
            if name not in stored_columns and name not in self.added
        ]:
            raise TableError(f"{self.path} lacks the columns {', '.join(missing)}")
        # Inference stops at a directory with no partitions left, so it may return only a prefix of the columns.
        partition_columns = storage.infer_partition_columns(self.spark, self.path)
        if partition_columns != self.partition_by[: len(partition_columns) or None]:
            raise TableError(
                f"{self.path} is partitioned by {list(partition_columns)}, not by {list(self.partition_by)}"
            )
        return self.read()

    def with_text_columns(self, names: Sequence[str]) -> "Table":
        """Return this table with extra string columns appended to its schema."""
        extended_schema = StructType(
            [*self.schema, *(StructField(name, StringType()) for name in names)]
        )
        return replace(self, schema=extended_schema, added=(*self.added, *names))

    def is_fed_by_stream(self) -> bool:
        """Return whether the directory contains the metadata log of Spark's streaming file sink."""
        return storage.exists(self.spark, f"{self.path}/{_STREAM_MANIFEST}")

    def files(self) -> DataFrame:
        """Snapshot the paths of the non-empty data files to a scratch table, for ``read_since`` to use after a load."""
        return storage.materialize(
            self.read().select(col("_metadata.file_path").alias("_file")).distinct()
        )

    def read_since(self, files_df: DataFrame) -> DataFrame:
        """Read all rows, setting ``is_new`` to true for rows from files not listed in ``files_df``."""
        df = self.read().withColumn("_file", col("_metadata.file_path"))
        flagged_df = df.join(files_df.withColumn("is_new", lit(False)), "_file", "left")
        return flagged_df.drop("_file").fillna({"is_new": True})

    def retired_versions(self, older_than: timedelta = timedelta(0)) -> list[str]:
        """Return the paths of versions retired at least ``older_than`` ago. Jobs do not use them as input."""
        return self._swap.retired_versions(older_than)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not yet in the table."""
        stored_df = self.stored()
        return (
            df
            if stored_df is None
            else anti_join(df, stored_df, self.key, self.key_has_nulls)
        )

    def unseen_keys(self, df: DataFrame, *aggregations: Column) -> DataFrame:
        """Return one row per key in ``df`` that is not yet in the table, with the given aggregations."""
        stored_df = self.stored()
        return aggregate_new_keys(
            df,
            self._no_rows() if stored_df is None else stored_df,
            self.key,
            *aggregations,
        )

    def skip_loaded_files(self, df: DataFrame, key: Column) -> DataFrame:
        """Filter a source table's rows, skipping files written before its earliest file with a new key.

        This table's key must be a single column. ``key`` derives it from a source row, and is null for rows
        that are never loaded. Only keys are read and shuffled to find that file, so history adds little cost.
        Modification times only order the files: no new row is skipped even if they are inaccurate.
        """
        stored_df = self.stored()
        if stored_df is None:
            return df
        modified_at = unix_micros(col("_metadata.file_modification_time"))
        keys_df = df.select(key.alias(*self.key), modified_at.alias("_written")).dropna(
            subset=self.key
        )
        new_keys_df = aggregate_new_keys(
            keys_df, stored_df, self.key, F.min("_written").alias("_written")
        )
        (min_modified_at,) = new_keys_df.agg(F.min("_written")).first()
        return df.filter(modified_at >= lit(min_modified_at))

    def unseen_in_batch(
        self, df: DataFrame, broadcast_bytes: int = BROADCAST_KEY_BYTES
    ) -> DataFrame:
        """Like ``unseen``, for a batch that is cheap to recompute and usually small relative to the table.

        If the estimated size of the batch's keys is at most ``broadcast_bytes``, they are broadcast to
        avoid shuffling the stored keys for every batch. If the key includes the partition columns,
        only the partitions present in the batch are scanned.
        """
        stored_df = self.stored()
        if stored_df is None:
            return df
        stored_keys = stored_df.select(*self.key)
        batch_keys = df.select(*self.key)
        partition_dir = self._partition_folder()
        key_length = octet_length(concat_ws("", *self.key))
        key_bytes, batch_dirs = df.agg(
            F.sum(key_length + _BYTES_PER_BROADCAST_ROW), collect_set(partition_dir)
        ).first()
        if self._key_fixes_partition:
            stored_keys = stored_keys.filter(partition_dir.isin(batch_dirs))
        if (key_bytes or 0) <= broadcast_bytes:
            stored_keys = join_on_key(
                stored_keys,
                broadcast(batch_keys),
                self.key,
                "left_semi",
                self.key_has_nulls,
            )
        return anti_join(df, stored_keys, self.key, self.key_has_nulls)

    def differences(self, df: DataFrame) -> DataFrame:
        """Return the new and changed rows, with ``merge_action`` set to ``inserted`` or ``updated``."""
        stored_df, df = self.stored(), df.to(self.schema)
        if stored_df is None:
            return df.withColumn("merge_action", lit("inserted"))
        row = struct(*self.schema.names)
        stored_row = col("_before")
        joined_df = join_on_key(
            df,
            stored_df.select(*self.key, row.alias("_before")),
            self.key,
            "left",
            self.key_has_nulls,
        )
        action = (
            when(stored_row.isNull(), "inserted")
            .otherwise("updated")
            .alias("merge_action")
        )
        # Deduplicate, because a merge interrupted between two partitions can leave the same key in both.
        return (
            joined_df.filter(~row.eqNullSafe(stored_row))
            .select(*self.schema.names, action)
            .distinct()
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._swap.finish()
        self._writer(df).mode("append").parquet(self.path)

    def append_if_any(self, df: DataFrame) -> None:
        """Like ``append``, but avoid adding an empty file to an existing table. ``df`` may be evaluated twice."""
        if not (
            storage.exists(self.spark, f"{self.path}/{SUCCESS_MARKER}") and df.isEmpty()
        ):
            self.append(df)

    def append_new(self, df: DataFrame) -> None:
        """Append the rows whose key is not yet in the table. Keys must be unique in ``df``."""
        self.append(self.unseen(df))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table. Use only for tables that can be rebuilt if the write fails."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, which may be derived from the table itself.

        The table is unchanged until the new files are fully written. The old files are moved to
        ``<path>.retired`` rather than deleted.
        """
        self._swap.whole(self._writer(df))

    def replace_partitions(self, df: DataFrame) -> None:
        """Like ``replace``, but only for the partitions present in ``df``."""
        self._swap.partitions(self._writer(df), [])

    def merge(self, changes_df: DataFrame, keep: Column | None = None) -> None:
        """Upsert ``changes_df`` into the table by key.

        If ``keep`` is false or null for a change, the stored row is deleted instead. ``changes_df`` must
        have unique keys, and is read several times, so it should be cached or materialized. Only the
        affected partitions are fully read and rewritten.
        """
        keep = lit(True) if keep is None else keep.eqNullSafe(True)
        stored_df = self.stored()
        if stored_df is None:
            self.append(changes_df.filter(keep))
        elif self.partition_by:
            self._merge_partitions(stored_df, changes_df, keep)
        elif changes_df.count():
            self.replace(self._merged(stored_df, changes_df, keep))

    def redact(
        self,
        find_affected: Callable[[DataFrame], DataFrame],
        redact_rows: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``redact_rows`` to each partition with rows matched by ``find_affected``, retaining no old files.

        Retired versions of the table are redacted too. Redaction must not leave a partition empty.
        """
        self._swap.retire_abandoned()
        for version in (
            self,
            *(replace(self, path=path) for path in self.retired_versions()),
        ):
            df = version.recovered().read(missing_ok=True)
            partition_dir = self._partition_folder()
            if affected_dirs := self._folders_holding(find_affected(df)):
                version._swap.in_place(
                    version._writer(
                        redact_rows(df.filter(partition_dir.isin(affected_dirs)))
                    )
                )

    def pack(self, small_file_bytes: int = SMALL_FILE_BYTES) -> int:
        """Compact partitions with multiple files averaging under ``small_file_bytes``; return the number compacted.

        The data is unchanged. An unpartitioned table counts as one partition.
        """
        stored_df = self.stored()
        if stored_df is None:
            return 0
        partition_dir = self._partition_folder()
        files_df = stored_df.select(
            partition_dir.alias("folder"), "_metadata.file_name", "_metadata.file_size"
        ).distinct()
        has_small_files = (count("*") > 1) & (avg("file_size") < small_file_bytes)
        # Collects only one row per partition.
        dirs_to_compact = [
            name
            for name, is_small in files_df.groupBy("folder")
            .agg(has_small_files)
            .collect()
            if is_small
        ]
        if dirs_to_compact and self.partition_by:
            self._swap.partitions(
                self._writer(stored_df.filter(partition_dir.isin(dirs_to_compact))),
                dirs_to_compact,
            )
        elif dirs_to_compact:
            self.replace(stored_df.hint("rebalance"))
        return len(dirs_to_compact)

    def _no_rows(self) -> DataFrame:
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(0).select(*null_columns).filter(lit(False))

    def _merged(
        self, stored_df: DataFrame, changes_df: DataFrame, keep: Column
    ) -> DataFrame:
        unchanged_df = anti_join(stored_df, changes_df, self.key, self.key_has_nulls)
        return unchanged_df.unionByName(
            changes_df.filter(keep).select(*self.schema.names)
        )

    def _merge_partitions(
        self, stored_df: DataFrame, changes_df: DataFrame, keep: Column
    ) -> None:
        partition_dir = self._partition_folder()
        partitions_df = changes_df.select(
            partition_dir.alias("folder"), keep.alias("gains")
        )
        if not self._key_fixes_partition:
            matched_df = semi_join(stored_df, changes_df, self.key, self.key_has_nulls)
            partitions_df = partitions_df.union(
                matched_df.select(partition_dir, lit(False))
            )
        # Collects only one row per partition.
        affected_partitions = dict(
            partitions_df.groupBy("folder").agg(F.max("gains")).collect()
        )
        if affected_partitions:
            merged_df = self._merged(
                stored_df.filter(partition_dir.isin(list(affected_partitions))),
                changes_df,
                keep,
            )
            self._swap.partitions(self._writer(merged_df), affected_partitions)

    def _folders_holding(self, df: DataFrame) -> list[str]:
        """Return the partition directories present in ``df``. For an unpartitioned table, one row is enough to check."""
        partition_dir = self._partition_folder()
        if self.partition_by:
            return df.agg(collect_set(partition_dir)).first()[0]
        return [name for (name,) in df.select(partition_dir).take(1)]

    def _partition_folder(self) -> Column:
        path_segments = (
            concat(
                lit(f"{name}="),
                coalesce(col(name).cast("string"), lit(_NULL_PARTITION)),
            )
            for name in self.partition_by
        )
        return concat_ws("/", *path_segments)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.is_fed_by_stream():
            raise TableError(
                f"{self.path} is fed by a stream; readers would not see rows written by a batch job"
            )
        df = df.to(self.schema)
        if self.partition_by:
            # Rebalance to write few files per partition while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        return df.write.partitionBy(*self.partition_by)

    @property
    def _key_fixes_partition(self) -> bool:
        return set(self.partition_by) <= set(self.key)

    @property
    def _swap(self) -> TableSwap:
        return TableSwap(
            self.spark, self.path.rstrip("/"), self.schema, self.partition_by
        )
