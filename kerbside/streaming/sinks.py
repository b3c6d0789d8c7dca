"""Idempotent sink tables for streaming results: writing a batch twice has the same effect as writing it once."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    desc,
    lit,
    struct,
    trunc,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

from kerbside.operators.joins import join_on_key
from kerbside.operators.ranking import top_k_per_group
from kerbside.schema import BIGINT, DATE, layout
from kerbside.session import cached
from kerbside.sources.tables import Table
from kerbside.streaming.runtime import StreamConfig

VERSIONS_PER_PERIOD = 64


class WindowTable:
    """Merge-on-read table of window aggregates, keyed by ``window_start`` and ``group``.

    Updates append the changed windows with a higher ``version``, so an interrupted write leaves
    existing windows intact, and ``read`` returns the latest version of each. The table is
    partitioned by month, or by day if ``daily``. A partition that reaches ``max_versions`` is
    compacted to its latest rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        group: Sequence[str] = (),
        daily: bool = False,
        max_versions: int = VERSIONS_PER_PERIOD,
    ):
        table_schema = StructType(
            [
                *schema.toNullable(),
                *layout(is_kept=BooleanType(), version=BIGINT, period=DATE),
            ]
        )
        self._table = Table(
            spark,
            path,
            table_schema,
            ("period", "window_start", *group),
            partition_by=("period",),
        )
        self._names = schema.names
        self._daily = daily
        self._max_versions = max_versions

    def update(self, windows: DataFrame, keep: Column | None = None) -> None:
        """Upsert changed windows. If ``keep`` is given, delete the windows for which it is false or null."""
        is_kept = lit(True) if keep is None else keep.eqNullSafe(True)
        with cached(
            windows.withColumns({"is_kept": is_kept, "period": self._period()})
        ) as updates:
            periods = self._periods_of(updates)
            versions = self._versions(periods)
            latest_version, n_versions = versions.agg(
                zeroifnull(F.max("version")), count_distinct("version")
            ).first()

            row = struct(*self._names)
            existing = (
                self._latest(versions)
                .filter("is_kept")
                .select(*self._table.key, row.alias("_stored"))
            )
            joined = join_on_key(updates, existing, self._table.key, "left")
            changed_rows = joined.filter(
                ~when(col("is_kept"), row).eqNullSafe(col("_stored"))
            )
            self._table.append(
                changed_rows.withColumn("version", lit(latest_version + 1))
            )
        if n_versions + 1 >= self._max_versions:
            self._table.replace_partitions(
                self._latest(self._versions(periods)).withColumn("version", lit(0))
            )

    def follow(
        self, windows: DataFrame, config: StreamConfig, keep: Column | None = None
    ) -> StreamingQuery:
        """Start a query that updates the table after every micro-batch, without waiting for windows to close."""
        return config.deliver(windows, lambda updates, _: self.update(updates, keep))

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Return the latest version of each window, optionally only from partitions covering the ``around`` windows."""
        versions = (
            self._table.read(missing_ok=True)
            if around is None
            else self._versions(self._periods_of(around))
        )
        return self._latest(versions).filter("is_kept").select(*self._names)

    def _period(self) -> Column:
        day = col("window_start").cast("date")
        return day if self._daily else trunc(day, "month")

    def _periods_of(self, windows: DataFrame) -> list[datetime.date]:
        return windows.agg(collect_set(self._period())).first()[0]

    def _versions(self, periods: list[datetime.date]) -> DataFrame:
        return (
            self._table.recovered()
            .read(missing_ok=True)
            .filter(col("period").isin(periods))
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        # Legacy rows written before versioning have null ``version`` and ``is_kept``, and rank as the oldest.
        return top_k_per_group(
            versions, self._table.key, [desc("version")], 1, "_age"
        ).fillna({"is_kept": True})


class BatchTable:
    """Table partitioned by batch ID. A retried batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = path
        self._schema = schema.toNullable()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to its partition."""
        Table(self._spark, f"{self._path}/batch={batch_id}", self._schema).overwrite(df)

    def read(self) -> DataFrame:
        """Return the rows of all batches, with the batch ID in the ``batch`` column."""
        table_schema = StructType([*self._schema, StructField("batch", BIGINT)])
        return Table(self._spark, self._path, table_schema).read(missing_ok=True)
