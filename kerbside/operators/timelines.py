"""Skew-resistant operators on time-ordered events per key. Timestamps are non-null whole seconds.

A window partitioned only by key would sort all of a hot key's events in one task. Each operator
therefore either pre-aggregates the events into time slots, whose number depends on the time range
rather than the data volume, or range-partitions them into equal blocks and merges the block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    desc_nulls_first,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    map_from_entries,
    max_by,
    pmod,
    sequence,
    size,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from kerbside.functions.clock import DAY, HOUR, slot
from kerbside.sources.storage import materialize

_UNSALTED_SPANS = 16


def sessionize(
    events: DataFrame,
    key: Sequence[str],
    at: str,
    gap: Column | int,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Group each key's events into sessions that end after more than ``gap`` seconds of inactivity.

    ``gap`` may depend on the key columns. ``aggregations`` maps columns to ``F.sum``, ``F.min`` or
    ``F.max``. Returns the key, ``first_at``, ``last_at`` and the aggregated columns.
    """
    agg_cols = [agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    # Events in the same slot of width ``gap`` always share a session, so they are pre-aggregated.
    slots = events.groupBy(*key, slot(col(at), gap).alias("_slot")).agg(
        F.min(at).alias("first_at"), F.max(at).alias("last_at"), *agg_cols
    )
    key_window = Window.partitionBy(*key).orderBy("_slot")
    is_new_session = col("first_at") - lag("last_at").over(key_window) > gap
    numbered = slots.withColumn("_opens", is_new_session).withColumn(
        "_session", count_if("_opens").over(key_window)
    )
    session_bounds = F.min("first_at").alias("first_at"), F.max("last_at").alias(
        "last_at"
    )
    return (
        numbered.groupBy(*key, "_session")
        .agg(*session_bounds, *agg_cols)
        .drop("_session")
    )


def find_value_runs(
    events: DataFrame,
    key: str,
    value: str,
    at: str,
    tie_break: str,
    num_blocks: int | None = None,
) -> DataFrame:
    """Find each key's maximal runs of consecutive events with the same ``value`` (gaps and islands).

    The key and value must be non-null. Returns the key, ``run`` (from 1), the value, ``first_at``,
    ``next_at`` (the start of the next run, null for the last) and ``rows``.

    The events are range-partitioned into ``num_blocks`` blocks of about equal size, by default one
    per shuffle partition. This also splits a key whose events all have the same timestamp.
    """
    sort_cols = (key, at, tie_break)
    partitioned = (
        events.repartitionByRange(num_blocks, *sort_cols)
        if num_blocks
        else events.repartitionByRange(*sort_cols)
    )
    # Materialize, because re-evaluation could produce different partition boundaries.
    partial_runs = materialize(
        _find_runs_within_blocks(
            partitioned.withColumn("_block", spark_partition_id()), value, *sort_cols
        )
    )
    linked_runs = partial_runs.join(
        _link_adjacent_blocks(partial_runs, key, value), [key, "_block"]
    )
    return linked_runs.groupBy(
        key, (col("_runs_before") + col("_piece")).alias("run"), value
    ).agg(
        F.min("first_at").alias("first_at"),
        max_by(coalesce("next_at", "_next_block_at"), "_block").alias("next_at"),
        F.sum("rows").alias("rows"),
    )


def _find_runs_within_blocks(
    events: DataFrame, value: str, key: str, at: str, tie_break: str
) -> DataFrame:
    block_window = Window.partitionBy(key, "_block")
    ordered_window = block_window.orderBy(at, tie_break)
    flagged = events.withColumn(
        "_changes", ~col(value).eqNullSafe(lag(value).over(ordered_window))
    )
    numbered = flagged.withColumn("_piece", count_if("_changes").over(ordered_window))
    partial_runs = numbered.groupBy(key, "_block", "_piece", value).agg(
        F.min(at).alias("first_at"), count("*").alias("rows")
    )
    return partial_runs.withColumn(
        "next_at", lead("first_at").over(block_window.orderBy("_piece"))
    )


def _link_adjacent_blocks(partial_runs: DataFrame, key: str, value: str) -> DataFrame:
    """Return, per key and block, the number of runs that ended before it and the next block's start time."""
    is_first = col("_piece") == 1
    is_last = col("next_at").isNull()
    # At most two partial runs per block enter the window over the whole key.
    key_window = Window.partitionBy(key).orderBy("_block", "_piece")
    continues_run = is_first & col(value).eqNullSafe(lag(value).over(key_window))
    runs_started = when(is_first, (~continues_run).cast("long")).otherwise(
        col("_piece") - 1
    )
    boundary_runs = partial_runs.filter(is_first | is_last).withColumns(
        {"_begun": runs_started, "_next_block_at": lead("first_at").over(key_window)}
    )
    run_offsets = boundary_runs.withColumn(
        "_runs_before", F.sum("_begun").over(key_window) - col("_piece")
    )
    return run_offsets.filter(is_last).select(
        key, "_block", "_runs_before", "_next_block_at"
    )


def asof_join_forward(
    events: DataFrame,
    candidates: DataFrame,
    key: str,
    at: str,
    label_col: str,
    slot_seconds: int = DAY,
) -> DataFrame:
    """Match each event to the earliest candidate with the same key at or after its timestamp.

    Adds ``next_label`` and ``gap_seconds``, both null if there is no match. Ties are broken by the
    smallest ``label_col``, which must be non-null.

    Both sides are aggregated to one row per key and second, and each time slot is backfilled with
    the first candidate after it. A window partition therefore holds either one slot's seconds or
    one row per slot, and no event-candidate pairs are generated.
    """
    candidate = struct(col(at).alias("at"), col(label_col).alias("label"))
    combined = candidates.select(key, at, candidate.alias("_offer")).unionByName(
        events.select(key, at, lit(True).alias("_asks")), allowMissingColumns=True
    )
    per_second = combined.groupBy(key, at).agg(
        F.min("_offer").alias("_offer"), F.max("_asks").alias("_asks")
    )
    per_second = materialize(
        per_second.withColumn("_slot", slot(col(at), slot_seconds))
    )

    later_slots_window = (
        Window.partitionBy(key)
        .orderBy(desc("_slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_slot = per_second.groupBy(key, "_slot").agg(F.min("_offer").alias("_offer"))
    backfilled = per_slot.withColumn("_offer", F.min("_offer").over(later_slots_window))
    lookahead_window = Window.partitionBy(key, "_slot").orderBy(desc_nulls_first(at))
    matches = per_second.unionByName(backfilled, allowMissingColumns=True).withColumn(
        "_next", F.min("_offer").over(lookahead_window)
    )
    joined = events.join(
        matches.filter("_asks").select(key, at, "_next"), [key, at], "left"
    )
    gap = col("_next.at") - col(at)
    return joined.select(
        *events.columns,
        col("_next.label").alias("next_label"),
        gap.alias("gap_seconds")
    )


def asof_join_forward_within(
    events: DataFrame,
    candidates: DataFrame,
    key: str,
    at: str,
    label_col: str,
    horizon: int,
    slot_seconds: int = DAY,
) -> DataFrame:
    """Match each event to the earliest candidate with the same key that is 1 to ``horizon`` seconds later.

    Adds ``next_label`` and ``gap_seconds``, both null if there is no match. Ties are broken by the
    smallest ``label_col``, which must be non-null.

    Both sides are aggregated to one row per key and second, so a window partition holds at most the
    seconds of one slot plus one horizon, and no event-candidate pairs are generated.
    """
    combined = candidates.select(key, at, col(label_col).alias("_label")).unionByName(
        events.select(key, at, lit(True).alias("_asks")), allowMissingColumns=True
    )
    per_second = combined.groupBy(key, at).agg(
        F.min("_label").alias("_label"), F.max("_asks").alias("_asks")
    )

    # Replicate rows near the start of a slot into the previous slot, whose events they may also match.
    own_slot = slot(col(at), slot_seconds)
    replicated = per_second.withColumn(
        "_slot", explode(sequence(slot(col(at) - horizon, slot_seconds), own_slot))
    )
    lookahead_window = (
        Window.partitionBy(key, "_slot")
        .orderBy(desc(at))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    match_cols = {
        "next_label": last("_label", ignorenulls=True).over(lookahead_window),
        "gap_seconds": F.min(when(col("_label").isNotNull(), col(at))).over(
            lookahead_window
        )
        - col(at),
    }
    is_match = (
        col("_asks") & (col("_slot") == own_slot) & (col("gap_seconds") <= horizon)
    )
    matches = (
        replicated.withColumns(match_cols).filter(is_match).select(key, at, *match_cols)
    )
    return events.join(matches, [key, at], "left").select(*events.columns, *match_cols)


def find_overlapping_intervals(
    intervals: DataFrame,
    key: str,
    label_col: str,
    start_col: str,
    end_col: str,
    slot_seconds: int = HOUR,
) -> DataFrame:
    """Return the pairs of intervals with the same key in which the second starts before the first ends.

    Intervals are ordered by start, then by their unique ``label_col``; one with a null ``end_col`` can only
    be second. Returns ``first_label``, ``second_label``, the key and ``gap_seconds`` between the starts.

    Intervals are equi-joined on timestamp. In each slot it covers, an interval is exploded into either
    its own seconds or the start times of other intervals, whichever are fewer. The join therefore
    produces very few non-overlapping pairs, however dense a slot is. The n intervals that share a hot
    start time are salted into sqrt(n) buckets to spread their pairs across tasks.
    """
    start = col(start_col)
    end = col(end_col)
    start_count = col("count")
    starts = intervals.groupBy(key, start_col).count()
    starts = materialize(
        starts.withColumn(
            "_salts", when(start_count > _UNSALTED_SPANS, ceil(sqrt(start_count)))
        )
    )
    slots = starts.groupBy(key, slot(start, slot_seconds).alias("_slot")).agg(
        collect_list(start_col).alias("_seconds"),
        F.sum(start_count).alias("_spans"),
        map_from_entries(
            collect_list(when(isnotnull("_salts"), struct(start_col, "_salts")))
        ).alias("_salts"),
    )
    covered_slots = explode(
        sequence(slot(start, slot_seconds), slot(end - 1, slot_seconds))
    ).alias("_slot")
    first_intervals = intervals.filter(end > start).select(
        key, col(label_col).alias("first_label"), start_col, end_col, covered_slots
    )

    # An interval's own start time only matters in a slot where some intervals share a start time.
    earliest = when(col("_spans") > size("_seconds"), start).otherwise(start + 1)
    low = greatest(earliest, col("_slot") * slot_seconds)
    high = least(end, (col("_slot") + 1) * slot_seconds) - 1
    # Spark's size estimate ignores the explode, so force a sort-merge join to avoid broadcasting that side.
    interval_slots = (
        first_intervals.hint("merge").join(slots, [key, "_slot"]).filter(low <= high)
    )
    probe_seconds = when(high - low < size("_seconds"), sequence(low, high)).otherwise(
        F.filter("_seconds", lambda second: second.between(low, high))
    )
    all_salts = explode(
        sequence(lit(0), coalesce(col("_salts")[col("_second")], lit(1)) - 1)
    )
    probes = interval_slots.withColumn("_second", explode(probe_seconds)).withColumn(
        "_salt", all_salts
    )

    salt = pmod(xxhash64(label_col), coalesce("_salts", lit(1)))
    with_salt_counts = intervals.join(
        materialize(starts.dropna(subset="_salts")), [key, start_col], "left"
    )
    second_intervals = with_salt_counts.withColumns(
        {"second_label": col(label_col), "_second": start, "_salt": salt}
    )

    def repartition_by_join_key(df: DataFrame, *columns: str) -> DataFrame:
        # Without an explicit partition count, Spark would size the join's tasks by their small input, not their output.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.select(
            *columns, struct(key, "_second", "_salt").alias("_part")
        ).repartition(num_partitions, "_part")

    left_df = repartition_by_join_key(
        probes, key, "first_label", start_col, "_second"
    ).hint("merge")
    pairs = left_df.join(
        repartition_by_join_key(second_intervals, "second_label"), "_part"
    )
    gap = col("_second") - start
    pairs = pairs.filter((gap > 0) | (col("first_label") < col("second_label")))
    return pairs.select("first_label", "second_label", key, gap.alias("gap_seconds"))


def compute_daily_peak_concurrency(
    intervals: DataFrame, key: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Compute the ``peak`` number of concurrent intervals per key and epoch ``day``, first reached at ``peak_at``.

    Also returns ``spans``, the number of intervals that overlap the day, and ``span_seconds``, their
    total duration within it. Intervals are half-open, [start, end), and are split at midnight. Starts
    and ends are aggregated per second, so a window partition holds at most one day's seconds.
    """
    start = col(start_col)
    end = col(end_col)
    midnight = col("day") * DAY
    daily_intervals = intervals.filter(end > start).withColumn(
        "day", explode(sequence(slot(start, DAY), slot(end - 1, DAY)))
    )
    start_event = struct(
        greatest(start, midnight).alias("_at"), lit(1).alias("_change")
    )
    end_event = struct(
        least(end, midnight + DAY).alias("_at"), lit(-1).alias("_change")
    )
    deltas = daily_intervals.select(*key, "day", inline(array(start_event, end_event)))
    per_second = deltas.groupBy(*key, "day", "_at").agg(
        F.sum("_change").alias("_change"), count_if(col("_change") > 0).alias("_opened")
    )
    concurrency = per_second.withColumn(
        "_open", F.sum("_change").over(Window.partitionBy(*key, "day").orderBy("_at"))
    )
    return concurrency.groupBy(*key, "day").agg(
        F.sum("_opened").alias("spans"),
        F.sum((midnight - col("_at")) * col("_change")).alias("span_seconds"),
        F.max("_open").alias("peak"),
        F.min(struct(-col("_open"), "_at"))["_at"].alias("peak_at"),
    )
