"""Test the operators against brute-force results on random rows with a hot key, ties and nulls."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from kerbside.functions.clock import DAY
from kerbside.operators import dedup, graphs, joins, keys, ranking, timelines
from tests.support import (
    assert_rows,
    make_df,
    stationary_distribution,
    to_sorted_tuples,
)


@pytest.fixture
def draw():
    return random.Random(3)


def group_rows(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups.items()


def test_lookup_neither_drops_nor_duplicates_rows(spark):
    lookup_df = make_df(
        spark,
        "id int, name string",
        [(1, "b"), (1, "a"), (1, None), (2, None), (None, "nobody")],
    )
    df = make_df(spark, "id int", [(1,), (1,), (2,), (3,), (None,)])
    assert_rows(
        joins.with_lookup_value(df, "id", lookup_df, "name"),
        [(1, "a"), (1, "a"), (2, None), (3, None), (None, None)],
    )


def test_aggregate_new_keys_returns_one_total_per_new_key(spark):
    df = make_df(
        spark,
        "id string, n int",
        [(None, 1), (None, 2), ("", 4), ("a", 8), ("a", 16), ("b", None)],
    )
    for existing_keys, expected in (
        [["a", "a", "z"], {None: 3, "": 4, "b": None}],
        [[None, "b"], {"": 4, "a": 24}],
    ):
        existing_df = make_df(spark, "id string", zip(existing_keys))
        assert_rows(
            joins.aggregate_new_keys(df, existing_df, ["id"], F.sum("n")),
            expected.items(),
        )


def test_keep_min_per_key_compares_by_code_point_with_nulls_last(spark, draw):
    texts = [None, "", "B", "a", "\uffee", "\U0001f695"]
    numbers = [None, 2.0, 10.0]
    rows = [
        (
            draw.choice([0, draw.randrange(150)]),
            draw.choice(texts),
            draw.choice(numbers),
        )
        for _ in range(600)
    ]
    expected = [
        (key, *min(group, key=lambda row: [(v is None, v) for v in row]))
        for key, group in group_rows(rows)
    ]
    assert_rows(
        dedup.keep_min_per_key(
            make_df(spark, "id int, text string, number double", rows), "id"
        ),
        expected,
    )


def test_keep_first_and_last_per_key_preserve_whole_rows(spark):
    df = make_df(
        spark,
        "note string, id int, at int",
        [("z", None, 1), (None, None, 2), (None, 1, 1), ("a", 1, 2)],
    )
    assert_rows(
        dedup.keep_first_per_key(df, "id", ["at"]), [("z", None, 1), (None, 1, 1)]
    )
    assert_rows(
        dedup.keep_last_per_key(df, "id", ["at"]), [(None, None, 2), ("a", 1, 2)]
    )


def test_surrogate_key_collisions_are_resolved_deterministically(spark):
    names_df = make_df(
        spark, "name string", [(None,), ("",), *((f"place {i}",) for i in range(38))]
    )
    used_keys_df = spark.range(0, 256, 8).toDF("key")
    assigned = to_sorted_tuples(
        keys.assign_surrogate_keys(names_df, "key", used_keys_df, bits=8)
    )
    assert len({key for key, _ in assigned}) == len(assigned) == 40
    assert all(0 < key < 256 and key % 8 for key, _ in assigned)
    assert_rows(
        keys.assign_surrogate_keys(
            names_df.repartition(5), "key", used_keys_df, bits=8
        ),
        assigned,
    )


def test_rank_by_count_gives_ties_the_same_rank(spark, draw):
    rows = [
        (draw.choice([None, "a", "a"]), draw.choice([0, 1, 1, draw.randrange(50)]))
        for _ in range(200)
    ]
    expected = [
        (
            key,
            count,
            1 + sum(other > count for (other,) in group),
            sum(other for (other,) in group),
        )
        for key, group in group_rows(rows)
        for (count,) in group
    ]
    assert_rows(
        ranking.rank_by_count(
            make_df(spark, "kind string, n bigint", rows), ["kind"], "n", "rank"
        ),
        expected,
    )


@pytest.mark.parametrize("sortable_rows", [ranking.MAX_SORT_ROWS, 2])
def test_percentiles_are_exact_for_any_distribution(spark, draw, sortable_rows):
    samplers = {
        None: lambda: draw.choice(
            [None, -1e300, -2.5, 0.0, 1e-320, 3.0, math.inf, -math.inf]
        ),
        "crowded": lambda: 1000 + draw.random() * draw.choice([1, 1e-5, 1e-10]),
        "spread": lambda: draw.gauss(0, 1e6),
        "equal": lambda: 7.0,
        "unknown": lambda: None,
    }
    rows = [
        (key, sample(), draw.randint(1, 4))
        for key, sample in samplers.items()
        for _ in range(300)
    ]
    rows.append(("single", 1.5, 1))
    percentiles = {"low": 1, "median": 50, "high": 99, "top": 100}
    expected = []
    for key, group in group_rows(rows):
        if values := sorted(
            value for value, weight in group if value is not None for _ in range(weight)
        ):
            expected.append(
                (
                    key,
                    len(values),
                    *(
                        values[(len(values) * p + 99) // 100 - 1]
                        for p in percentiles.values()
                    ),
                )
            )
    df = make_df(spark, "kind string, x double, weight int", rows)
    assert_rows(
        ranking.exact_percentiles(
            df, ["kind"], "x", percentiles, "weight", sortable_rows
        ),
        expected,
    )


@pytest.fixture
def events(draw):
    """Return (key, second, label, colour) tuples, dense enough to include timestamp ties and gaps of varying length."""
    return [
        (
            draw.choice("aaaabbc"),
            draw.randrange(-300, 300),
            f"e{i}",
            draw.choice(["red"] * 4 + ["blue"]),
        )
        for i in range(400)
    ] + [("single", 5, "only", "red")]


EVENT_SCHEMA = "who string, at bigint, label string, colour string"


@pytest.mark.parametrize("gap", [1, 7])
def test_sessionize_splits_only_when_gap_is_exceeded(spark, events, gap):
    expected = []
    for key, group in group_rows(events):
        times = sorted(ts for ts, *_ in group)
        bounds = [
            0,
            *(i for i in range(1, len(times)) if times[i] - times[i - 1] > gap),
            len(times),
        ]
        expected += [
            (key, times[start], times[end - 1], end - start)
            for start, end in zip(bounds, bounds[1:])
        ]
    df = make_df(spark, EVENT_SCHEMA, events).withColumn("events", lit(1))
    assert_rows(
        timelines.sessionize(df, ["who"], "at", gap, {"events": F.sum}), expected
    )


@pytest.mark.parametrize("blocks", [None, 1, 13, 200])
def test_value_runs_span_block_boundaries(spark, events, blocks):
    expected = []
    for key, group in group_rows(events):
        runs = [
            (colour, [ts for ts, *_ in run])
            for colour, run in groupby(sorted(group), lambda event: event[2])
        ]
        ends = [times[0] for _, times in runs[1:]] + [None]
        for run_number, ((colour, times), end) in enumerate(zip(runs, ends), start=1):
            expected.append((key, run_number, colour, times[0], end, len(times)))
    result_df = timelines.find_value_runs(
        make_df(spark, EVENT_SCHEMA, events), "who", "colour", "at", "label", blocks
    )
    assert_rows(result_df, expected)


@pytest.mark.parametrize(
    ("horizon", "slot_seconds"), [(1, 1), (10, 3), (10, 10), (10, 64)]
)
def test_bounded_asof_join_matches_strictly_later_rows_within_horizon(
    spark, events, horizon, slot_seconds
):
    expected = []
    for event in events:
        candidates = [
            (ts - event[1], label)
            for key, ts, label, colour in events
            if key == event[0] and colour == "red"
        ]
        gap, label = min(
            ((gap, label) for gap, label in candidates if 0 < gap <= horizon),
            default=(None, None),
        )
        expected.append((*event, label, gap))
    df = make_df(spark, EVENT_SCHEMA, events)
    result_df = timelines.asof_join_forward_within(
        df, df.filter("colour = 'red'"), "who", "at", "label", horizon, slot_seconds
    )
    assert_rows(result_df, expected)


@pytest.mark.parametrize("slot_seconds", [1, 16, 1000])
def test_unbounded_asof_join_matches_at_any_distance(spark, events, slot_seconds):
    expected = []
    for event in events:
        candidates = [
            (ts - event[1], label)
            for key, ts, label, colour in events
            if key == event[0] and colour == "blue"
        ]
        gap, label = min(
            ((gap, label) for gap, label in candidates if gap >= 0),
            default=(None, None),
        )
        expected.append((*event, label, gap))
    df = make_df(spark, EVENT_SCHEMA, events)
    result_df = timelines.asof_join_forward(
        df, df.filter("colour = 'blue'"), "who", "at", "label", slot_seconds
    )
    assert_rows(result_df, expected)


@pytest.mark.parametrize("slot_seconds", [1, 16])
def test_each_overlapping_pair_is_returned_once(spark, draw, events, slot_seconds):
    events += [("a", 7, f"crowd{i}", None) for i in range(40)]
    intervals = [
        (key, ts, label, draw.choice([None, ts - 5, ts, ts + 1, ts + 16, ts + 90]))
        for key, ts, label, _ in events
    ]
    expected = [
        (first, second, key, second_start - start)
        for key, group in group_rows(intervals)
        for (start, first, end), (second_start, second, _) in combinations(
            sorted(group), 2
        )
        if end is not None and second_start < end
    ]
    df = make_df(spark, "who string, start bigint, label string, end bigint", intervals)
    assert_rows(
        timelines.find_overlapping_intervals(
            df, "who", "label", "start", "end", slot_seconds
        ),
        expected,
    )


def test_daily_peak_concurrency_splits_intervals_at_midnight(spark, draw, events):
    intervals = [
        (key, ts, ts + draw.choice([0, 1, 40, 300])) for key, ts, *_ in events
    ] + [(None, -1, 2 * DAY)]
    expected = []
    for key, group in group_rows(intervals):
        concurrency = Counter(
            second for start, end in group for second in range(start, end)
        )
        for day in {second // DAY for second in concurrency}:
            day_concurrency = {
                second: count
                for second, count in concurrency.items()
                if second // DAY == day
            }
            interval_count = sum(
                start < end and start // DAY <= day <= (end - 1) // DAY
                for start, end in group
            )
            peak_at = min(
                day_concurrency, key=lambda second: (-day_concurrency[second], second)
            )
            expected.append(
                (
                    key,
                    day,
                    interval_count,
                    sum(day_concurrency.values()),
                    day_concurrency[peak_at],
                    peak_at,
                )
            )
    df = make_df(spark, "who string, start bigint, end bigint", intervals)
    assert_rows(
        timelines.compute_daily_peak_concurrency(df, ["who"], "start", "end"), expected
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark, draw):
    chain = draw.sample(range(300), 300)
    subgraphs = [
        list(zip(chain, chain[1:])),
        [(1000, leaf) for leaf in range(1001, 1200)],
        [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (2002, 2002)],
        [(3000, 3001)],
    ]
    edges_df = make_df(
        spark,
        "a int, b int",
        [*(edge for subgraph in subgraphs for edge in subgraph), (4000, 4000)],
    )
    components = group_rows(
        (component, node)
        for node, component in graphs.connected_components(edges_df).collect()
    )
    expected = [
        sorted({node for edge in subgraph for node in edge}) for subgraph in subgraphs
    ]
    assert (
        sorted(sorted(node for (node,) in nodes) for _, nodes in components) == expected
    )


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param(
            [(1, 2, 3), (2, 1, 1), (2, 3, 2), (4, 1, 1), (1, 1, 1)],
            id="dead end and source",
        ),
        pytest.param(
            [(1, 2, 1), (2, 1, 1), (3, 1, 1), (3, 4, 5), (4, 4, 1), (3, 5, 1)],
            id="traps",
        ),
        pytest.param(
            [(0, leaf, 1) for leaf in range(1, 30)], id="nearly all dead ends"
        ),
    ],
)
def test_page_rank_matches_stationary_distribution(spark, edges):
    assert_rows(
        graphs.page_rank(make_df(spark, "a int, b int, n bigint", edges)),
        stationary_distribution(edges),
    )
