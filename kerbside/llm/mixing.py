"""Mixing sources to target weights by Sainte-Laguë apportionment of equal blocks of words.

The documents of a source, in seeded order and repeated for each epoch, form a stream that is cut
into blocks. A source's claim to its n-th block is the quotient ``target / (2n - 1)``. The highest
quotients win the seats of the mix, and consecutive seats form a shard, so each shard has a whole
quota of blocks per source that is close to the weights. A seeded draw then fills each seat with
one of its source's blocks, using up one epoch before it starts on the next.

Only built-in functions are used, and neither a source nor the list of sources is gathered in one task.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    when,
    xxhash64,
)

from kerbside.llm.frames import (
    WORD_PATTERN,
    document_key,
    to_keyed_rows,
    stage,
    staged,
    with_exclusive_prefix_sum,
    integer_divide,
)
from kerbside.operators.joins import join_on_key


@dataclass(frozen=True)
class MixConfig:
    """The mix has ``scale`` times the words of the corpus, and takes no word more than ``max_epochs`` times.

    A block has ``block_words`` words, or fewer if the mix would otherwise have under ``min_blocks``
    blocks and so meet its targets only coarsely. A shard has ``shard_blocks`` blocks.
    """

    scale: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    min_blocks: int = 1 << 16
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self):
        if (
            self.scale < 0
            or min(
                self.max_epochs, self.block_words, self.min_blocks, self.shard_blocks
            )
            < 1
        ):
            raise ValueError(
                "scale must not be negative, and epochs and block counts must be at least 1"
            )


class MixPlan(NamedTuple):
    """A planned mix.

    - ``documents``: per input row its ``key``, ``doc_id``, ``source`` and ``size``, its source's
      ``source_size`` and ``target``, and the number of its words ``taken``, repeats counted.
    - ``quotas``: the number of ``blocks`` of each ``source`` in each ``shard``.
    - ``spans``: what fills each ``seat`` of each ``shard``: ``words`` words of the document
      ``doc_id`` from its word ``first_word`` on, starting at the word ``place`` of the block.
    """

    documents: DataFrame
    quotas: DataFrame
    spans: DataFrame


def plan_mix(
    docs: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> MixPlan:
    """Plan the mix of (``doc_id``, ``text``, ``source``) rows for (``source``, ``weight``) rows.

    Sources share the mix by weight. A target stops at ``max_epochs`` times its source's size, and
    the excess is shared among the others. Null is a source like any other. Several weights of one
    source add up, and a source without a positive weight gets nothing. A null or blank text has
    size 0. Repeated rows and null ids are documents of their own. Equal quotients go to the source
    that sorts first. The plan depends on the rows and the seed, not on their order or partitions.
    """
    placed = _assign_stream_offsets(docs, recipe.seed)
    sources = _compute_source_targets(placed, weights, recipe)
    block = max(
        1,
        min(
            recipe.block_words,
            round(_total(sources, col("target"))) // recipe.min_blocks,
        ),
    )
    documents = stage(
        join_on_key(placed, sources, ["source"], "inner").withColumn(
            "start", expr("offset - origin")
        )
    )
    streams = documents.filter("size > 0 AND target > 0")

    n_seats = int(
        _total(sources, _votes(block, recipe).cast("decimal(38, 6)")) / block + 0.5
    )
    seats = _allocate_slots(streams, n_seats, block, recipe)
    spans = _split_at_block_boundaries(streams, block, recipe).join(
        seats.drop("source"), ["origin", "block"]
    )
    taken = spans.groupBy("row").agg(F.sum("words").alias("taken"))
    documents = documents.join(taken, "row", "left").fillna({"taken": 0})
    return MixPlan(
        documents.select(
            "key", "key.doc_id", "source", "size", "source_size", "target", "taken"
        ),
        seats.groupBy("shard", "source").agg(count("*").alias("blocks")),
        spans.select(
            "shard", "seat", "place", "source", "doc_id", "first_word", "words"
        ),
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> DataFrame:
    """The rows of ``docs``, with all their columns, each as often as ``plan_mix`` takes it.

    The few documents of a source at which its blocks end are rounded to whole copies. Documents
    without words are left out. One of the rows with the same id, text and source stands for all.
    """
    planned = plan_mix(docs, weights, recipe).documents.filter("taken > 0")
    copies = planned.select(
        "key", explode(array_repeat(lit(0), F.round(expr("taken / size")).cast("int")))
    )
    return (
        to_keyed_rows(docs, "source")
        .dropDuplicates(["key"])
        .join(copies, "key")
        .select("row.*")
    )


def _total(rows: DataFrame, amount: Column) -> float:
    return float(rows.agg(F.sum(amount)).first()[0] or 0)


def _count_blocks_before(words: Column, block: int) -> Column:
    """The number of blocks that start before so many words of a stream."""
    return integer_divide(words + block - 1, block)


@staged
def _assign_stream_offsets(docs: DataFrame, seed: int) -> DataFrame:
    """Lay the documents end to end, source after source, and give each the ``offset`` of its first word."""
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    sized = docs.select(document_key("source"), "source", size.alias("size"))
    numbered = stage(sized.withColumn("row", monotonically_increasing_id()))
    return with_exclusive_prefix_sum(
        numbered,
        ["source", xxhash64(lit(seed), "key"), "key", "row"],
        col("size"),
        "offset",
    )


@staged
def _compute_source_targets(
    placed: DataFrame, weights: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Per source: its ``origin``, the offset at which it starts, its ``source_size`` and its ``target``."""
    sources = placed.groupBy("source").agg(
        F.min("offset").alias("origin"), F.sum("size").alias("source_size")
    )
    positive = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = stage(
        join_on_key(sources, positive, ["source"], "left").fillna({"weight": 0.0})
    )

    budget = recipe.scale * _total(sources, col("source_size"))
    ceiling = col("source_size") * recipe.max_epochs
    words_per_weight = 0.0
    while True:
        share = col("weight") * words_per_weight
        full_words, open_weight = sources.agg(
            F.sum(when(share >= ceiling, ceiling).otherwise(0)),
            F.sum(when(share < ceiling, col("weight"))),
        ).first()
        if (
            not open_weight
            or (raised := (budget - full_words) / open_weight) <= words_per_weight
        ):
            return sources.withColumn("target", least(share, ceiling)).drop("weight")
        words_per_weight = raised


def _votes(block: int, recipe: MixConfig) -> Column:
    """A source's target. One that must give all it has also claims its last, short block in full."""
    ceiling = col("source_size") * recipe.max_epochs
    return when(
        col("target") >= ceiling, _count_blocks_before(ceiling, block) * block
    ).otherwise(col("target"))


@staged
def _allocate_slots(
    streams: DataFrame, n_seats: int, block: int, recipe: MixConfig
) -> DataFrame:
    """Each ``seat`` of the mix with its ``shard``, the source that wins it, and the ``block`` that fills it."""
    # Each document lists the claims that its own words back, which spreads a large source over many tasks.
    first, end = (
        _count_blocks_before(expr(edge) * recipe.max_epochs, block)
        for edge in ("start", "start + size")
    )
    claims = streams.filter(first < end).withColumn(
        "claim", explode(sequence(first, end - 1))
    )
    quotient = _votes(block, recipe) / (2 * col("claim") + 1)
    claims = claims.select(
        "source", "origin", "source_size", "claim", quotient.alias("quotient")
    )
    ranked = with_exclusive_prefix_sum(
        claims, [desc("quotient"), "origin", "claim"], lit(1), "seat"
    )
    return ranked.filter(col("seat") < n_seats).select(
        "seat",
        integer_divide(col("seat"), recipe.shard_blocks).alias("shard"),
        "source",
        "origin",
        _select_block(block, recipe.seed).alias("block"),
    )


def _select_block(block: int, seed: int) -> Column:
    """Go round the blocks of each epoch from a seeded one. Taking neighbours cuts the fewest documents."""
    epoch = integer_divide(col("claim") * block, col("source_size"))
    first, end = (
        _count_blocks_before(edge * col("source_size"), block)
        for edge in (epoch, epoch + 1)
    )
    turn = pmod(xxhash64(lit(seed), "source", epoch), end - first)
    return first + (col("claim") + turn) % (end - first)


def _split_at_block_boundaries(
    streams: DataFrame, block: int, recipe: MixConfig
) -> DataFrame:
    """The part of each document that lies in each block of its source's stream."""
    epochs = streams.withColumn(
        "epoch", explode(sequence(lit(0), lit(recipe.max_epochs - 1)))
    )
    start = expr("epoch * source_size + start")
    end = start + col("size")
    blocks = sequence(integer_divide(start, block), integer_divide(end - 1, block))
    pieces = epochs.withColumn("block", explode(blocks))
    low = greatest(start, col("block") * block)
    high = least(end, (col("block") + 1) * block)
    extent = (
        (low % block).alias("place"),
        (low - start).alias("first_word"),
        (high - low).alias("words"),
    )
    return pieces.select("row", "key.doc_id", "source", "origin", "block", *extent)
