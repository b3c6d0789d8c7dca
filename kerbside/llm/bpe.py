"""Byte-level byte-pair encoding (BPE) that encodes each distinct word in the corpus only once.

Texts are split into words (pre-tokens) in blocks of many documents. Each block is dictionary-encoded:
it stores its distinct words and, for every position, the slot (dictionary index) of the word there.
The shuffle by word therefore includes each word once per block, regardless of frequency, which avoids
hot keys. The distinct words of all blocks are encoded, their token ids are joined back to the slots,
and each block is reassembled by position. Decoding is a map-side join with the broadcast token table.
"""

import base64
import itertools
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from kerbside.llm.batches import (
    Ragged,
    pack_integers,
    chunk_by_size,
    iter_strings,
    unpack_integers,
)
from kerbside.llm.frames import stage

# The GPT-2 pre-tokenization pattern, used by most byte-level vocabularies of a similar size.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The vocabulary is broadcast, so its size is capped.
MAX_VOCABULARY_BYTES = 64 << 20
_WORDS_PER_BATCH = 1 << 17
_POSITIONS_PER_SLOT = 8
# Words are split by hash across several passes, so only one pass's shuffle files exist at a time.
_NUM_PASSES = 3
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: tokens with their merge ranks, which are also their ids, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = GPT2_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if len(set(self.ranks.values())) < len(self.ranks):
            raise ValueError("two tokens have the same rank")
        if sum(len(token) + 8 for token in self.ranks) > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"the vocabulary takes more than {MAX_VOCABULARY_BYTES} bytes"
            )

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = GPT2_PATTERN
    ) -> "Vocabulary":
        """Load a ``.tiktoken`` file with a base64 token and its rank on each line. Only the driver needs the file."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def token_table(self) -> pa.RecordBatch:
        """Return a lookup table with the ``token_id`` and ``token_bytes`` of every token."""
        return pa.record_batch(
            {
                "token_id": pa.array(self.ranks.values(), pa.int32()),
                "token_bytes": list(self.ranks),
            }
        )


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, block_words: int = 6_000_000
) -> DataFrame:
    """Tokenize (``doc_id``, ``text``) rows into (``doc_id``, ``token_ids``) rows. No special tokens are used.

    Null or empty text yields an empty array. Each input row produces one output row, even if its id is
    null or duplicated. Other columns are ignored. A task holds one block in memory at a time; a block ends
    with the document that brings it to ``block_words`` words, or to an eighth as many distinct words.
    """
    id_type = docs_df.select("doc_id").schema[0].dataType.simpleString()
    split_partition = partial(
        _split_into_blocks, pattern=vocabulary.pattern, block_words=block_words
    )
    blocks_df = docs_df.select("doc_id", col("text").cast("string")).mapInArrow(
        split_partition,
        f"doc_ids array<{id_type}>, n_words binary, slots binary, words array<string>",
    )
    blocks_df = stage(blocks_df.withColumn("block", monotonically_increasing_id()))
    encoding_config = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": dict(vocabulary.ranks),
    }
    broadcast_config = docs_df.sparkSession.sparkContext.broadcast(encoding_config)
    pass_dfs = (
        stage(_collect_ids_by_slot(blocks_df, pass_index, broadcast_config))
        for pass_index in range(_NUM_PASSES)
    )
    encoded_df = reduce(lambda acc, df: acc.union(df), pass_dfs)
    encoded_df = encoded_df.groupBy("block").agg(
        collect_list(struct("gaps", "n_ids", "ids")).alias("waves")
    )
    joined_df = blocks_df.drop("words").join(encoded_df, "block", "left")
    return joined_df.mapInArrow(
        _reassemble_documents, f"doc_id {id_type}, token_ids array<int>"
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], pattern: str, block_words: int
) -> Iterator[pa.RecordBatch]:
    find_words = regex.compile(pattern).findall
    documents = (
        document
        for batch in batches
        for document in zip(batch[0], iter_strings(batch[1]))
    )
    while True:
        slot_by_word = defaultdict(itertools.count().__next__)
        doc_ids, slots, n_words = [], [], 0
        for doc_id, text in documents:
            words = find_words(text, concurrent=False)
            doc_ids.append(doc_id)
            slots.append(
                np.fromiter(map(slot_by_word.__getitem__, words), np.int32, len(words))
            )
            n_words += len(words)
            if (
                max(n_words, (len(slot_by_word) + len(doc_ids)) * _POSITIONS_PER_SLOT)
                >= block_words
            ):
                break
        if not doc_ids:
            return
        yield _block(doc_ids, slots, list(slot_by_word))


def _block(
    doc_ids: list[pa.Scalar], slots: list[np.ndarray], words: list[str]
) -> pa.RecordBatch:
    flat_slots = np.concatenate(slots)
    # Assign the lowest slots to the most frequent words, since small integers compress best.
    frequency_order = np.argsort(-np.bincount(flat_slots), kind="stable")
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays(
                [0, len(doc_ids)], pa.array(doc_ids, doc_ids[0].type)
            ),
            "n_words": [
                pack_integers(np.array([len(doc_slots) for doc_slots in slots]))
            ],
            "slots": [
                pack_integers(np.argsort(frequency_order).astype(np.int32)[flat_slots])
            ],
            "words": pa.ListArray.from_arrays(
                [0, len(words)], pa.array(words, pa.string()).take(frequency_order)
            ),
        }
    )


def _collect_ids_by_slot(
    blocks_df: DataFrame, pass_index: int, broadcast_config: Broadcast
) -> DataFrame:
    """Encode one pass's words. Return per block the slot deltas (``gaps``), token ``ids`` and ``n_ids`` per word."""

    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_word = tiktoken.Encoding(
            "words", **broadcast_config.value, special_tokens={}
        ).encode_ordinary
        for words in batches:
            yield pa.array(
                [encode_word(word) for word in words.to_pylist()], pa.list_(pa.int32())
            )

    in_pass = pmod(xxhash64("word"), _NUM_PASSES) == pass_index
    slots_df = blocks_df.select(
        "block", posexplode("words").alias("slot", "word")
    ).filter(in_pass)
    encoded_df = (
        slots_df.select("word")
        .distinct()
        .withColumn("ids", arrow_udf(encode_words, "array<int>")("word"))
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so neither side is safe to broadcast.
    joined_df = slots_df.hint("merge").join(encoded_df, "word").drop("word")
    return joined_df.groupBy("block").applyInArrow(
        _pack_ids, "block long, gaps binary, n_ids binary, ids binary"
    )


def _pack_ids(slots: pa.Table) -> pa.Table:
    slots = slots.sort_by("slot")
    ids = Ragged.from_arrow(slots["ids"])
    columns = {
        "gaps": np.diff(slots["slot"].to_numpy(), prepend=0),
        "n_ids": ids.lengths(),
        "ids": ids.values,
    }
    return pa.table(
        {"block": slots["block"][:1]}
        | {name: [pack_integers(values)] for name, values in columns.items()}
    )


def _unpack_ids(pass_results: list[dict[str, bytes]]) -> pa.ListArray:
    """Return the token ids of a block's words, ordered by slot."""
    unpacked = [(np.zeros(0, np.int64),) * 3]
    for pass_result in pass_results:
        slot_deltas, n_ids, ids = (
            unpack_integers(pass_result[name]) for name in ("gaps", "n_ids", "ids")
        )
        unpacked.append((slot_deltas.cumsum(), n_ids, ids))
    slots, n_ids, ids = map(np.concatenate, zip(*unpacked))
    return (
        Ragged.of_lengths(ids.astype(np.int32), n_ids)
        .to_arrow()
        .take(np.argsort(slots))
    )


def _reassemble_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in (row for batch in batches for row in batch.to_struct_array()):
        ids_by_slot = _unpack_ids(block["waves"].as_py() or [])
        doc_slots = Ragged.of_lengths(
            *(unpack_integers(block[name].as_py()) for name in ("slots", "n_words"))
        )
        for chunk in chunk_by_size(doc_slots.lengths(), _WORDS_PER_BATCH):
            offsets = doc_slots.offsets[chunk.start : chunk.stop + 1]
            ids_by_position = Ragged.from_arrow(
                ids_by_slot.take(doc_slots.values[offsets[0] : offsets[-1]])
            )
            ids_by_document = Ragged(
                ids_by_position.values, ids_by_position.offsets[offsets - offsets[0]]
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_ids"].values[chunk],
                    "token_ids": ids_by_document.to_arrow(),
                }
            )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` into a binary ``decoded`` column. Keeps all rows and requires no shuffle.

    A null or empty array yields empty bytes. An array with a null or unknown id yields null. Token
    arrays are long, so this caps the session's Arrow batches at 8 MB unless a limit is already set.
    """
    spark = df.sparkSession
    spark.conf.set(_BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, "8m"))
    broadcast_tokens = spark.sparkContext.broadcast(vocabulary.token_table())

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        indices = pc.index_in(token_ids.flatten(), broadcast_tokens.value["token_id"])
        lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        return pc.binary_join(
            Ragged.of_lengths(
                broadcast_tokens.value["token_bytes"].take(indices), lengths
            ).to_arrow(),
            b"",
        )

    return df.withColumn("decoded", arrow_udf(decode_batch, "binary")("token_ids"))
