"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts.

Each shingle is hashed once. The leading bits of the hash select a bin, and each bin keeps its
minimum hash (Li, Owen and Zhang: One permutation hashing, 2012). An empty bin copies the first
non-empty bin in its own random probe sequence (Shrivastava: Optimal densification, 2017). Only the
low bits of each bin are stored, and the estimate is corrected for the resulting chance
collisions (Li and König: b-bit minwise hashing, 2010).

Both the fingerprint and the estimate are column expressions of built-in functions and require no shuffle.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    bit_count,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kerbside.llm.frames import WORD_PATTERN, bind_once

_HASH_BITS = 62
_DIRECT_PROBES = 12


@dataclass(frozen=True)
class MinHasher:
    """Computes fingerprints with ``bins`` bins of ``bits`` bits each, over shingles of ``width`` words.

    With the defaults, a fingerprint takes 128 bytes and estimates have a standard error of at most 0.034.
    Fingerprints are comparable only if they were computed with the same settings.
    """

    bins: int = 256
    bits: int = 4
    width: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill 64 bits, with 32 bits at most"
            )
        if self.width < 1:
            raise ValueError("width must be at least 1")

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of a text, packed into an array of longs.

        The text is lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
        forms a single shingle, so null, empty and blank texts all have the same fingerprint.
        """
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)
        shingle_hashes = bind_once(
            transform(words, lambda word: xxhash64(word)), self._shingle_hashes
        )
        return bind_once(
            bind_once(self._bin_minima(shingle_hashes), self._densified), self._packed
        )

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints; null if either is null."""
        low_bit_mask = (
            -1 if self.bits == 1 else sum(1 << bit for bit in range(0, 64, self.bits))
        )

        def count_differing_bins(left_long: Column, right_long: Column) -> Column:
            shifted = (
                shiftrightunsigned(left_long.bitwiseXOR(right_long), bit)
                for bit in range(self.bits)
            )
            return bit_count(
                reduce(lambda acc, x: acc.bitwiseOR(x), shifted).bitwiseAND(
                    low_bit_mask
                )
            )

        n_differing = aggregate(
            zip_with(left, right, count_differing_bins), lit(0), lambda acc, x: acc + x
        )
        estimate = 1 - n_differing / (self.bins * (1 - 0.5**self.bits))
        return when(left.isNotNull() & right.isNotNull(), greatest(estimate, lit(0.0)))

    @property
    def _per_long(self) -> int:
        return 64 // self.bits

    def _bin_of(self, hash_value: Column) -> Column:
        return shiftright(hash_value, _HASH_BITS + 1 - self.bins.bit_length())

    def _shingle_hashes(self, word_hashes: Column) -> Column:
        starts = sequence(lit(1), greatest(size(word_hashes) - self.width + 1, lit(1)))

        def hash_shingle(start: Column) -> Column:
            shingle = F.slice(word_hashes, start, self.width)
            return shiftrightunsigned(
                xxhash64(lit(self.seed), shingle), 64 - _HASH_BITS
            )

        return transform(starts, hash_shingle)

    def _bin_minima(self, hashes: Column) -> Column:
        """Return each bin's minimum hash, or null. Each bin's upper bound is added as a sentinel so none is skipped."""
        bin_width = (1 << _HASH_BITS) // self.bins
        sentinels = sequence(
            lit(bin_width - 1), lit(bin_width * self.bins - 1), lit(bin_width)
        )

        def keep_first_per_bin(sorted_hashes: Column) -> Column:
            def is_first_in_bin(value: Column, index: Column) -> Column:
                return ~self._bin_of(value).eqNullSafe(
                    self._bin_of(get(sorted_hashes, index - 1))
                )

            return F.filter(sorted_hashes, is_first_in_bin)

        minima = bind_once(sort_array(concat(hashes, sentinels)), keep_first_per_bin)
        return transform(
            minima, lambda value: when(value % bin_width != bin_width - 1, value)
        )

    def _densified(self, minima: Column) -> Column:
        """Fill empty bins from non-empty ones, then rehash each bin with its index so collisions are independent."""

        def with_rank(bin_index: Column, value: Column) -> Column:
            return struct(xxhash64(bin_index, self._bin_of(value)), value.alias("hash"))

        def densify_bin(
            bin_min: Column, bin_index: Column, non_null_minima: Column
        ) -> Column:
            probe_hashes = (
                xxhash64(lit(self.seed), bin_index, lit(attempt))
                for attempt in range(_DIRECT_PROBES)
            )
            probes = (
                minima[pmod(probe_hash, lit(self.bins)).cast("int")]
                for probe_hash in probe_hashes
            )
            # Further probes would visit bins in random order; ranking the non-empty bins finds the first hit directly.
            ranked = transform(
                non_null_minima, lambda value: with_rank(bin_index, value)
            )
            return xxhash64(
                bin_index, coalesce(bin_min, *probes, array_min(ranked)["hash"])
            )

        return bind_once(
            F.filter(minima, lambda value: value.isNotNull()),
            lambda non_null_minima: transform(
                minima,
                lambda bin_min, bin_index: densify_bin(
                    bin_min, bin_index, non_null_minima
                ),
            ),
        )

    def _packed(self, hashes: Column) -> Column:
        def append_low_bits(acc: Column, hash_value: Column) -> Column:
            return shiftleft(acc, self.bits).bitwiseOR(
                hash_value.bitwiseAND((1 << self.bits) - 1)
            )

        starts = sequence(lit(1), lit(self.bins), lit(self._per_long))
        zero = lit(0).cast("long")
        return transform(
            starts,
            lambda start: aggregate(
                F.slice(hashes, start, self._per_long), zero, append_low_bits
            ),
        )


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return lower(
        array_join(
            transform(fingerprint, lambda packed: lpad(F.hex(packed), 16, "0")), ""
        )
    )
