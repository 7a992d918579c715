"""Compact document fingerprints for similarity estimation, as Spark SQL expressions.

Each word shingle is hashed once. The hash's top bits select a bin and each bin keeps its minimum
hash: one-permutation MinHash (Li, Owen and Zhang, NIPS 2012). An empty bin is filled from the first
non-empty bin in its own random probe order: optimal densification (Shrivastava, ICML 2017). Only
the lowest bits of each bin are stored, and the estimate is corrected for random collisions (Li and
König, WWW 2010). A fingerprint depends only on its text, so no shuffle is needed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.llm.expressions import WORD, long_to_hex, let, null_to_empty

# Number of hash probes for an empty bin before falling back to scanning all bins in hash order.
PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Builds MinHash fingerprints of ``bins * bits`` bits from shingles of ``shingle_words`` words.

    Case and whitespace are normalised. Text with fewer words forms a single shingle, so null,
    empty and blank texts all have the same fingerprint.
    """

    shingle_words: int = 5
    bins: int = 128
    bits: int = 8

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError("bits must be 1, 2, 4, 8, 16 or 32")
        if self.bins.bit_count() != 1 or self.bins * self.bits < 64:
            raise ValueError("bins must be a power of two, and fill 64 bits at least")

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of ``text``, packed into an array of 64-bit integers."""
        words = F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(WORD), 0)
        hashes = F.sort_array(let(words, self._shingle_hashes))
        return let(let(let(hashes, self._bin_minima), self._densified), self._packed)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        low_bit_mask = F.expr(
            f"{sum(1 << i for i in range(0, 64, self.bits)) % (1 << 63)}L"
        )

        def count_differing_bins(x: Column, y: Column) -> Column:
            diff = x.bitwiseXOR(y)
            if self.bits == 1:
                return F.bit_count(diff)
            for power in range(self.bits.bit_length() - 1):
                diff = diff.bitwiseOR(F.shiftrightunsigned(diff, 1 << power))
            return F.bit_count(diff.bitwiseAND(low_bit_mask))

        counts = F.zip_with(left, right, count_differing_bins)
        match_rate = (
            1 - F.aggregate(counts, F.lit(0), lambda acc, n: acc + n) / self.bins
        )
        p_collision = 0.5**self.bits
        return F.when(match_rate < p_collision, 0.0).otherwise(
            (match_rate - p_collision) / (1 - p_collision)
        )

    def _shingle_hashes(self, words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
        )
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *[F.get(words, start + n) for n in range(self.shingle_words)]
            ),
        )

    def _bin(self, value: Column) -> Column:
        return F.shiftrightunsigned(value, 65 - self.bins.bit_length()).cast("int")

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        def is_first_in_bin(value: Column, i: Column) -> Column:
            return ~self._bin(value).eqNullSafe(self._bin(F.get(sorted_hashes, i - 1)))

        return F.filter(sorted_hashes, is_first_in_bin)

    def _densified(self, minima: Column) -> Column:
        def scatter_to_bins(bin_ids: Column) -> Column:
            all_bins = F.sequence(F.lit(0), F.lit(self.bins - 1))
            return F.transform(
                all_bins,
                lambda i: F.get(minima, F.array_position(bin_ids, i).cast("int") - 1),
            )

        def get_fill_value(slots: Column, i: Column) -> Column:
            probes = [slots[self._bin(F.xxhash64(i, F.lit(~n)))] for n in range(PROBES)]
            ranked = F.transform(
                minima,
                lambda value: F.struct(
                    F.xxhash64(i, self._bin(value)), value.alias("of")
                ),
            )
            # Rehash so that bins filled from the same value collide independently.
            return F.xxhash64(F.coalesce(*probes, F.array_min(ranked)["of"]), i)

        def fill_empty_bins(slots: Column) -> Column:
            return F.transform(
                slots, lambda value, i: F.coalesce(value, get_fill_value(slots, i))
            )

        return let(
            let(F.transform(minima, lambda value: self._bin(value)), scatter_to_bins),
            fill_empty_bins,
        )

    def _packed(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits

        def append_bits(acc: Column, i: Column) -> Column:
            return F.shiftleft(acc, self.bits).bitwiseOR(
                values[i].bitwiseAND(2**self.bits - 1)
            )

        def pack_long(start: Column) -> Column:
            bins = F.sequence(start, start + bins_per_long - 1)
            return F.aggregate(bins, F.lit(0).cast("long"), append_bits)

        starts = F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_long))
        return F.transform(starts, pack_long)


def with_fingerprint(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from each row's text. Duplicate rows are preserved."""
    return docs.withColumn("fingerprint", fingerprinter.fingerprint("text"))


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return F.array_join(F.transform(fingerprint, lambda value: long_to_hex(value)), "")
