"""Line similarity over character shingles: MinHash LSH bands, parity bitmaps and exact Jaccard similarity.

Every line needs a signature, so its shingles are exploded into rows and aggregated within the same
task. This keeps the work in generated code and avoids shuffling shingles.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_xor,
    coalesce,
    count,
    encode,
    explode,
    explode_outer,
    expr,
    greatest,
    inline_outer,
    length,
    lit,
    sequence,
    shiftright,
    struct,
    substr,
    transform,
    xxhash64,
)

from telltale.llm.columns import let, with_generated_column

BITMAP_WORDS = 16
# Sketches are compared pairwise, where struct fields are much cheaper to read than array elements.
BITMAP_FIELDS = tuple(f"bits_{word}" for word in range(BITMAP_WORDS))
EMPTY_BIN = 2**63 - 1


@dataclass(frozen=True)
class LineSimilarity:
    """Two lines are similar if the Jaccard similarity of their shingle sets is at least ``percent`` / 100.

    A shingle is ``shingle_chars`` consecutive UTF-16 code units; a shorter line is a single shingle. The
    default bands give about 99% recall at similarity 0.8, nearly 100% at 0.9, and always match identical sets.
    """

    percent: int = 80
    shingle_chars: int = 8
    bands: int = 10
    rows_per_band: int = 4

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_chars, self.bands, self.rows_per_band) < 1
        ):
            raise ValueError(
                f"percent must lie in 1..100 and the other settings must be positive: {self}"
            )

    def buckets(self, lines: DataFrame, *keys: str) -> DataFrame:
        """Return the ``keys`` of each ``line`` with one LSH ``bucket`` per band, determined only by its shingle set.

        Uses one-permutation MinHash: each shingle hash maps to one signature bin, and each bin keeps its minimum
        hash. Empty bins are densified: each takes the first non-empty bin in its own hash-based order.
        """
        n_bins = self.bands * self.rows_per_band
        rows = range(self.rows_per_band)
        # Pad ``filled`` with one of its own values so it can be read at fixed indices, avoiding an interpreted lambda.
        filled_expr = f"concat(array_remove(bins, {EMPTY_BIN}L), array_repeat(array_min(bins), {n_bins})) AS filled"
        banded = self._signatures(lines, *keys).selectExpr("*", filled_expr)
        banded = banded.selectExpr(
            "*", f"explode(sequence(0, {self.bands - 1})) AS band"
        )
        for row in rows:
            bin_index = f"band * {self.rows_per_band} + {row}"
            banded = banded.withColumn("number", expr(bin_index).cast("long"))
            fallback_hashes = ", ".join(
                f"xxhash64(get(filled, {index}) + number)" for index in range(n_bins)
            )
            bin_value = f"IF(bins[{bin_index}] < {EMPTY_BIN}L, bins[{bin_index}], least({fallback_hashes}, {EMPTY_BIN}L))"
            # One step per band row keeps the generated methods small enough for the JVM to compile.
            banded = with_generated_column(banded, f"row_{row}", expr(bin_value))
        return banded.select(
            *keys, xxhash64("band", *(f"row_{row}" for row in rows)).alias("bucket")
        )

    def verified(self, lines: DataFrame) -> DataFrame:
        """Compare each ``line`` (id ``a``) with its ``partners`` (``b``, ``line_b``) and return similar pairs ``a``, ``b``."""
        pairs = lines.withColumn("own", self._shingle_set("line")).select(
            "a", "own", inline_outer("partners")
        )
        # A line has at most one shingle per byte, so skip shingling candidates that are too short to match.
        length_filtered = pairs.where(
            f"100L * greatest(octet_length(line_b), 1) >= {self.percent} * bigint(size(own))"
        )
        shingled_pairs = length_filtered.select(
            "a", "b", "own", self._shingles("line_b").alias("other")
        )
        with_union_size = with_generated_column(
            shingled_pairs,
            "n_either",
            expr("bigint(size(own)) + size(array_except(other, own))"),
        )

        def meets_threshold(other_shingles: str) -> str:
            return f"100L * (size(own) + size({other_shingles})) >= {100 + self.percent} * n_either"

        # Skip deduplicating a candidate's shingles if it misses the threshold even with duplicates counted.
        return with_union_size.where(
            f"{meets_threshold('other')} AND {meets_threshold('array_distinct(other)')}"
        ).select("a", "b")

    def sketches(self, lines: DataFrame) -> DataFrame:
        """Return a ``sketch`` per ``line_id``: the distinct shingle count of its ``line`` and a parity bit per hash bin."""
        hashes = lines.withColumn("own", self._shingle_set("line")).select(
            "line_id", explode_outer("own").alias("h")
        )
        bit_masks = hashes.selectExpr(
            "line_id",
            f"pmod(h >> 6, {BITMAP_WORDS}) AS word",
            "1L << int(h & 63) AS bit",
        )
        bitmap_words = bit_masks.groupBy("line_id", "word").agg(
            count("*").alias("n"), bit_xor("bit").alias("bits")
        )
        bitmap = (
            expr(f"bit_or(IF(word = {word}, bits, 0L))").alias(name)
            for word, name in enumerate(BITMAP_FIELDS)
        )
        return bitmap_words.groupBy("line_id").agg(
            struct(F.sum("n").alias("size"), *bitmap).alias("sketch")
        )

    def may_be_similar(self, a: Column, b: Column) -> Column:
        """Return false only if the two sketches prove that their lines aren't similar.

        Each differing parity bit implies a shingle that appears in only one of the lines.
        """
        hamming_distance = sum(
            bit_count(a[name].bitwiseXOR(b[name])) for name in BITMAP_FIELDS
        )
        max_scaled_distance = (a["size"] + b["size"]) * (100 - self.percent)
        scale = lit(100 + self.percent).cast("long")
        return (F.abs(a["size"] - b["size"]) * scale <= max_scaled_distance) & (
            hamming_distance * scale <= max_scaled_distance
        )

    def _signatures(self, lines: DataFrame, *keys: str) -> DataFrame:
        """Return the ``keys`` of each ``line`` with its MinHash signature as ``bins``, ordered by band."""
        encoded = with_generated_column(
            lines, "units", _encode_utf16("line")
        ).withColumn("start", explode(self._starts("units")))
        # Halving keeps every hash well below the ``EMPTY_BIN`` sentinel.
        binned_hashes = encoded.select(
            *keys, shiftright(self._shingle_hash("units", "start"), 1).alias("h")
        ).selectExpr(
            *keys,
            f"h ^ {EMPTY_BIN}L AS change",
            f"((h & 4095) * {self.bands}) >> 12 AS band",
            f"(((h >> 12) & 1023) * {self.rows_per_band}) >> 10 AS band_row",
        )
        bands = range(self.bands)
        rows = range(self.rows_per_band)
        # Select the hash for its own band row and ``EMPTY_BIN`` for the others. Branchless, to avoid mispredictions on random bits.
        minima = [
            f"min({EMPTY_BIN}L ^ (change & (((band_row ^ {row}) - 1) >> 63))) AS row_{row}"
            for row in rows
        ]
        bins = [
            expr(f"min(row_{row}) FILTER (WHERE band = {band})")
            for band in bands
            for row in rows
        ]
        signature = array(*(coalesce(min_hash, lit(EMPTY_BIN)) for min_hash in bins))
        return (
            binned_hashes.groupBy(*keys, "band")
            .agg(*map(expr, minima))
            .groupBy(*keys)
            .agg(signature.alias("bins"))
        )

    def _shingle_set(self, line_col: str) -> Column:
        return array_distinct(self._shingles(line_col))

    def _shingles(self, line_col: str) -> Column:
        def hash_shingles(code_units: Column) -> Column:
            return transform(
                self._starts(code_units),
                lambda start: self._shingle_hash(code_units, start),
            )

        return let(_encode_utf16(line_col), hash_shingles)

    def _starts(self, code_units: Column | str) -> Column:
        return sequence(
            lit(1),
            greatest(length(code_units) - (2 * self.shingle_chars - 1), lit(1)),
            lit(2),
        )

    def _shingle_hash(self, code_units: Column | str, start: Column | str) -> Column:
        return xxhash64(substr(code_units, start, lit(2 * self.shingle_chars)))


def _encode_utf16(line_col: str) -> Column:
    # With two bytes per code unit, a shingle can be sliced out without scanning from the start of the line.
    return encode(line_col, "UTF-16BE")
