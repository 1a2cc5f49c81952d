"""Additive document fingerprints: a homomorphic hash of the multiset of a text's paragraphs.

Each paragraph is hashed to a vector of 160 lanes, and a fingerprint is the sum of these vectors
modulo 2 ** 16 (Bellare and Micciancio, 1997). The hash depends on paragraph multiplicity but not
order, and paragraphs can be inserted or deleted without rereading the rest of the text.

32 lanes are uniform, providing 512 bits against accidental collisions but no protection against
an adversary. The other 128 are +1 or -1 and are used to estimate the similarity of two texts from
their fingerprints. All operations are Spark SQL expressions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.evaluation import let
from logweir.llm.corpus import sanitize_text

LINE_BREAK = "\n"
LANE_BITS = 16

_MODULUS = 1 << LANE_BITS
_WORD_BITS = 64
_UNIFORM_WORDS = range(8)
_SIGN_WORDS = range(8, 10)
_N_SIGN_LANES = len(_SIGN_WORDS) * _WORD_BITS


def with_fingerprints(docs: DataFrame, separator: str = LINE_BREAK) -> DataFrame:
    """Add or replace ``fingerprint``, computed from the full ``text``. Preserves all rows and needs no shuffle."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text"), separator))


def fingerprint(text: Column, separator: str = LINE_BREAK) -> Column:
    """Compute the fingerprint lanes of a text, splitting it into paragraphs on the regex ``separator``.

    Empty paragraphs are ignored, so null and empty texts hash to all zeros. No normalization is applied.
    """
    paragraphs = F.array_remove(F.split(sanitize_text(text), separator), "")

    def compute_lanes(digests: Column) -> Column:
        uniform_sums = _sum_lanes(
            digests, _UNIFORM_WORDS, _WORD_BITS // LANE_BITS, _extract_uniform_lane
        )
        bit_counts = _sum_lanes(digests, _SIGN_WORDS, _WORD_BITS, F.getbit)
        return F.transform(
            F.concat(
                uniform_sums, F.transform(bit_counts, lambda n: 2 * n - F.size(digests))
            ),
            _apply_modulus,
        )

    return let(
        F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256))),
        compute_lanes,
    )


def add_paragraphs(
    lanes: Column, paragraphs: Column, separator: str = LINE_BREAK
) -> Column:
    """Return the updated fingerprint after inserting the text ``paragraphs`` anywhere in the document."""
    return F.zip_with(
        lanes,
        fingerprint(paragraphs, separator),
        lambda lane, added: _apply_modulus(lane + added),
    )


def delete(lanes: Column, paragraphs: Column, separator: str = LINE_BREAK) -> Column:
    """Return the updated fingerprint after removing the text ``paragraphs`` from the document."""
    return F.zip_with(
        lanes,
        fingerprint(paragraphs, separator),
        lambda lane, removed: _apply_modulus(lane - removed),
    )


def estimate_dice_similarity(lanes: Column, other_lanes: Column) -> Column:
    """Estimate the paragraph overlap of two texts, from 0 to 1, using their fingerprints.

    The result approximates the Dice coefficient to about 0.09 and is exactly 1 for equal fingerprints.
    """

    def decode_sign_lanes(all_lanes: Column) -> Column:
        half = _MODULUS // 2
        return F.transform(
            F.slice(all_lanes, -_N_SIGN_LANES, _N_SIGN_LANES),
            lambda lane: (lane + half) % _MODULUS - half,
        )

    def sum_pairwise(term: Callable[[Column, Column], Column]) -> Column:
        return F.aggregate(
            F.zip_with(decode_sign_lanes(lanes), decode_sign_lanes(other_lanes), term),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    dice = F.try_divide(
        sum_pairwise(lambda a, b: 2.0 * a * b),
        sum_pairwise(lambda a, b: 1.0 * a * a + 1.0 * b * b),
    )
    return F.when(lanes == other_lanes, 1.0).otherwise(F.greatest(dice, F.lit(0.0)))


def to_hex(lanes: Column) -> Column:
    """Format a fingerprint as a hex string with four digits per lane."""
    return F.lower(
        F.array_join(
            F.transform(lanes, lambda lane: F.lpad(F.hex(lane), LANE_BITS // 4, "0")),
            "",
        )
    )


def aggregate_fingerprints(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the combined ``fingerprint`` of all texts in each group, such as a source or a file.

    Use it to compare two copies of a corpus regardless of ordering and partitioning. Map-side partial
    aggregation keeps large groups from causing skew. Null keys form their own group.
    """
    lanes = docs.select(
        F.struct(*keys).alias("group"),
        F.posexplode(fingerprint(F.col("text"))).alias("lane", "value"),
    )
    return (
        lanes.groupBy("group", "lane")
        .agg(_apply_modulus(F.sum("value")).alias("value"))
        .groupBy("group")
        .agg(
            F.array_sort(F.collect_list(F.struct("lane", "value")))["value"].alias(
                "fingerprint"
            )
        )
        .select("group.*", "fingerprint")
    )


def _sum_lanes(
    digests: Column,
    word_indices: range,
    n_lanes: int,
    get_lane: Callable[[Column, Column], Column],
) -> Column:
    """Expand each digest into 64-bit words, split the words into lanes, and sum each lane across digests."""

    def sum_hash_lanes(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(n_lanes - 1)),
            lambda lane: F.aggregate(
                hashes, F.lit(0).cast("bigint"), lambda acc, x: acc + get_lane(x, lane)
            ),
        )

    def sum_word_lanes(word: Column) -> Column:
        return let(
            F.transform(digests, lambda digest: F.xxhash64(word, digest)),
            sum_hash_lanes,
        )

    return F.flatten(F.transform(F.lit(list(word_indices)), sum_word_lanes))


def _extract_uniform_lane(word: Column, lane: Column) -> Column:
    return _apply_modulus(F.call_function("shiftright", word, lane * LANE_BITS))


def _apply_modulus(value: Column) -> Column:
    return value.bitwiseAND(_MODULUS - 1).cast("int")
