"""Spark SQL expressions that distinguish random tokens from long words, paths and identifiers.

Each token is tested against the smallest alphabet that contains its characters, using a chi-squared
uniformity test, a runs test around the alphabet's midpoint and a serial correlation test. Simes'
method combines the three p-values into one.

Passing is weak evidence for a short token, since a word can pass by chance. The expected p-value of
ordinary text decays exponentially with length, so ``p * exp(rate * length)`` is an e-value against
the null hypothesis that the token is ordinary text. A document's tokens are then selected by the
e-BH procedure (Wang and Ramdas, 2022), which controls the false discovery rate provided the
per-encoding rates hold.
"""

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions.evaluation import let

# Alphabets from smallest to largest, each with its per-character rate of evidence against ordinary text.
# For single-case letters, this is the highest rate at which long words have a mean e-value of at most 1.
# Card numbers and 64-bit ids are as random as keys, so the decimal rate is just low enough not to flag
# 19 digits; the "letters" rate does the same for camel-case names. The other rates are assumptions.
ENCODINGS = {
    "decimal": (digits, 0.157),
    "hex": (digits + "abcdef", 0.3),
    "upper hex": (digits + "ABCDEF", 0.3),
    "lower case": (ascii_lowercase, 0.12),
    "upper case": (ascii_uppercase, 0.12),
    "base32": (ascii_uppercase + "234567", 0.2),
    "base36": (digits + ascii_lowercase, 0.18),
    "upper base36": (digits + ascii_uppercase, 0.2),
    "letters": (ascii_uppercase + ascii_lowercase, 0.22),
    "base62": (digits + ascii_uppercase + ascii_lowercase, 0.27),
    "base64": (digits + ascii_uppercase + ascii_lowercase + "+/", 0.27),
}
# Tokens with a p-value below this are treated as non-random regardless of length.
SIGNIFICANCE = 1e-6


def evidence(token: Column) -> Column:
    """Return the log e-value of a token of two or more standard or URL-safe base64 characters."""

    def compute_log_e_value(symbols: Column, encoding: Column) -> Column:
        length_bonus = encoding["rate"] * F.length(symbols)
        p_value = compute_randomness_p_value(symbols, encoding["alphabet"])
        return let(
            p_value,
            lambda p: F.when(p >= SIGNIFICANCE, F.log(p) + length_bonus).otherwise(
                -math.inf
            ),
        )

    normalized = F.translate(token, "-_", "+/")
    return let(
        normalized,
        lambda symbols: let(
            infer_encoding(symbols),
            lambda encoding: compute_log_e_value(symbols, encoding),
        ),
    )


def compute_fdr_threshold(log_e_values: Column, false_discovery_rate: float) -> Column:
    """Return the smallest log e-value that e-BH counts as a discovery, or null if there is none.

    The top ``k`` of ``m`` tokens are discoveries if each has an e-value of at least
    ``m / (false_discovery_rate * k)``.
    """

    def keep_if_significant(value: Column, index: Column) -> Column:
        return F.when(
            value >= F.log(F.size(log_e_values) / (false_discovery_rate * (index + 1))),
            value,
        )

    return F.array_min(
        F.transform(F.sort_array(log_e_values, asc=False), keep_if_significant)
    )


def infer_encoding(token: Column) -> Column:
    """Return the ``name``, ``alphabet`` and ``rate`` of the first encoding containing all of the token's characters."""
    return F.coalesce(
        *(
            F.when(
                token.rlike(f"^[{re.escape(alphabet)}]+$"),
                F.struct(
                    F.lit(name).alias("name"),
                    F.lit(alphabet).alias("alphabet"),
                    F.lit(rate).alias("rate"),
                ),
            )
            for name, (alphabet, rate) in ENCODINGS.items()
        )
    )


def compute_randomness_p_value(token: Column, alphabet: Column) -> Column:
    """Return the Simes-combined p-value for the hypothesis that characters are i.i.d. uniform over ``alphabet``."""
    sorted_p_values = F.sort_array(
        F.transform(compute_z_scores(token, alphabet), _two_sided_tail)
    )
    return F.array_min(
        F.transform(sorted_p_values, lambda p, index: p * 3 / (index + 1))
    )


def compute_z_scores(token: Column, alphabet: Column) -> Column:
    """Return uniformity, runs and serial correlation z-scores, approximately standard normal for a random token."""
    n, k = (F.octet_length(text).cast("double") for text in (token, alphabet))
    counts = F.transform(
        F.split(alphabet, ""), lambda char: n - F.octet_length(F.replace(token, char))
    )
    chi_squared = (
        _array_sum(F.transform(counts, lambda count: count * count)) * k / n - n
    )
    # The cube root of a chi-squared variable is approximately normal (Wilson and Hilferty, 1931).
    variance = 2 / (9 * (k - 1))
    uniformity = (F.cbrt(chi_squared / (k - 1)) - 1 + variance) / F.sqrt(variance)

    def standardize(char: Column) -> Column:
        return (F.position(char, alphabet) - (k + 1) / 2) / F.sqrt((k * k - 1) / 12)

    def multiply_adjacent(values: Column) -> Column:
        n_pairs = F.size(values) - 1
        return F.zip_with(
            F.slice(values, 1, n_pairs),
            F.slice(values, 2, n_pairs),
            lambda left, right: left * right,
        )

    def compute_statistics(products: Column) -> Column:
        runs = -_array_sum(F.transform(products, lambda product: F.signum(product)))
        return F.array(
            uniformity, runs / F.sqrt(n - 1), _array_sum(products) / F.sqrt(n - 1)
        )

    return let(
        let(F.transform(F.split(token, ""), standardize), multiply_adjacent),
        compute_statistics,
    )


def _two_sided_tail(z: Column) -> Column:
    """Approximate the two-sided normal p-value of ``z`` to within 0.3% (Börjesson and Sundberg, 1979)."""
    density = F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    return F.least(
        2 * density / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51)), F.lit(1.0)
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)
