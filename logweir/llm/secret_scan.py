"""Detect and redact secrets in text using Spark SQL expressions, without a shuffle.

Three regex patterns match known secret formats. Keys in unknown formats are detected as long,
random-looking tokens, using the statistical tests and false discovery rate control in ``randomness``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.evaluation import let
from logweir.llm.corpus import sanitize_text
from logweir.llm.randomness import compute_fdr_threshold, evidence

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
PLACEHOLDER = "[REDACTED]"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 8
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_HEX_KEY_PATTERN = "[0-9a-f]{32,}"
_LONG_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{16,}"


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Add or replace a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every secret in ``text``.

    The kinds are ``assign`` (a keyword such as "password" with a value of 8 or more characters),
    ``access`` (a cloud access key), ``hex`` (32 or more lowercase hexadecimal digits) and
    ``random``. Offsets are zero-based, end-exclusive and in code points. Spans of different kinds may
    overlap; they are sorted by start, then by kind in the order above. Null and empty texts have no spans.
    Each document is scanned independently, and all rows are preserved, including duplicates.
    """
    spans = let(
        sanitize_text(), lambda text: _find_secret_spans(text, false_discovery_rate)
    )
    return docs.withColumn(
        "secrets", _select_span_fields(spans, "kind", "start", "end")
    )


def redact_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace the spans that ``find_secrets`` detects in ``text`` with ``placeholder``.

    For assignments, only the value is redacted. Overlapping and adjacent spans merge into one placeholder.
    Null texts and texts without secrets are unchanged.
    """

    def redact(text: Column) -> Column:
        byte_ranges = F.sort_array(
            _select_span_fields(
                _find_secret_spans(text, false_discovery_rate), "first_byte", "end_byte"
            )
        )
        return let(
            byte_ranges,
            lambda spans: F.when(
                F.size(spans) > 0, _replaced(text, spans, placeholder)
            ),
        )

    return docs.withColumn("text", F.coalesce(let(sanitize_text(), redact), "text"))


def _find_secret_spans(text: Column, false_discovery_rate: float) -> Column:
    """Return the sorted secret spans, each with the byte range to redact (``first_byte`` to ``end_byte``)."""

    def narrow_to_value(match: Column) -> Column:
        value = F.regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2)
        return match.withField("first_byte", match["end_byte"] - F.length(value))

    def label_matches(matches: Column, kind_index: Column) -> Column:
        kind = F.lit(list(KINDS))[kind_index].alias("kind")
        other_fields = ("end", "first_byte", "end_byte")
        return F.transform(
            matches,
            lambda match: F.struct(
                match["start"].alias("start"),
                kind_index,
                kind,
                *(match[x].alias(x) for x in other_fields)
            ),
        )

    assignments = F.transform(_find_matches(text, _ASSIGNMENT_PATTERN), narrow_to_value)
    matches_by_kind = F.array(
        F.filter(
            assignments,
            lambda match: match["end_byte"] - match["first_byte"]
            >= _MIN_ASSIGNED_VALUE_LENGTH,
        ),
        _find_matches(text, _ACCESS_KEY_PATTERN),
        _find_matches(text, _HEX_KEY_PATTERN),
        let(
            _find_matches(text, _LONG_TOKEN_PATTERN),
            lambda tokens: _filter_random_tokens(tokens, false_discovery_rate),
        ),
    )
    return F.sort_array(F.flatten(F.transform(matches_by_kind, label_matches)))


def _select_span_fields(spans: Column, *fields: str) -> Column:
    return F.transform(
        spans, lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )


def _filter_random_tokens(tokens: Column, false_discovery_rate: float) -> Column:
    def filter_significant(scores: Column) -> Column:
        threshold = compute_fdr_threshold(scores, false_discovery_rate)
        return let(
            threshold,
            lambda min_score: F.filter(tokens, lambda _, i: scores[i] >= min_score),
        )

    return let(
        F.transform(tokens, lambda token: evidence(token["value"])), filter_significant
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each regex match with its offsets, computed from the cumulative lengths of matches and gaps."""

    def build_match(value: Column, end: Column) -> Column:
        return F.struct(
            value.alias("value"),
            (end[0] - F.length(value)).alias("start"),
            end[0].alias("end"),
            (end[1] - F.octet_length(value)).alias("first_byte"),
            end[1].alias("end_byte"),
        )

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        segments = F.zip_with(gaps, values, lambda gap, value: F.concat(gap, value))
        lengths = F.transform(
            segments,
            lambda segment: F.array(F.length(segment), F.octet_length(segment)),
        )
        ends = _prefix_scan(
            lengths,
            F.size(values),
            lambda left, right: F.array(left[0] + right[0], left[1] + right[1]),
        )
        return F.when(
            F.size(values) > 0, F.zip_with(values, ends, build_match)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _replaced(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace the spans with ``placeholder``, slicing bytes to avoid scanning from the start for each offset."""

    def assemble_text(data: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, i - 1))
            gap = F.substr(data, prev_end + 1, span["first_byte"] - prev_end).cast(
                "string"
            )
            return F.when(
                (i == 0) | (span["first_byte"] > prev_end),
                F.concat(gap, F.lit(placeholder)),
            )

        suffix = F.substr(data, F.element_at(max_ends, -1) + 1).cast("string")
        return F.concat_ws("", F.transform(spans, build_segment), suffix)

    ends = _prefix_scan(
        spans["end_byte"], F.size(spans), lambda left, right: F.greatest(left, right)
    )
    return let(
        text.cast("binary"),
        lambda data: let(ends, lambda max_ends: assemble_text(data, max_ends)),
    )


def _prefix_scan(
    values: Column, size: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the inclusive prefix scan of a non-empty array, doubling the offset on each pass."""

    def scan_step(acc: Column, offset: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < offset, x).otherwise(combine(acc[i - offset], x)),
        )

    passes = F.sequence(F.lit(0), F.ceil(F.log2(size)))
    return F.aggregate(
        F.transform(passes, lambda exponent: F.pow(2, exponent).cast("int")),
        values,
        scan_step,
    )
