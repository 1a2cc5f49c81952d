"""Search entries by field, time range and message text."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.evaluation import once
from logweir.functions.indices import index_day
from logweir.functions.pairs import NUMBER_PATTERN
from logweir.functions.properties import resolve_field
from logweir.functions.times import (
    MINUTE,
    floor_time,
    in_period,
    timestamp_literal,
    utc_day,
)
from logweir.functions.tokens import find_phrase_positions, count_term, tokens
from logweir.operators.sequences import top_n, with_row_number

# BM25 parameters: term frequency saturation (k1) and message length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75


def equals(field: str, value: str | float) -> Column:
    """Check whether a field or ``properties.<key>`` equals the given string or number."""
    return resolve_field(field, numeric=not isinstance(value, str)) == value


def one_of(field: str, values: Sequence[str]) -> Column:
    """Check whether a field or property equals any of the given strings."""
    return resolve_field(field).isin(*values)


def in_range(field: str, low: float, high: float) -> Column:
    """Check whether a field or property is a number in ``[low, high]``. Numeric strings do not match."""
    return resolve_field(field, numeric=True).between(low, high)


def exists(field: str) -> Column:
    """Check whether a field or property is non-null."""
    return resolve_field(field).isNotNull()


def filter_fields(entries: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    """Keep entries that satisfy all conditions. A missing property never matches."""
    return entries.filter(reduce(and_, conditions, F.lit(True)))


def filter_time(
    entries: DataFrame, start: datetime, end: datetime, filed_by_event_day: bool = False
) -> DataFrame:
    """Keep entries with an event time in ``[start, end)``.

    Late-arriving entries are stored in later indices, so every index is scanned by default. If the
    store is partitioned by event day, set ``filed_by_event_day`` to prune the indices of other days.
    """
    if filed_by_event_day:
        day = index_day(F.col("index_name"))
        entries = entries.filter(
            day.between(
                utc_day(timestamp_literal(start)), utc_day(timestamp_literal(end))
            )
        )
    return entries.filter(in_period(F.col("event_time"), start, end))


def search_text(
    entries: DataFrame, terms: Sequence[str], mode: str = "all"
) -> DataFrame:
    """Return entries whose message contains the terms as whole tokens, ignoring case.

    ``all`` requires every term. ``any`` requires at least one and adds the sorted ``matched_terms``.
    ``phrase`` requires adjacent terms in order and adds the token positions in ``phrase_starts``.
    """
    if mode not in ("all", "any", "phrase"):
        raise ValueError(f"mode is 'all', 'any' or 'phrase', not {mode!r}")
    query_terms = F.array(*_lowercase_terms(terms))
    words = F.col("words")
    candidates = _prefilter_and_tokenize(entries, terms, or_ if mode == "any" else and_)
    if mode == "all":
        return candidates.filter(F.size(F.array_except(query_terms, words)) == 0).drop(
            "words"
        )
    if mode == "any":
        output_col = "matched_terms"
        matches = F.sort_array(F.array_intersect(words, query_terms))
    else:
        output_col = "phrase_starts"
        matches = find_phrase_positions(words, query_terms)
    return (
        candidates.withColumn(output_col, once(matches))
        .filter(F.size(output_col) > 0)
        .drop("words")
    )


def search_ranked(entries: DataFrame, terms: Sequence[str], n: int) -> DataFrame:
    """Return the top ``n`` entries by BM25 relevance, with ``score`` and ``hit_no``.

    The first pass aggregates corpus statistics into one row; the second scores only matching entries.
    """
    words = F.col("words")
    term_freqs = [
        count_term(words, term)
        for term in _lowercase_terms(sorted({t.lower() for t in terms}))
    ]
    corpus_stats = (
        entries.select(once(tokens(F.col("message"))).alias("words"))
        .filter(F.size(words) > 0)
        .agg(
            F.struct(
                F.count("*").alias("n_entries"),
                F.avg(F.size(words)).alias("mean_length"),
                F.array(*(F.count_if(term_freq > 0) for term_freq in term_freqs)).alias(
                    "n_with_term"
                ),
            )
        )
    )

    def score_term(term_index: int, term_freq: Column) -> Column:
        doc_freq = F.col("corpus.n_with_term")[term_index]
        idf = F.log(1 + (F.col("corpus.n_entries") - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = 1 - BM25_B + BM25_B * F.size(words) / F.col("corpus.mean_length")
        return idf * (BM25_K1 + 1) * term_freq / (term_freq + BM25_K1 * length_norm)

    scored = (
        _prefilter_and_tokenize(entries, terms, or_)
        .filter(reduce(add, term_freqs) > 0)
        .withColumn("corpus", corpus_stats.scalar())
        .withColumn(
            "score", reduce(add, (score_term(*term) for term in enumerate(term_freqs)))
        )
        .drop("words", "corpus")
    )
    return top_n(scored, [F.round("score", 9).desc(), "doc_id"], n, "hit_no")


def latest_entries(
    entries: DataFrame, n: int, output_col: str = "entry_no"
) -> DataFrame:
    """Return the ``n`` latest entries, numbered from 1. Ties are broken by message, then by ID."""
    newest_first = [F.desc("event_time"), F.asc_nulls_last("message"), "doc_id"]
    return top_n(entries.filter(F.isnotnull("event_time")), newest_first, n, output_col)


def first_page(
    entries: DataFrame, filter_fn: Callable[[DataFrame], DataFrame], page_size: int
) -> DataFrame:
    """Return the latest entries matching ``filter_fn``, ranked by ``hit_no``, with the total count in ``n_hits``.

    The first pass counts hits per minute. The page is then read from only the minutes it spans, so
    the scan skips older row groups. Hits with a null event time count toward the total but are not returned.
    """
    hit_counts = (
        filter_fn(entries)
        .select(F.unix_micros(floor_time(F.col("event_time"), MINUTE)).alias("minute"))
        .rollup("minute")
        .agg(F.count("*").alias("n_hits"), F.grouping("minute").alias("is_total"))
        .orderBy(F.desc("is_total"), F.desc("minute"))
        .take(page_size + 1)
    )
    total_hits = sum(row.n_hits for row in hit_counts if row.is_total)
    cumulative_hits = 0
    start_micros = 0
    for row in hit_counts:
        if row.minute is not None and cumulative_hits < page_size:
            cumulative_hits = cumulative_hits + row.n_hits
            start_micros = row.minute
    recent_hits = filter_fn(
        entries.filter(F.col("event_time") >= F.timestamp_micros(F.lit(start_micros)))
    )
    return latest_entries(recent_hits, page_size, "hit_no").withColumn(
        "n_hits", F.lit(total_hits).cast("bigint")
    )


def surrounding_entries(
    entries: DataFrame, is_anchor: Column, context_size: int
) -> DataFrame:
    """Return the ``context_size`` entries from the same sender before and after each anchor entry.

    All entries are numbered by sender and time, then anchors are joined to their neighbours by row number.
    """
    timeline = with_row_number(
        entries.filter(F.isnotnull("event_time")).select(
            "source_ip",
            "event_time",
            "doc_id",
            "severity",
            is_anchor.alias("is_anchor"),
        ),
        ["source_ip", "event_time", "doc_id"],
        "position",
    )
    row_offsets = F.lit(
        [offset for offset in range(-context_size, context_size + 1) if offset]
    )
    context_positions = (
        timeline.filter("is_anchor")
        .withColumn("step_no", F.explode(row_offsets))
        .select(
            F.col("doc_id").alias("anchor_id"),
            "step_no",
            "source_ip",
            (F.col("position") + F.col("step_no")).alias("position"),
        )
    )
    return context_positions.join(timeline, ["source_ip", "position"]).select(
        "anchor_id", "step_no", "doc_id", "event_time", "severity"
    )


def flatten_properties(
    entries: DataFrame, columns: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add properties as typed columns, given as ``{column: (key, type)}``.

    Supported types are string, int, bigint and double. A column is null if its property is missing,
    has the wrong type (string vs. number) or, for integer types, is fractional or out of range.
    A bigint written in plain digits is parsed from its text to avoid the precision loss of a double.
    """
    lowercase_names = [name.lower() for name in (*entries.columns, *columns)]
    duplicate_names = sorted(
        name for name in columns if lowercase_names.count(name.lower()) > 1
    )
    if duplicate_names:
        raise ValueError(
            f"column names must differ in more than case: {', '.join(duplicate_names)}"
        )
    values = F.array(*(F.col("properties")[key] for key, _ in columns.values()))
    typed_cols = (
        _cast_property(F.col("looked_up")[i], dtype).alias(name)
        for i, (name, (_, dtype)) in enumerate(columns.items())
    )
    return entries.withColumn("looked_up", once(values)).select(
        *entries.columns, *typed_cols
    )


def _cast_property(value: Column, dtype: str) -> Column:
    number = F.when(value["text"].isNotNull(), value["num"])
    if dtype == "string":
        return F.when(number.isNull(), value["text"])
    if dtype == "double":
        return number
    if dtype not in ("int", "bigint"):
        raise ValueError(
            f"a property is a string, int, bigint or double, not {dtype!r}"
        )
    # The cast truncates fractions and clamps 2**63 to the maximum bigint, so reject both cases.
    integer = number.try_cast(dtype)
    integer = F.when((integer == number) & (number < 2.0**63), integer)
    if dtype == "int":
        return integer
    digits = F.concat(F.lit("0"), F.substring_index(value["text"], ".", 1))
    exact_integer = F.when(~value["text"].rlike(r"\.0*+[1-9]"), digits.try_cast(dtype))
    return F.when(
        number.isNotNull() & value["text"].rlike(NUMBER_PATTERN), exact_integer
    ).otherwise(integer)


def _lowercase_terms(terms: Sequence[str]) -> list[Column]:
    if isinstance(terms, str) or not terms:
        raise ValueError("a search needs a list of at least one term")
    return [F.lower(F.lit(term)) for term in terms]


def _prefilter_and_tokenize(
    entries: DataFrame, terms: Sequence[str], combine
) -> DataFrame:
    """Prefilter entries with a cheap substring match on the terms, then tokenize messages into ``words``."""
    message = F.col("message")
    may_match = reduce(
        combine, (F.lower(message).contains(term) for term in _lowercase_terms(terms))
    )
    return entries.filter(may_match).withColumn("words", once(tokens(message)))
