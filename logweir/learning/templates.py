"""Log template mining for free-text payloads.

A token becomes a wildcard if it looks like a value, or if it is infrequent at its position among
payloads with the same token count and first token; see Vaarandi (2003) for frequent-word mining.
The algorithm uses only counts, so it is independent of input order and needs no pairwise
comparisons.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.evaluation import once
from logweir.functions.json_members import parse_json_members
from logweir.functions.pairs import BRACKET_ITEM_PATTERN
from logweir.operators.formats import with_payload
from logweir.operators.skew import join_per_key
from logweir.workspace import materialize

WILDCARD = "<*>"

# Any key=value pair, including those whose values are not parsed into properties.
_ASSIGNMENT_PATTERN = r'(?<!\S)[^\s=]++=(?:"[^"]*+"|\S)*+'
# A token containing a digit, an @ or a slash, excluding trailing punctuation.
_VALUE_PATTERN = r"(?<!\S)(?=\S*?[\d@/\\])\S*[^\s,;:)]"
# Wildcards separated only by punctuation, as in a list or a call chain.
_WILDCARD_RUN_PATTERN = r"<\*>(?:[^\p{L}*]++\*>)++"


def with_masked_payload(entries: DataFrame) -> DataFrame:
    """Filter to entries with free text, and add ``payload`` and its masked form, ``wording``.

    Messages may be in any line format. JSON object and array payloads are excluded. Masking strips
    key-value pairs and bracket items, then replaces the remaining values with wildcards.
    """
    text = F.regexp_replace(
        F.regexp_replace("payload", BRACKET_ITEM_PATTERN, ""), _ASSIGNMENT_PATTERN, ""
    )
    masked_text = _normalize_template(F.regexp_replace(text, _VALUE_PATTERN, WILDCARD))
    json_member = F.get(
        parse_json_members(F.concat(F.lit('{"payload":'), "payload", F.lit("}"))), 0
    )
    is_json = F.col("payload").rlike(r"^\s*+[\[{]") & json_member["kind"].eqNullSafe(
        "nested"
    )
    return (
        with_payload(entries)
        .filter(~is_json)
        .withColumn("wording", once(masked_text))
        .filter(F.col("wording").rlike(r"\p{L}"))
    )


def learn_templates(
    masked_entries: DataFrame, min_support: float = 0.05, min_entries: int = 2
) -> DataFrame:
    """Derive a ``template`` for each distinct ``wording``.

    A token is kept if it occurs at the same position in all comparable payloads, or meets both the
    ``min_support`` fraction and the ``min_entries`` count. Low-cardinality positions thus yield one
    template per value, while high-cardinality ones, such as names, become wildcards.
    """
    tokens = F.split("wording", " ")
    payloads = materialize(
        masked_entries.groupBy("wording")
        .count()
        .withColumn("digest", F.unhex(F.md5("wording")))
    )
    exploded_tokens = payloads.withColumn(
        "family", F.concat_ws(" ", F.size(tokens), tokens[0])
    ).select("digest", "count", "family", F.posexplode(tokens).alias("place", "word"))
    token_counts = exploded_tokens.groupBy("family", "place", "word").agg(
        F.sum("count").alias("n_word")
    )
    family_counts = token_counts.filter(F.col("place") == 0).select(
        "family", F.col("n_word").alias("n_family")
    )
    threshold = F.least(
        "n_family", F.greatest(F.col("n_family") * min_support, F.lit(min_entries))
    )
    frequent_tokens = join_per_key(
        token_counts, family_counts, ["family"], "word"
    ).filter(F.col("n_word") >= threshold)
    # The size of each collected set is bounded by the payload's token count.
    wildcard_positions = (
        join_per_key(
            exploded_tokens,
            frequent_tokens,
            ["family", "place", "word"],
            "digest",
            "left_anti",
        )
        .groupBy("digest")
        .agg(F.collect_set("place").alias("rare"))
    )
    template = F.transform(
        tokens,
        lambda token, i: F.when(F.array_contains("rare", i), WILDCARD).otherwise(token),
    )
    return payloads.join(wildcard_positions, "digest", "left").select(
        "wording", _normalize_template(F.array_join(template, " ")).alias("template")
    )


def with_templates(entries: DataFrame) -> DataFrame:
    """Return the free-text entries with a ``template`` column for filtering and grouping."""
    masked_entries = materialize(with_masked_payload(entries))
    return join_per_key(
        masked_entries, learn_templates(masked_entries), ["wording"], "doc_id"
    ).drop("wording")


def mine_message_templates(entries: DataFrame) -> DataFrame:
    """Return each template with its wildcard, entry and sender counts, time range and first example."""
    projected = entries.select(
        "doc_id", "source_ip", "app_name", "event_time", "message"
    )
    return (
        with_templates(projected)
        .groupBy("template")
        .agg(
            F.regexp_count("template", F.lit(r"<\*>")).alias("n_slots"),
            F.count("*").alias("n_entries"),
            F.count_distinct("source_ip").alias("n_senders"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.min("doc_id").alias("example_id"),
            F.min_by("app_name", "doc_id").alias("example_app"),
            F.min_by("payload", "doc_id").alias("example"),
        )
    )


def _normalize_template(text: Column) -> Column:
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(text, _WILDCARD_RUN_PATTERN, WILDCARD), r"\s++", " "
        )
    )
