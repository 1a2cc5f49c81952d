"""Data minimization and access control: sender filters, role-based views and data subject requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.headers import extract_valid_payload
from logweir.functions.indices import matches_pattern
from logweir.functions.pairs import build_property_value, strip_pairs
from logweir.functions.priority import ROUTINE_SEVERITIES
from logweir.functions.properties import drop_absent_properties, prop
from logweir.functions.pseudonyms import hmac_sha256
from logweir.functions.tokens import tokens
from logweir.operators.skew import join_per_key
from logweir.workspace import broadcast_if_small, fits_broadcast, materialize

# The raw message is also personal data, since it contains all the other values.
PERSONAL_FIELDS = ("source_ip", "host_name", "message")
PERSONAL_KEYS = ("user", "srcip", "dstip", "ip")

# Maximum number of 64-bit words in the subject Bloom filter, which bounds its broadcast size.
_BLOOM_FILTER_WORDS = 1 << 20


def filter_senders(
    entries: DataFrame, senders: DataFrame, keep: bool = True
) -> DataFrame:
    """Keep only senders the registry marks as needed or, with ``keep=False``, drop those marked as not needed.

    Unlisted and undecided senders are retained only with ``keep=False``.
    """
    sender_ips = senders.filter(F.col("needed") == keep).select("source_ip")
    return entries.join(sender_ips, "source_ip", "left_semi" if keep else "left_anti")


def drop_properties(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove the properties with the given keys, ignoring case."""
    excluded_keys = [key.lower() for key in keys]
    filtered_properties = F.map_filter(
        "properties", lambda key, _: ~F.lower(key).isin(excluded_keys)
    )
    return entries.withColumn("properties", filtered_properties)


def restricted_view(
    entries: DataFrame,
    fields: Sequence[str] = PERSONAL_FIELDS,
    keys: Sequence[str] = PERSONAL_KEYS,
) -> DataFrame:
    """Drop personal fields and properties; ``n_hidden`` counts the dropped properties."""
    n_properties = F.size(drop_absent_properties()).cast("bigint")
    view = drop_properties(entries.withColumn("n_hidden", n_properties), keys)
    return view.withColumn("n_hidden", F.col("n_hidden") - n_properties).drop(*fields)


def pseudonymize(
    entries: DataFrame, secret: bytes, keys: Sequence[str] = PERSONAL_KEYS
) -> DataFrame:
    """Pseudonymize the sender, host and properties in ``keys`` (case-insensitive), and null the message.

    Values that are equal ignoring case get the same pseudonym across fields and runs, so they can
    still be counted and correlated. Pseudonymized properties keep their keys and become strings.
    """
    personal_keys = [key.lower() for key in keys]

    def pseudonymize_value(key: Column, value: Column) -> Column:
        return F.when(
            F.lower(key).isin(personal_keys),
            build_property_value(hmac_sha256(value["text"], secret)),
        ).otherwise(value)

    hashed_fields = {
        name: hmac_sha256(F.col(name), secret) for name in ("source_ip", "host_name")
    }
    return minimize_message(entries, "drop").withColumns(
        {
            **hashed_fields,
            "properties": F.transform_values("properties", pseudonymize_value),
        }
    )


def minimize_message(entries: DataFrame, mode: str = "residue") -> DataFrame:
    """Reduce the raw message, which otherwise doubles an entry's size.

    ``drop`` sets it to null. ``residue`` keeps only the payload text not parsed as key-value pairs,
    but leaves invalid lines intact because their content may not be stored anywhere else.
    """
    if mode == "drop":
        return entries.withColumn("message", F.lit(None).cast("string"))
    if mode != "residue":
        raise ValueError(f"mode is 'drop' or 'residue', not {mode!r}")
    message = F.col("message")
    return entries.withColumn(
        "message", F.coalesce(strip_pairs(extract_valid_payload(message)), message)
    )


def storage_savings(entries: DataFrame) -> DataFrame:
    """Report message bytes per index before and after ``minimize_message``."""
    n_bytes = F.zeroifnull(F.octet_length("message"))
    return (
        minimize_message(entries.withColumn("n_raw", n_bytes))
        .groupBy("index_name")
        .agg(
            F.count("*").alias("n_entries"),
            F.sum("n_raw").alias("message_bytes"),
            F.sum(n_bytes).alias("residue_bytes"),
        )
        .withColumn("share_saved", 1 - F.try_divide("residue_bytes", "message_bytes"))
    )


def sample_routine_entries(entries: DataFrame, sampling_factor: int = 10) -> DataFrame:
    """Keep all non-routine entries and one in ``sampling_factor`` routine ones, adding a sampling ``weight``.

    Sampling depends only on ``doc_id``, so it is stable across runs and as the data grows.
    """
    is_routine = F.col("severity").isin(*ROUTINE_SEVERITIES)
    is_sampled = F.pmod(F.xxhash64("doc_id"), F.lit(sampling_factor)) == 0
    return entries.filter(~is_routine | is_sampled).withColumn(
        "weight", F.when(is_routine, sampling_factor).otherwise(1)
    )


def join_matching_rules(indices: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``index_pattern`` matches its ``index_name``.

    A pattern's literal prefix is the join key, so it is tested only against names with that prefix.
    """
    index_name = F.col("index_name")
    prefixes = F.transform(
        F.sequence(F.lit(0), F.length(index_name)), lambda n: F.left(index_name, n)
    )
    return (
        indices.withColumn("beginning", F.explode(prefixes))
        .join(
            rules.withColumn("beginning", F.substring_index("index_pattern", "*", 1)),
            "beginning",
        )
        .filter(matches_pattern(index_name, F.col("index_pattern")))
        .drop("beginning")
    )


def role_views(entries: DataFrame, grants: DataFrame) -> DataFrame:
    """Return one row per entry and authorized role, masking personal values the role may not see.

    Grants are resolved once per index and facility, not per entry.
    """
    scope_cols = ["index_name", "facility"]
    granted_facility = F.col("granted_facility")
    permissions = (
        join_matching_rules(
            entries.select(*scope_cols).distinct(),
            grants.withColumnRenamed("facility", "granted_facility"),
        )
        .filter(granted_facility.isNull() | (granted_facility == F.col("facility")))
        .groupBy(*scope_cols, "role_name")
        .agg((F.count_if("sees_personal") > 0).alias("sees_personal"))
    )
    can_view_personal = F.col("sees_personal")
    return entries.join(broadcast_if_small(permissions), scope_cols).select(
        "role_name",
        "doc_id",
        *scope_cols,
        can_view_personal,
        F.when(can_view_personal, F.col("source_ip")).alias("source_ip"),
        F.when(can_view_personal, prop("user")).alias("user_name"),
    )


def find_subject_entries(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per entry and requested data ``subject`` that it mentions.

    A subject matches the ``user`` property or a whole message token, ignoring case. Tokens are
    equi-joined to subjects, so the cost does not grow with the number of requests. If there are too
    many subjects to broadcast, a Bloom filter prunes non-matching tokens before the shuffle.
    """
    subjects = materialize(
        _with_subject(requests)
        .select("subject")
        .filter(F.col("subject") != "")
        .distinct()
    )
    entry_tokens = F.array_append(
        tokens(F.coalesce("message", F.lit(""))), F.lower(prop("user"))
    )
    mentions = entries.withColumn("subject", F.explode(F.array_distinct(entry_tokens)))
    if fits_broadcast(subjects):
        return mentions.join(F.broadcast(subjects), "subject", "left_semi")
    return join_per_key(
        bloom_filter_by_subject(mentions, subjects),
        subjects,
        ["subject"],
        "doc_id",
        "left_semi",
    )


def bloom_filter_by_subject(mentions: DataFrame, subjects: DataFrame) -> DataFrame:
    """Keep all rows whose ``subject`` is in ``subjects``, plus a few false positives.

    Uses a blocked Bloom filter in which each subject sets three bits of one 64-bit word.
    """
    subject_hash = F.xxhash64("subject")
    word_index = F.pmod(subject_hash, F.lit(_BLOOM_FILTER_WORDS))
    bit_positions = (
        F.shiftright(subject_hash, shift).bitwiseAND(63).cast("int")
        for shift in (32, 40, 48)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = subjects.groupBy(word_index.alias("word_no")).agg(
        F.bit_or(bitmask).alias("word")
    )
    return (
        mentions.withColumn("word_no", word_index)
        .join(F.broadcast(bloom_filter), "word_no")
        .filter(F.col("word").bitwiseAND(bitmask) == bitmask)
        .select(*mentions.columns)
    )


def subject_report(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Summarize the stored entries for each data subject request, including requests with no matches."""
    subject_stats = (
        find_subject_entries(entries, requests)
        .groupBy("subject")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_distinct("source_ip").alias("n_senders"),
            F.count_distinct("index_name").alias("n_indices"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )
    return (
        _with_subject(requests)
        .join(subject_stats, "subject", "left")
        .select("request_id", *subject_stats.columns[1:])
        .fillna(0, ["n_entries", "n_senders", "n_indices"])
    )


def _with_subject(requests: DataFrame) -> DataFrame:
    return requests.withColumn("subject", F.trim(F.lower("user_name")))
