"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.workspace import fits_broadcast, materialize

ROWS_PER_SALT = 100_000
# Cap the number of salted keys to bound the broadcast size. Any key beyond the cap holds less than
# 1 / MAX_SALTED_KEYS of the rows and is joined without salting.
MAX_SALTED_KEYS = 10_000


class HotKeySalts:
    """Detect hot keys and allocate ``salt`` values in proportion to their row counts. Other keys get one salt."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._n_salts = F.coalesce("n_salts", F.lit(1))
        self._hot = materialize(
            df.groupBy(*keys)
            .agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias("n_salts"))
            .filter(F.col("n_salts") > 1)
            .orderBy(F.desc("n_salts"))
            .limit(MAX_SALTED_KEYS)
        )
        self._has_hot_keys = not self._hot.isEmpty()

    def one(self, df: DataFrame, *salt_by: str) -> DataFrame:
        """Assign each row one of its key's salts by hashing ``salt_by``, columns that vary within a key."""
        return self._salted(df, F.pmod(F.xxhash64(*salt_by), self._n_salts))

    def every(self, df: DataFrame) -> DataFrame:
        """Replicate each row once for every salt of its key."""
        return self._salted(df, F.explode(F.sequence(F.lit(0), self._n_salts - 1)))

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        if not self._has_hot_keys:
            return df.withColumn("salt", F.lit(0))
        return (
            df.join(F.broadcast(self._hot), self._keys, "left")
            .withColumn("salt", salt)
            .drop("n_salts")
        )


def join_per_key(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    n_rows: int | None = None,
) -> DataFrame:
    """Hash-join ``df`` to a lookup table with one row per key, typically an aggregate of ``df``.

    The lookup table is broadcast if its measured size is small enough. Otherwise hot keys are salted
    by ``salt_by``, a column that varies within a key. Adaptive query execution would not handle this
    skew because it skips joins that directly follow an aggregate. Pass ``n_rows``, an upper bound on
    the row count, to skip the size check when there are too few rows for any key to be hot.
    """
    keys = list(keys)
    if n_rows is not None and n_rows <= ROWS_PER_SALT:
        return df.join(lookup_df, keys, how)
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    salts = HotKeySalts(df, keys)
    return (
        salts.one(df, salt_by)
        .join(salts.every(lookup_df).hint("shuffle_hash"), [*keys, "salt"], how)
        .drop("salt")
    )
