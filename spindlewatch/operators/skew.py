"""Salted equi-join for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 1_000
MAX_SALTS = 1 << 16
# Caps the broadcast size. The most frequent keys are kept, so a key past the cap holds at most 1 in 50,000 rows.
MAX_HOT_KEYS = 50_000


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join a skewed ``left_df`` to ``right_df``; ``how`` is inner, left, left_semi or left_anti.

    Keys with more than ``rows_per_salt`` rows are salted by a hash of ``salt_cols`` into buckets of about that size,
    or into ``MAX_SALTS`` larger ones. ``right_df`` should have few rows per key; they are replicated once per salt,
    for hot keys only. Counting the keys takes one extra scan of the key columns of ``left_df``.
    """
    join_keys = list(join_keys)
    hot_keys = F.broadcast(
        left_df.groupBy(*join_keys)
        .agg(
            F.least(F.ceil(F.count("*") / rows_per_salt), F.lit(MAX_SALTS))
            .cast("int")
            .alias("_salts")
        )
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"), *join_keys)
        .limit(MAX_HOT_KEYS)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = left_df.join(hot_keys, join_keys, "left").withColumn(
        "_salt", F.pmod(F.hash(*salt_cols), num_salts)
    )
    replicated_df = right_df.join(hot_keys, join_keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )
