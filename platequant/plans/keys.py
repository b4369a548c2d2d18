"""Join helpers for keys of any cardinality, including heavily skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LISTED_KEYS = 5000
MAX_BROADCAST_BYTES = 32 << 20
N_SALTS = 1024


def salted_lookup(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting the join key with a hash of column ``salt_by``.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add little overhead.
    ``df`` is scanned twice. ``how`` must be ``inner`` or ``left``.
    """
    # Combine key and salt into a single join key so that Spark cannot partition by the original key alone.
    salted = df.withColumn(
        "_salted",
        F.struct(key, F.pmod(F.xxhash64(salt_by), F.lit(N_SALTS)).alias("salt")),
    )
    salted_keys = (
        salted.select("_salted").distinct().withColumn(key, F.col("_salted")[key])
    )
    return salted.join(salted_keys.join(lookup, key).drop(key), "_salted", how).drop(
        "_salted"
    )


def broadcast_if_small(
    keys: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``keys`` if their measured size is at most ``max_bytes``.

    Spark estimates distinct keys to be as large as their source table, and would only correct that estimate
    after shuffling the entire other side of the join.
    """
    key_bytes = F.octet_length(F.concat_ws(" ", *keys.columns)) + 32
    (n_bytes,) = keys.agg(F.sum(key_bytes)).first()
    return F.broadcast(keys) if (n_bytes or 0) <= max_bytes else keys


class KeySet:
    """A set of keys to filter by, built from a single-column DataFrame of distinct, non-null values.

    Up to ``max_inline_keys`` keys become an ``IN`` filter, which lets Parquet skip row groups. Larger sets use
    a min/max range filter and a join: a broadcast join if the keys fit, otherwise a shuffle join.

    Attributes:
        n_keys: The number of keys.
        hashes: The ``xxhash64`` of each key if the set is small enough for an ``IN`` filter, otherwise ``None``.
    """

    def __init__(
        self,
        keys: DataFrame,
        max_inline_keys: int = MAX_LISTED_KEYS,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> None:
        (self._column,) = keys.columns
        self.frame = keys
        key_rows = keys.select(self._column, F.xxhash64(self._column)).take(
            max_inline_keys + 1
        )
        if len(key_rows) <= max_inline_keys:
            self.n_keys = len(key_rows)
            self.hashes = [key_hash for _, key_hash in key_rows]
            self._filter = F.col(self._column).isin([key for key, _ in key_rows])
            self._joined = None
        else:
            self.n_keys, *bounds = keys.agg(
                F.count("*"), F.min(self._column), F.max(self._column)
            ).first()
            self.hashes, self._filter = None, F.col(self._column).between(*bounds)
            self._joined = broadcast_if_small(keys, max_broadcast_bytes)

    @property
    def is_empty(self) -> bool:
        """Whether there are no keys."""
        return not self.n_keys

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        df = df.where(self._filter)
        return (
            df
            if self._joined is None
            else df.join(self._joined, self._column, "left_semi")
        )

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        if self._joined is None:
            return df.where(~self._filter)
        return df.join(self._joined, self._column, "left_anti")
