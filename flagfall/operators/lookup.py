"""Many-to-one lookup joins for large tables whose join keys may be heavily skewed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from flagfall.functions.names import cols
from flagfall.runtime.scratch import checkpoint

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_KEY_AND_TASK = 500_000


@dataclass(frozen=True)
class Lookup:
    """A materialized table with one row per key, and a flag for whether its measured size allows broadcasting.

    Lookups are keyed by categories and free-text locations. They are usually tiny, but their size is
    unbounded, so large ones use a salted shuffle join that spreads hot keys across tasks.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Create a lookup by checkpointing ``df`` and comparing its size to the broadcast threshold."""
        checkpointed = checkpoint(df)
        return cls(
            checkpointed.frame, tuple(keys), checkpointed.bytes <= BROADCAST_BYTES
        )

    @property
    def values(self) -> list[str]:
        return [name for name in self.frame.columns if name not in self.keys]

    def part(self, subset_df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Create a lookup from a subset of this one's rows or columns, skipping the size check if already small."""
        return (
            Lookup(subset_df, tuple(keys), True)
            if self.is_small
            else Lookup.of(subset_df, keys)
        )

    def renamed(self, column_mapping: Mapping[str, str]) -> "Lookup":
        """Select and rename the columns in ``column_mapping``, which must include the join keys."""
        renamed_df = self.frame.select(cols(column_mapping)).toDF(
            *column_mapping.values()
        )
        return Lookup(
            renamed_df, tuple(column_mapping[key] for key in self.keys), self.is_small
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join the value columns onto ``df``. Rows with a null or unmatched key get nulls."""
        if self.is_small:
            joined_df = df.join(broadcast(self.frame), list(self.keys), "left")
        else:
            joined_df = self._salted_join(df)
        return joined_df.select(cols([*df.columns, *self.values]))

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` to matching keys with a broadcast semi join, reducing the size of a later shuffle.

        If the lookup is too large to broadcast, return ``df`` unchanged, as filtering would itself need a shuffle.
        """
        if not self.is_small:
            return df
        return df.join(broadcast(self.frame), list(self.keys), "left_semi").select(
            cols(df.columns)
        )

    def _salted_join(self, df: DataFrame) -> DataFrame:
        """Join with each hot key salted in proportion to its row count, replicating lookup rows only for hot keys.

        Neither ``dropDuplicates`` call removes rows. They prove to the optimizer that the joins add no rows, so it
        can prune them from queries that don't use the values, such as the next lookup's hot key detection.
        """
        key_hash = xxhash64(*cols(self.keys))
        salted_keys = [*self.keys, "_share"]
        salts_per_key = ceil(count("*") / ROWS_PER_KEY_AND_TASK).alias("_shares")
        hot_keys = checkpoint(
            df.groupBy(key_hash.alias("_key_hash"))
            .agg(salts_per_key)
            .filter("_shares > 1")
        )
        hot_keys_df = hot_keys.frame.dropDuplicates(["_key_hash"])
        if hot_keys.bytes <= BROADCAST_BYTES:
            hot_keys_df = broadcast(hot_keys_df)

        def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
            joined_df = input_df.withColumn("_key_hash", key_hash).join(
                hot_keys_df, "_key_hash", "left"
            )
            return joined_df.select(*cols(input_df.columns), salt.alias("_share"))

        num_salts = coalesce("_shares", lit(1))
        salted_df = with_salt(df, pmod(xxhash64(*cols(df.columns)), num_salts))
        salted_lookup_df = with_salt(
            self.frame, explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(
            salted_lookup_df.dropDuplicates(salted_keys), salted_keys, "left"
        )
