"""Select documents by id or by hash. Hash-based sampling is stable across retries and independent of partitioning."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from flagfall.functions.names import cols
from flagfall.operators import lookup
from flagfall.runtime.scratch import MaterializedTable, checkpoint


@dataclass(frozen=True)
class DocumentIds:
    """A materialized table of ``doc_id`` values for filtering documents."""

    frame: DataFrame
    count: int

    @classmethod
    def of(cls, df: DataFrame) -> "DocumentIds":
        ids = checkpoint(df.select("doc_id"))
        return cls(_broadcast_if_small(ids), ids.rows)

    def keep_in(self, docs: DataFrame) -> DataFrame:
        return docs.join(self.frame, "doc_id", "left_semi").select(cols(docs.columns))

    def drop_from(self, docs: DataFrame) -> DataFrame:
        return docs.join(self.frame, "doc_id", "left_anti").select(cols(docs.columns))


def uniform(salt: str, *keys: Column | str) -> Column:
    """Hash the keys to a deterministic uniform value in [0, 1). Different salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(salt), *keys), 11) / float(2**53)


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is held out: the CRC-32 of its id, cast to string, is a multiple of ``num_folds``."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(False))


def bounded_sample(df: DataFrame, max_rows: int, key: str) -> DataFrame:
    """Sample at most ``max_rows`` rows for model fitting, in a deterministic order.

    Rows are downsampled first; otherwise every task would contribute up to ``max_rows`` rows to the global limit.
    """
    sample_hash = uniform("sample", key)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(sample_hash < fraction).orderBy(sample_hash).limit(max_rows)


def join_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Inner join documents with their non-null labels. If a ``doc_id`` has several labels, use the maximum."""
    doc_labels = checkpoint(
        labels.groupBy("doc_id").agg(F.max(label_col).alias(label_col)).dropna()
    )
    return docs.drop(label_col).join(_broadcast_if_small(doc_labels), "doc_id")


def _broadcast_if_small(table: MaterializedTable) -> DataFrame:
    """Broadcast the table if its measured size is within the threshold, to avoid shuffling the document texts."""
    return (
        broadcast(table.frame) if table.bytes <= lookup.BROADCAST_BYTES else table.frame
    )
