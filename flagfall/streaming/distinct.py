"""Stream deduplication with no limit on the time between duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from flagfall.functions.names import cols
from flagfall.operators.duplicates import group_equal_rows


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires ``update`` output mode.

    ``dropDuplicates`` would shuffle all copies of a row to one task. An aggregation combines them map-side and does
    one state lookup per distinct row, so cost scales with batch size rather than state size. In a stream,
    ``current_timestamp`` is the batch timestamp, even on replay, so a row is new if its min and max timestamps match.
    """
    timestamped_df = df.withColumn("_batch_time", current_timestamp())
    flagged_df = group_equal_rows(timestamped_df, df.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged_df.filter("_is_new").select(cols(df.columns))
