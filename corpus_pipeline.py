"""Build a training corpus: toxicity filtering, deduplication, decontamination, PII redaction and data mixing.

Each stage takes a session, the previous stage's output and the directory of the other input tables, and preserves
its input columns. Null and empty texts are treated as non-toxic and as duplicates of each other, so one of them
is retained. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from flagfall.llm.decontamination.leaks import drop_contaminated
from flagfall.llm.pii.detection import redact_pii
from flagfall.llm.pii.examples import generate_synthetic_examples
from flagfall.llm.pii.tagger import Tagger
from flagfall.llm.queries import read, fit_target_mixture, build_toxicity_model
from flagfall.llm.simhash.near_duplicates import drop_near_duplicates
from flagfall.llm.support.steps import run_materialized_steps
from flagfall.llm.toxicity.classifier import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the documents labelled in ``labels``."""
    return drop_toxic(docs, build_toxicity_model(docs, read(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (4-word shingles, linked by Hamming distance <= 4)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from ``benchmark``."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No documents are dropped."""
    redacted = redact_pii(docs, Tagger.train(generate_synthetic_examples(docs)))
    return redacted.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target language and quality mixture, using the input token count as the budget."""
    return fit_target_mixture(docs, read(spark, sf_dir, "labels")).resample(docs)


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in PIPELINE_STAGES]
    return run_materialized_steps(read(spark, sf_dir, "documents"), steps)
