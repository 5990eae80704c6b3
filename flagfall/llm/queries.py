"""Predefined queries over a directory with the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from flagfall.llm.decontamination.leaks import find_contamination
from flagfall.llm.licenses.scan import scan_licenses
from flagfall.llm.main_text.extraction import extract_main_text
from flagfall.llm.mixing.domains import train_domain_classifier
from flagfall.llm.mixing.rates import Mixture, fit_mixture
from flagfall.llm.perplexity.kneser_ney import score_documents, train_language_model
from flagfall.llm.pii.detection import detect_pii
from flagfall.llm.pii.examples import generate_synthetic_examples
from flagfall.llm.pii.patterns import PII_KINDS
from flagfall.llm.pii.tagger import Tagger
from flagfall.llm.simhash.near_duplicates import find_near_duplicate_groups
from flagfall.llm.support.rows import is_held_out, join_labels
from flagfall.llm.toxicity.classifier import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from flagfall.sources.tables import table_path

TOXICITY_FOLDS, LANGUAGE_MODEL_FOLDS = 5, 10

# Target token share for high-quality text in each language, and for low-quality text across all languages.
LOW_QUALITY = "low_quality"
TARGET_WEIGHTS = {"en": 0.40, "de": 0.19, "fr": 0.19, "es": 0.17, LOW_QUALITY: 0.05}


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def build_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity classifier, holding out a fifth of the labels for evaluation."""
    return train_toxicity_model(docs, labels.filter(~is_held_out(TOXICITY_FOLDS)))


def fit_target_mixture(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Fit sampling rates to ``TARGET_WEIGHTS``, training the domain classifier on ``quality``-labeled documents."""
    labeled = join_labels(docs.select("doc_id", "lang"), labels, "quality")
    domain_labels = labeled.withColumn(
        "domain", when(col("quality") == 0, LOW_QUALITY).otherwise(col("lang"))
    )
    return fit_mixture(
        docs,
        train_domain_classifier(docs, domain_labels, list(TARGET_WEIGHTS)),
        TARGET_WEIGHTS,
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII pattern match counts by kind, a digest of those matches, and all spans as a string."""
    docs = read(spark, data_dir, "documents")
    detections = detect_pii(docs, Tagger.train(generate_synthetic_examples(docs)))
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum edit distance."""
    return find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("item_ids"),
        array_min("leaks.edits").alias("fewest_edits"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models trained on 90% of the documents."""
    docs = read(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.total).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact license phrase positions, all license labels and the highest confidence."""
    findings = concat("phrases", "detections")

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        format_labels(col("phrases")).alias("base_labels"),
        format_labels(findings).alias("labels"),
        coalesce(array_max(findings["confidence"]), lit(0.0)).alias("score"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    return extract_main_text(read(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted class and whether its label was held out from training."""
    docs = read(spark, data_dir, "documents")
    scores = score_toxicity(
        docs, build_toxicity_model(docs, read(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out(TOXICITY_FOLDS).alias("held_out"), "score", predicted
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, domain posteriors, and sampling rate and copy count for the target mix."""
    docs = read(spark, data_dir, "documents")
    rates = fit_target_mixture(docs, read(spark, data_dir, "labels")).rates(docs)
    posteriors = (
        col("posteriors")[i].alias(f"p_{name}")
        for i, name in enumerate([*TARGET_WEIGHTS, "other"])
    )
    return rates.select("doc_id", "n_tokens", "domain", *posteriors, "rate", "copies")
