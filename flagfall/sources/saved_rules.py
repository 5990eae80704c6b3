"""Persist fitted rules: constants in a human-readable JSON file and per-group statistics as Parquet."""

import json
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from flagfall.operators.lookup import Lookup
from flagfall.operators.rules import FittedRule, Rule
from flagfall.operators.statistics import Statistics
from flagfall.runtime.concurrency import run_concurrently
from flagfall.runtime.folders import Folder

RULES_FILE = "rules.json"


def has_saved_rules(spark: SparkSession, path: str) -> bool:
    return RULES_FILE in Folder(spark, path).names()


def save_rules(
    spark: SparkSession, path: str, fitted_rules: Sequence[FittedRule]
) -> None:
    """Save fitted rules, failing if ``path`` already has some. The JSON file is written last as a commit marker."""
    if has_saved_rules(spark, path):
        raise FileExistsError(f"{path} already holds saved rules")

    def save_lookup(lookup: Lookup) -> dict:
        folder_name = f"groups-{uuid.uuid4().hex[:12]}"
        lookup.frame.write.parquet(f"{path}/{folder_name}")
        return {
            "folder": folder_name,
            "keys": lookup.keys,
            "schema": lookup.frame.schema.jsonValue(),
        }

    def save_rule(fitted_rule: FittedRule) -> dict:
        return {
            "rule": repr(fitted_rule.rule),
            "constants": fitted_rule.stats.constants,
            "constant_types": fitted_rule.stats.constant_types,
            "lookups": [save_lookup(lookup) for lookup in fitted_rule.stats.lookups],
        }

    entries = run_concurrently(
        spark, *(partial(save_rule, fitted_rule) for fitted_rule in fitted_rules)
    )
    Folder(spark, path).write_text(RULES_FILE, json.dumps(entries, indent=1))


def load_rules(
    spark: SparkSession, path: str, rules: Sequence[Rule]
) -> list[FittedRule]:
    """Return ``rules`` with their saved statistics. Raise ``ValueError`` if they don't match the saved rules."""
    text = Folder(spark, path).read_text(RULES_FILE)
    if text is None:
        raise FileNotFoundError(f"No saved rules in {path}")
    entries = json.loads(text)
    if [entry["rule"] for entry in entries] != [repr(rule) for rule in rules]:
        raise ValueError(
            f"The statistics in {path} were learned by other rules; learn them again"
        )

    def load_lookup(metadata: dict) -> Lookup:
        df = spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            f"{path}/{metadata['folder']}"
        )
        return Lookup.of(df, metadata["keys"])

    def load_rule(rule: Rule, entry: dict) -> FittedRule:
        lookups = tuple(load_lookup(metadata) for metadata in entry["lookups"])
        return FittedRule(
            rule, Statistics(entry["constants"], entry["constant_types"], lookups)
        )

    return run_concurrently(
        spark, *(partial(load_rule, rule, entry) for rule, entry in zip(rules, entries))
    )
