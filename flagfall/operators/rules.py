"""Rules: transformations that fit statistics on a DataFrame and use them to compute one column.

Fitting and applying are separate, so that statistics fitted on one month can be saved and reused on later data,
and so that any number of rules take one pass to fit and one to apply.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame

from flagfall.operators.reshape import split_generated_code
from flagfall.operators.statistics import Statistics
from flagfall.operators.tally import build_frequency_tables
from flagfall.runtime.concurrency import MAX_CONCURRENT_ACTIONS

JOINS_PER_METHOD = 5


class AuditEntry(NamedTuple):
    """A value substitution to report to consumers of the cleaned table."""

    column_name: str
    original_value: str
    imputed_value: str | None


class Rule(ABC):
    """Base class for rules, which are value objects. Set ``learns`` to False to skip fitting and its scan."""

    column: str
    learns: ClassVar[bool] = True

    @property
    def inputs(self) -> tuple[str, ...]:
        """The columns that the rule reads."""
        return (self.column,)

    @property
    def output(self) -> str:
        """The column that the rule writes."""
        return self.column

    def learn(self, counts: DataFrame, scope: Sequence[str]) -> Statistics:
        """Compute the statistics for :meth:`result` per ``scope`` group, from a frequency table of the inputs."""
        return Statistics()

    @abstractmethod
    def result(self, stats: Statistics) -> Column:
        """Return the expression for the output column."""

    def audit(self, stats: Statistics) -> list[AuditEntry]:
        return []

    def fit(self, df: DataFrame, scope: Sequence[str] = ()) -> "FittedRule":
        return fit_rules(df, [self], scope)[0]


@dataclass(frozen=True)
class FittedRule:
    """A rule and its fitted statistics."""

    rule: Rule
    stats: Statistics

    def apply(self, df: DataFrame, **extra_columns: Column) -> DataFrame:
        """Compute the output column. ``extra_columns`` can reference the statistics and the column's original value."""
        result_df = self.stats.attach(df).withColumns(
            {self.rule.output: self.rule.result(self.stats), **extra_columns}
        )
        return result_df.drop(*self.stats.attached_columns)


def fit_rules(
    df: DataFrame, rules: Sequence[Rule], scope: Sequence[str] = ()
) -> list[FittedRule]:
    """Fit each rule on the output of the preceding rules, in a single pass over ``df``.

    That pass builds a frequency table of the columns each rule depends on. Each rule is then fitted on its
    frequency table, after its upstream rules have been applied to it. Independent rules are fitted concurrently.
    """
    dependencies = [
        _get_required_rule_indices(rules[:index], rule.inputs)
        for index, rule in enumerate(rules)
    ]
    required_columns = {
        index: {
            *scope,
            *rule.inputs,
            *get_input_columns(rules[i] for i in dependencies[index]),
        }
        for index, rule in enumerate(rules)
        if rule.learns
    }
    frequency_tables = dict(
        zip(required_columns, build_frequency_tables(df, required_columns.values()))
    )
    futures: list[Future] = []

    def fit_rule(index: int) -> FittedRule:
        if index not in frequency_tables:
            return FittedRule(rules[index], Statistics())
        counts = apply_rules(
            frequency_tables[index], (futures[i].result() for i in dependencies[index])
        )
        return FittedRule(rules[index], rules[index].learn(counts, scope))

    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        for index in range(len(rules)):
            futures.append(
                pool.submit(inheritable_thread_target(df.sparkSession)(fit_rule), index)
            )
        return [future.result() for future in futures]


def apply_rules(df: DataFrame, fitted_rules: Iterable[FittedRule]) -> DataFrame:
    """Apply the rules in order, as projections and lookups."""
    join_count = 0
    for fitted_rule in fitted_rules:
        if join_count >= JOINS_PER_METHOD:
            df, join_count = split_generated_code(df), 0
        df = fitted_rule.apply(df)
        join_count = join_count + len(fitted_rule.stats.lookups)
    return df


def get_audit_entries(fitted_rules: Iterable[FittedRule]) -> list[AuditEntry]:
    """Return the audit entries of all rules, in rule order."""
    return [
        entry
        for fitted_rule in fitted_rules
        for entry in fitted_rule.rule.audit(fitted_rule.stats)
    ]


def get_input_columns(rules: Iterable[Rule]) -> set[str]:
    """Return all columns that the rules read."""
    return {name for rule in rules for name in rule.inputs}


def get_required_rules(rules: Sequence[Rule], columns: Collection[str]) -> list[Rule]:
    """Return the rules that the final values of ``columns`` depend on, preserving their order."""
    return [rules[index] for index in _get_required_rule_indices(rules, columns)]


def _get_required_rule_indices(
    rules: Sequence[Rule], columns: Collection[str]
) -> list[int]:
    required_columns, indices = set(columns), []
    for index in reversed(range(len(rules))):
        if rules[index].output in required_columns:
            required_columns.update(rules[index].inputs)
            indices.insert(0, index)
    return indices
