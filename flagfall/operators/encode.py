"""Categorical encoders, and helpers for decoding indicator columns into labels."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, concat_ws, desc, expr, lit, when

from flagfall.functions.names import (
    col,
    cols,
    normalize_name,
    normalize_name_expr,
    quoted,
)
from flagfall.operators.lookup import Lookup
from flagfall.operators.ordering import with_row_number
from flagfall.operators.reshape import unpivot_columns, count_column_values
from flagfall.operators.rules import AuditEntry, Rule
from flagfall.operators.statistics import Statistics


@dataclass(frozen=True)
class OrdinalEncoder(Rule):
    """Encode each value as its zero-based index in ``values``. Unlisted values become null."""

    column: str
    values: tuple[str, ...]
    learns = False

    def result(self, stats: Statistics) -> Column:
        return coalesce(
            *(
                when(col(self.column) == value, code)
                for code, value in enumerate(self.values)
            )
        )

    def audit(self, stats: Statistics) -> list[AuditEntry]:
        return [
            AuditEntry(self.column, value, str(code))
            for code, value in enumerate(self.values)
        ]


@dataclass(frozen=True)
class Indicators:
    """One-hot encoder that creates a 0/1 column per value, with the normalized name ``<column>_<value>``.

    ``levels`` holds each column's normalized values, so values that normalize to the same name share an indicator.
    """

    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Indicators":
        """Learn each column's levels. Only distinct names are collected, which must fit in the schema anyway."""
        values_df = unpivot_columns(
            df.select(cols(columns)).distinct(), columns
        ).dropna()
        level_rows = (
            values_df.select("column_name", normalize_name_expr(F.col("value")))
            .distinct()
            .collect()
        )
        return cls(
            {
                name: sorted(level for column, level in level_rows if column == name)
                for name in columns
            }
        )

    @classmethod
    def named(cls, column: str, names: Iterable[str]) -> "Indicators":
        """Create an encoder with exactly the given indicator names, whether or not their values occur in the data."""
        return cls(
            {
                column: [
                    name.removeprefix(f"{normalize_name(column)}_") for name in names
                ]
            }
        )

    def including(self, levels: Mapping[str, Sequence[str]]) -> "Indicators":
        return Indicators(
            {
                name: sorted({*existing, *levels.get(name, ())})
                for name, existing in self.levels.items()
            }
        )

    @property
    def names(self) -> list[str]:
        return [
            f"{normalize_name(name)}_{level}"
            for name, levels in self.levels.items()
            for level in levels
        ]

    def apply(self, df: DataFrame, before: Sequence[str] = ()) -> DataFrame:
        """Replace the categorical columns with indicators, appended at the end and followed by any ``before`` columns.

        Null and unseen values encode as all zeros. Apply this last, as query planning is slow with thousands of columns.
        """
        normalized_df = df.withColumns(
            {name: normalize_name_expr(col(name)) for name in self.levels}
        )
        conditions = [
            f"{quoted(name)} <=> {_sql_string_literal(level)}"
            for name, levels in self.levels.items()
            for level in levels
        ]
        indicator_exprs = [
            f"int({condition}) AS {quoted(name)}"
            for condition, name in zip(conditions, self.names)
        ]
        other_columns = [
            quoted(name)
            for name in df.columns
            if name not in self.levels and name not in before
        ]
        return normalized_df.selectExpr(
            *other_columns, *indicator_exprs, *map(quoted, before)
        )


def _sql_string_literal(text: str) -> str:
    """Return a SQL literal for any string. For thousands of indicators, SQL is much faster to build than Columns."""
    return f"string(x'{text.encode().hex()}')"


def indicator_columns(df: DataFrame, categorical_columns: Sequence[str]) -> list[str]:
    """Return the indicator column names in an encoded DataFrame, in the order of ``categorical_columns``."""
    return [
        name
        for column in categorical_columns
        for name in df.columns
        if name.startswith(f"{column}_")
    ]


def active_indicator_names(indicators: Sequence[str], separator: str = "|") -> Column:
    """Concatenate the names of the indicators set to 1, so the output schema doesn't depend on the data."""
    name_exprs = [
        f"if({quoted(name)} = 1, {_sql_string_literal(name)}, NULL)"
        for name in indicators
    ]
    return expr(
        f"concat_ws({', '.join([_sql_string_literal(separator), *name_exprs])})"
    )


def indicator_names_from_categories(
    columns: Sequence[str], separator: str = "|"
) -> Column:
    """Compute :func:`active_indicator_names` directly from the categorical columns, without fitting an encoder."""
    name_exprs = (
        concat(lit(f"{normalize_name(name)}_"), normalize_name_expr(col(name)))
        for name in columns
    )
    return concat_ws(separator, *name_exprs)


def label_from_indicators(
    df: DataFrame, labels: Mapping[str, str], default: str
) -> Column:
    """Return the label of the first indicator in ``labels`` set to 1, or ``default``. Missing columns count as 0."""
    label_exprs = (
        when(col(name) == 1, label)
        for name, label in labels.items()
        if name in df.columns
    )
    return coalesce(*label_exprs, lit(default))


def distinct_values(
    df: DataFrame, columns: Sequence[str], output_column: str
) -> DataFrame:
    """Return the distinct non-null values across ``columns`` as a single ``output_column``."""
    return (
        unpivot_columns(df, columns)
        .select(F.col("value").alias(output_column))
        .dropna()
        .distinct()
    )


@dataclass(frozen=True)
class SharedLabels:
    """Label encoder shared by columns with the same domain. Labels start at 0 and follow code point order."""

    book: Lookup

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "SharedLabels":
        return cls.of(distinct_values(df, columns, "value"))

    @classmethod
    def of(cls, values_df: DataFrame) -> "SharedLabels":
        """Create an encoder from a single-column DataFrame of distinct values."""
        return cls(
            Lookup.of(
                with_row_number(values_df.toDF("value"), "label", ["value"], start=0),
                ["value"],
            )
        )

    def apply(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``<column>_labels`` for each column. Null and unseen values get a null label."""
        for name in columns:
            df = self.book.renamed({"value": name, "label": f"{name}_labels"}).attach(
                df
            )
        return df


@dataclass(frozen=True)
class FrequencyCodes:
    """Per-column label encoder. Codes start at 0 in descending frequency order, with ties in code point order."""

    columns: tuple[str, ...]
    book: Lookup

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "FrequencyCodes":
        """Fit the mappings for all columns in a single scan."""
        counts = count_column_values(df, columns).dropna(subset=["value"])
        ranked_df = with_row_number(
            counts, "code", [desc("count"), "value"], by=["column_name"], start=0
        )
        mapping_df = ranked_df.select(
            "column_name",
            F.col("value").alias("original_value"),
            F.col("code").cast("double").alias("label_after_encoding"),
        )
        return cls.from_table(mapping_df, columns)

    @classmethod
    def from_table(
        cls, mapping_df: DataFrame, columns: Sequence[str]
    ) -> "FrequencyCodes":
        """Create an encoder from a stored mapping :attr:`table`."""
        return cls(
            tuple(columns), Lookup.of(mapping_df, ["column_name", "original_value"])
        )

    @property
    def table(self) -> DataFrame:
        """The mapping table, with columns ``column_name``, ``original_value`` and ``label_after_encoding``."""
        return self.book.frame

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace values with their codes and move the encoded columns to the end."""
        return self._swap(df, "original_value", "label_after_encoding")

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace codes with their original values."""
        return self._swap(df, "label_after_encoding", "original_value")

    def _swap(self, df: DataFrame, source: str, target: str) -> DataFrame:
        other_columns = [name for name in df.columns if name not in self.columns]
        for name in self.columns:
            mapping_df = (
                self.table.filter(F.col("column_name") == name)
                .select(source, target)
                .toDF(name, f"_new_{name}")
            )
            df = self.book.part(mapping_df, [name]).attach(df)
        return df.select(
            *cols(other_columns),
            *(col(f"_new_{name}").alias(name) for name in self.columns),
        )
