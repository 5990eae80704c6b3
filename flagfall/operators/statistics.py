"""Statistics fitted by a cleaning step, exposed as column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from flagfall.operators.lookup import Lookup

_PREFIX = "_learned_"


@dataclass(frozen=True)
class Statistics:
    """Named statistics: table-wide ``constants`` and per-group ``lookups``.

    Joining each aggregate back to its own input would double the query plan at every cleaning step. Instead,
    constants are inlined as literals, and per-group values are computed once and then looked up.
    """

    constants: Mapping[str, Any] = field(default_factory=dict)
    constant_types: Mapping[str, str] = field(default_factory=dict)
    lookups: tuple[Lookup, ...] = ()

    @classmethod
    def of(cls, **constants: float) -> "Statistics":
        """Create statistics from known numeric constants."""
        return cls(constants, dict.fromkeys(constants, "double"))

    def including(self, agg_df: DataFrame, by: Sequence[str] = ()) -> "Statistics":
        """Evaluate ``agg_df``, which has one row per ``by`` group, and return a copy with its statistics added."""
        if not by:
            constants = {**self.constants, **agg_df.first().asDict()}
            return Statistics(
                constants, {**self.constant_types, **dict(agg_df.dtypes)}, self.lookups
            )
        prefixed_df = agg_df.toDF(
            *(name if name in by else _PREFIX + name for name in agg_df.columns)
        )
        return Statistics(
            self.constants,
            self.constant_types,
            (*self.lookups, Lookup.of(prefixed_df, by)),
        )

    def __contains__(self, name: str) -> bool:
        return name in self.constants or _PREFIX + name in self.attached_columns

    def __getitem__(self, name: str) -> Column:
        """Return the statistic as a column expression, for use on a DataFrame returned by :meth:`attach`."""
        if name in self.constants:
            return lit(self.constants[name]).cast(self.constant_types[name])
        return col(_PREFIX + name)

    @property
    def attached_columns(self) -> list[str]:
        return [name for lookup in self.lookups for name in lookup.values]

    def attach(self, df: DataFrame) -> DataFrame:
        for lookup in self.lookups:
            df = lookup.attach(df)
        return df
