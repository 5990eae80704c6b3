"""Helpers for quoting and normalizing column names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, replace


def quoted(name: str) -> str:
    """Quote an identifier. Indicator column names come from data values and may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quoted(name))


def cols(names: Iterable[str]) -> list[Column]:
    return [col(name) for name in names]


def normalize_name(name: str) -> str:
    """Lowercase the name and replace spaces with underscores, preserving punctuation."""
    return name.lower().replace(" ", "_")


def normalize_name_expr(name_col: Column) -> Column:
    """Column expression equivalent of :func:`normalize_name`."""
    return replace(lower(name_col), lit(" "), lit("_"))
