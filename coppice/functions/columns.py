"""Helpers for building column expressions.

Expressions that repeat per feature or class are written as SQL strings: a single JVM call builds
the whole expression, whereas the Column API needs several calls per operator.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, from_json, get, inline, lit

MAX_COMPILED_BRANCHES = 64


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def number_literal_sql(value: int | float) -> str:
    """Return a full-precision SQL literal for a number, including infinities and NaN."""
    return f"{value}L" if isinstance(value, int) else f"double('{float(value)!r}')"


def string_literal_sql(value: str) -> str:
    """Return a SQL literal for a string, hex-encoded to avoid escaping."""
    return f"string(x'{value.encode().hex()}')"


def sum_sql(terms: Sequence[str]) -> str:
    """Return SQL that sums ``terms`` as a balanced tree to keep the expression shallow."""
    mid = len(terms) // 2
    return (
        f"({sum_sql(terms[:mid])} + {sum_sql(terms[mid:])})" if mid else f"({terms[0]})"
    )


def branching_sql(expression: str, n_branches: int) -> str:
    """Bypass codegen for a nested ``if`` expression when the projection's total ``n_branches`` is too high.

    Whole-stage code generation puts a projection in one method, and the JVM never JIT-compiles a method
    over 8 KB. Wrapping the expression in a higher-order function makes Spark interpret it instead,
    evaluating only the branches taken, which is several times faster at that size.
    """
    return (
        expression
        if n_branches <= MAX_COMPILED_BRANCHES
        else f"transform(array({expression}), x -> x)[0]"
    )


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    The optimizer inlines a projected expression into every downstream filter on it, but not a generator's output.
    """
    return inline(array(struct))


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array that is sent to the JVM as one JSON string and constant-folded by the optimizer."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def get_column_type(df: DataFrame, name: str) -> str:
    """Return the SQL type of a column."""
    return df.schema[name].dataType.simpleString()


def group_columns_by_type(df: DataFrame, columns: Iterable[str]) -> list[list[str]]:
    """Group column names by data type so each group can be unpivoted and processed in one pass."""
    columns_by_type: dict[str, list[str]] = {}
    for name in columns:
        columns_by_type.setdefault(get_column_type(df, name), []).append(name)
    return list(columns_by_type.values())


def require_columns(df: DataFrame, columns: Iterable[str], required_by: str) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from ``df``."""
    available = set(df.columns)
    missing = [name for name in columns if name not in available]
    if missing:
        raise ValueError(
            f"{required_by} needs columns that the input lacks: {', '.join(missing)}"
        )


def finite_or_null_sql(name: str) -> str:
    """Return SQL that casts a numeric column to double, replacing NaN and infinities with null."""
    value = f"double({quote(name)})"
    return f"if(abs({value}) < double('inf'), {value}, null)"


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble numeric features into an array of doubles, filling null and NaN with 0."""
    filled_exprs = (
        f"coalesce(nanvl(double({quote(name)}), 0D), 0D)" for name in features
    )
    return expr(f"array({', '.join(filled_exprs)})")


def feature_name(features: Sequence[str]) -> Column:
    """Return a ``feature`` column with the name at index ``feature_no`` in ``features``."""
    return get(array_literal(features, "string"), "feature_no").alias("feature")
