"""Load and validate records submitted for classification as JSON strings or Python objects."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from coppice.functions.columns import quote, string_literal_sql

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_error')"
_NUMBER_TYPES = "('BIGINT', 'DECIMAL', 'DOUBLE')"


def records_table(
    spark: SparkSession,
    records: pd.DataFrame | Iterable[Mapping] | Iterable[Sequence],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Create a DataFrame from a pandas DataFrame, dicts, or tuples with the given ``columns``.

    Types are inferred from all records, and missing dict keys become null.
    """
    if isinstance(records, pd.DataFrame):
        return spark.createDataFrame(
            pa.Table.from_pandas(records, preserve_index=False)
        )
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in records
    ]
    columns = columns or list(dict.fromkeys(name for row in row_dicts for name in row))
    return spark.createDataFrame(
        pa.table({name: [row.get(name) for row in row_dicts] for name in columns})
    )


def parse_payloads(
    requests_df: DataFrame, features: Sequence[str], payload_col: str = "payload"
) -> DataFrame:
    """Parse JSON payloads and validate them against a model's numeric features, in batch or streaming mode.

    Adds one double column per feature, ``missing_features`` and ``status``:

    - ``malformed``: the payload is null or is not exactly one JSON object; ``missing_features`` is null.
    - ``incomplete``: some features have no JSON number under their exact name. Numeric strings do not
      count as numbers, and the last value is used for duplicate keys.
    - ``ok``: every feature has a numeric value.
    """
    feature_cols = [quote(name) for name in features]
    missing_sql = ", ".join(
        f"if({quote(name)} is null, {string_literal_sql(name)}, null)"
        for name in features
    )
    complete_sql = " and ".join(f"{name} is not null" for name in feature_cols)
    return _with_numeric_fields(
        requests_df, feature_cols, quote(payload_col)
    ).selectExpr(
        *map(quote, requests_df.columns),
        *feature_cols,
        f"if(_is_object, array_compact(array({missing_sql})), null) as missing_features",
        f"case when not _is_object then 'malformed' when {complete_sql} then 'ok' else 'incomplete' end as status",
    )


def _with_numeric_fields(
    requests_df: DataFrame, fields: Sequence[str], payload_col: str
) -> DataFrame:
    """Add ``_is_object`` and one column per field with its numeric JSON value.

    Spark's JSON functions stop after the first value and ignore trailing content. To detect it, the payload is
    wrapped in an array followed by its own digest, which parses as the second element only if nothing trails it.

    Payloads whose fields are all numeric, null or absent need only a single parse as doubles. The rest are
    parsed again as variants, which distinguish numbers from other JSON types.
    """
    wrapped_sql = (
        f"""concat('{{"pair":[', {payload_col}, ',{{"_digest":"', _digest, '"}}]}}')"""
    )
    parse_doubles_sql = _parse_sql(
        wrapped_sql, _pair_schema([f"{name} double" for name in fields])
    )
    syntax_check_sql = _parse_sql(wrapped_sql, _pair_schema([]))
    parse_variants_sql = _parse_sql(
        payload_col, ", ".join(f"{name} variant" for name in fields)
    )

    doubles_sql = ", ".join(f"get(_doubles.pair, 0).{name}" for name in fields)
    variants_sql = ", ".join(f"_variants.{name}" for name in fields)
    to_double_sql = f"if(substring_index(schema_of_variant(_v), '(', 1) in {_NUMBER_TYPES}, double(_v), null)"
    numbers_sql = (
        f"case when {_is_single_object_sql('_doubles')} then array({doubles_sql})"
        f" when {_is_single_object_sql('_syntax')} then transform(array({variants_sql}), _v -> {to_double_sql}) end"
    )
    # Exploding a single-element array stops the optimizer from repeating the parse wherever its result is used.
    return (
        requests_df.selectExpr("*", f"md5({payload_col}) as _digest")
        .selectExpr("*", f"{parse_doubles_sql} as _doubles")
        .selectExpr(
            "*",
            f"if(_doubles._error is null, null, {syntax_check_sql}) as _syntax",
            f"if(_doubles._error is null, null, {parse_variants_sql}) as _variants",
        )
        .selectExpr("*", f"explode(array({numbers_sql})) as _numbers")
        .selectExpr(
            "*",
            "_numbers is not null as _is_object",
            *(f"_numbers[{i}] as {name}" for i, name in enumerate(fields)),
        )
    )


def _parse_sql(json_sql: str, schema: str) -> str:
    return (
        f"from_json({json_sql}, {string_literal_sql(schema)}, {_STRICT_JSON_OPTIONS})"
    )


def _pair_schema(fields: Sequence[str]) -> str:
    return (
        f"pair array<struct<{', '.join([*fields, '_digest string'])}>>, _error string"
    )


def _is_single_object_sql(parsed_col: str) -> str:
    single_value_sql = (
        f"size({parsed_col}.pair) = 2 and get({parsed_col}.pair, 1)._digest = _digest"
    )
    return f"({parsed_col}._error is null and {single_value_sql} and get({parsed_col}.pair, 0) is not null)"
