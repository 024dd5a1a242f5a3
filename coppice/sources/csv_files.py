"""Read and write labelled CSV data: a header, numeric features, and the label in the last column."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, from_csv, get, when
from pyspark.sql.types import StructType

from coppice.functions.columns import array_literal, expand_struct_once, quote
from coppice.sources.folders import current_version_path

LINES_PER_FILE = 500_000

# Follow RFC 4180: embedded quotes are escaped by doubling, and whitespace is part of a field.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Possessive quantifiers prevent backtracking, so matching stays linear in the line length.
_INTEGER_PATTERN = r"[+-]?+[0-9]++"
_NUMBER_PATTERN = (
    r"(?:[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|NaN)"
)
_NUMBER_FIELD_PATTERN = rf'(?>"{_NUMBER_PATTERN}?+"|{_NUMBER_PATTERN}?+)'
_ANY_FIELD_PATTERN = r'(?>(?:"[^"]*+")++|(?!")[^,]*+)'


def write_csv(rows: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with headers to a new folder. Nulls and empty strings become empty fields."""
    writer = rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=LINES_PER_FILE)
    writer.csv(path, header=True, emptyValue="", lineSep="\n")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header. If no schema is given, it is inferred in an extra pass.

    If ``path`` is a versioned output folder, its current version is read.

    ``multi_line`` allows line breaks inside quoted fields. It requires LF line endings, as written by
    ``write_csv``, and each file is then read by a single task. It is always enabled for versioned folders.
    """
    version_path = current_version_path(spark, path)
    reader = spark.read.options(**_CSV_OPTIONS, header=True, inferSchema=schema is None)
    if multi_line or version_path:
        reader = reader.options(multiLine=True, lineSep="\n")
    return reader.csv(version_path or path, schema)


def write_exports(lines_df: DataFrame, path: str) -> None:
    """Write ``(file_id, line_no, line_text)`` rows as CSV text, partitioned by ``file_id``.

    Large exports are split into chunks of consecutive lines so they can be written and read in parallel.
    """
    (
        lines_df.repartition("file_id", expr(f"line_no div {LINES_PER_FILE}"))
        .sortWithinPartitions("file_id", "line_no")
        .select("file_id", "line_text")
        .write.partitionBy("file_id")
        .text(path, lineSep="\n")
    )


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_exports`` as one ``(file_id, line_text)`` row per line."""
    lines_df = spark.read.text(path, lineSep="\n")
    file_id_sql = "file_id" if "file_id" in lines_df.columns else "null"
    return lines_df.selectExpr(
        f"bigint({file_id_sql}) as file_id", "value as line_text"
    )


@dataclass(frozen=True)
class LabelledCsvParser:
    """Validates and parses CSV lines in ``line_text`` against the given feature and label columns.

    Spark's CSV reader also accepts ``1d``, ``0x1p3`` and padded values as numbers, so each line is validated
    with a regex before it is parsed with the schema.
    """

    features: Sequence[str]
    label: str

    @property
    def names(self) -> list[str]:
        return [*self.features, self.label]

    @property
    def header(self) -> str:
        return ",".join(self.names)

    def is_record(self) -> Column:
        """Check that a line has the expected field count and that every feature is empty, NaN or numeric."""
        return col("line_text").rlike(
            rf"\A(?:{_NUMBER_FIELD_PATTERN},){{{len(self.features)}}}+{_ANY_FIELD_PATTERN}\z"
        )

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse already validated lines, adding the features as doubles and the label as a string."""
        schema = ", ".join(
            [
                *(f"{quote(name)} double" for name in self.features),
                f"{quote(self.label)} string",
            ]
        )
        return lines_df.select(
            "*", expand_struct_once(from_csv("line_text", schema, _CSV_OPTIONS))
        )

    def records(self, lines_df: DataFrame) -> DataFrame:
        """Return the valid records, with parsed columns replacing ``line_text``. Empty fields become null."""
        return self.parse(lines_df.filter(self.is_record())).drop("line_text")

    def rejects(self, lines_df: DataFrame) -> DataFrame:
        """Return the invalid lines with a rejection ``reason``, ignoring headers and empty lines."""
        invalid_df = lines_df.filter(
            ~col("line_text").isin("", self.header) & ~self.is_record()
        )
        return invalid_df.withColumn(
            "reason",
            when(self._has_all_fields(), "not a number").otherwise("wrong fields"),
        )

    def infer_types(self, lines_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Infer each column's narrowest type (integer, double or string) and count its empty fields.

        Uses every non-header line that has the expected number of fields.
        """
        fields = [f"field_{i}" for i in range(len(self.names))]
        schema = ", ".join(f"{field} string" for field in fields)
        text = col("text")
        type_rank = (
            when(text.rlike(rf"\A{_INTEGER_PATTERN}\z"), 0)
            .when(text.rlike(rf"\A{_NUMBER_PATTERN}\z"), 1)
            .when(text.isNotNull(), 2)
        )
        return (
            lines_df.filter((col("line_text") != self.header) & self._has_all_fields())
            .select(*by, from_csv("line_text", schema, _CSV_OPTIONS).alias("line"))
            .selectExpr(
                *by,
                f"posexplode(array({', '.join(f'line.{f}' for f in fields)})) as (position, text)",
            )
            .groupBy(*by, "position")
            .agg(
                count_if(text.isNull()).alias("n_empty"),
                F.max(type_rank).alias("width"),
            )
            .select(
                *by,
                expr("position + 1 as column_no"),
                get(array_literal(self.names, "string"), "position").alias(
                    "column_name"
                ),
                "n_empty",
                expr(
                    "case width when 0 then 'integer' when 1 then 'double' else 'string' end as inferred_type"
                ),
            )
        )

    def _has_all_fields(self) -> Column:
        return col("line_text").rlike(
            rf"\A(?:{_ANY_FIELD_PATTERN},){{{len(self.features)}}}+{_ANY_FIELD_PATTERN}\z"
        )
