"""Tests for CSV I/O, JSON payload parsing and versioned table folders."""

import csv
import io
import json
import math
import random

import pytest

from coppice.plans.bounded import create_local_dataframe
from coppice.sources import csv_files
from coppice.sources.csv_files import (
    LabelledCsvParser,
    read_csv,
    read_exports,
    write_csv,
    write_exports,
)
from coppice.sources.folders import publish_version, publish_table
from coppice.sources.records import parse_payloads
from coppice.sources.tables import load_table
from tests.support import assert_same_rows

CSV_FORMAT = LabelledCsvParser(["x", "y"], "kind")

# Synthetic labels, lines and payloads. Many are intentionally malformed.
LABELS = [
    "plain",
    " padded ",
    "a, b",
    '"',
    '""',
    'say "hi"',
    '"quoted"',
    "back\\slash",
    '\\"',
]
LABELS += ["É", "#", "null", " ", ","]
VALID_RECORDS = {
    "1,2,a": (1.0, 2.0, "a"),
    '"+1.",-.5E+2,"a, ""b"""': (1.0, -50.0, 'a, "b"'),
    ',"",': (None, None, None),
    'NaN,"NaN",""': (math.nan, math.nan, None),
    '1e999,007, mid"quote ': (math.inf, 7.0, ' mid"quote '),
    "1,2,kind": (1.0, 2.0, "kind"),
}
SKIPPED_LINES = ["", "x,y,kind"]
INVALID_NUMBER_LINES = [
    "1d,2,a",
    "0x1p3,2,a",
    " 1,2,a",
    "Infinity,2,a",
    "nan,2,a",
    "-NaN,2,a",
    ".,2,a",
    "١,2,a",
    '"1,5",2,a',
]
MALFORMED_LINES = [
    " ",
    "1,2",
    "1,2,a,b",
    '1,2,"open',
    '1,2,"a"b',
    "oops " * 5000,
    '1,2,"' + '""' * 9000,
]
PAYLOADS = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "{}",
    ' { "b" : -2.5e3 ,\n"a" : 0 } ',
    '[{"a":1,"b":2}]',
    '{"a":1,"b":2} trailing',
    '{"a":1,"b":2},{"a":1,"b":2}',
    '{"a":1,"b":2}]}',
    '{"a":1,"b":2,}',
    "{'a':1,'b':2}",
    '{"a":NaN,"b":2}',
    '{"a":01,"b":2}',
    '{"a":"NaN","b":"2"}',
    '{"a":true,"b":[2]}',
    '{"a":{"x":1,"x":2},"b":2}',
    '{"A":1,"b":null}',
    '{"a":1,"b":2,"a":"last"}',
    '{"a":"first","b":2,"a":3}',
    '{"a":1,"b":2,"b":null}',
    '{"\\u0061":1e999,"b":123456789012345678901234567890,"_error":"x","_digest":[1],"pair":3}',
    '{"note":{"a":1,"b":2,"b":3},"a":0.1}',
]


def create_lines_df(spark, lines):
    rows = [(1, line_no, line) for line_no, line in enumerate(lines, 1)]
    return create_local_dataframe(
        spark, rows, "file_id bigint, line_no bigint, line_text string"
    )


def test_csv_round_trip(spark, tmp_path):
    numbers = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ]
    labels = [*LABELS, "two\nlines", "three\r\nlines\r", None]
    rows = [
        (2**62 + 1, numbers[i % len(numbers)], label) for i, label in enumerate(labels)
    ] + [(None,) * 3]
    df = create_local_dataframe(
        spark, [*rows, (1, 1.0, "")], "n bigint, x double, label string"
    )
    write_csv(df, f"{tmp_path}/csv")
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/csv", df.schema, multi_line=True),
        [*rows, (1, 1.0, None)],
        0,
    )


def test_csv_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "beans.csv").write_text("n,x,label\n1,2.5,a\n,3,b\n")
    assert read_csv(spark, str(tmp_path)).dtypes == [
        ("n", "int"),
        ("x", "double"),
        ("label", "string"),
    ]


def test_every_line_is_parsed_skipped_or_rejected(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "LINES_PER_FILE", 5)
    write_exports(
        create_lines_df(
            spark,
            [
                *SKIPPED_LINES,
                *VALID_RECORDS,
                *INVALID_NUMBER_LINES,
                *SKIPPED_LINES,
                *MALFORMED_LINES,
            ],
        ),
        f"{tmp_path}/exports",
    )
    exported_df = read_exports(spark, f"{tmp_path}/exports")
    assert_same_rows(
        CSV_FORMAT.records(exported_df),
        [(1, *fields) for fields in VALID_RECORDS.values()],
    )
    expected_rejects = [(1, line, "not a number") for line in INVALID_NUMBER_LINES] + [
        (1, line, "wrong fields") for line in MALFORMED_LINES
    ]
    assert_same_rows(CSV_FORMAT.rejects(exported_df), expected_rejects)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_labels_are_unquoted_and_otherwise_unchanged(spark, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows((1, 2, label) for label in LABELS)
    records_df = CSV_FORMAT.records(
        create_lines_df(spark, buffer.getvalue().splitlines())
    )
    assert_same_rows(records_df.select("kind"), [(label,) for label in LABELS])


def test_single_non_numeric_value_infers_string_type(spark):
    types_df = CSV_FORMAT.infer_types(
        create_lines_df(
            spark, ["x,y,kind", '-1,2,""', '"+3",2.,', ",NaN,", "short,line"]
        )
    )
    assert_same_rows(
        types_df,
        [(1, "x", 1, "integer"), (2, "y", 0, "double"), (3, "kind", 3, "string")],
    )
    padded_types_df = CSV_FORMAT.infer_types(
        create_lines_df(spark, ["1,2,a", "1 ,2,a"])
    )
    assert padded_types_df.filter("column_no = 1").first().inferred_type == "string"


def validate_payload_in_python(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(payload, parse_constant=reject_constant)
    except (TypeError, ValueError):
        parsed = None
    if not isinstance(parsed, dict):
        return None, None, None, "malformed"
    numbers = [
        float(parsed[name]) if type(parsed.get(name)) in (int, float) else None
        for name in "ab"
    ]
    missing_fields = [name for name, number in zip("ab", numbers) if number is None]
    return *numbers, missing_fields, "incomplete" if missing_fields else "ok"


def test_payload_validation_matches_strict_json_parser(spark):
    rng, payloads = random.Random(5), list(PAYLOADS)
    for payload in rng.choices(PAYLOADS[5:], k=3000):
        pos = rng.randrange(len(payload))
        payloads.append(
            payload[:pos]
            + rng.choice(['"', *"{}[],:.e-0 \\", ""])
            + payload[pos + rng.randrange(3) :]
        )
    parsed_df = parse_payloads(
        create_local_dataframe(spark, enumerate(payloads), "id int, payload string"),
        ["a", "b"],
    )
    assert_same_rows(
        parsed_df,
        [
            (i, payload, *validate_payload_in_python(payload))
            for i, payload in enumerate(payloads)
        ],
    )


def test_publish_replaces_table_only_on_success(spark, tmp_path):
    def fail_after_writing(path):
        spark.range(100).write.parquet(path)
        raise OSError("lost the cluster")

    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(FileNotFoundError):
        load_table(spark, str(tmp_path))
    first_version_df = publish_table(spark.range(5), str(tmp_path))
    publish_table(spark.range(2), str(tmp_path))
    with pytest.raises(OSError):
        publish_version(spark, str(tmp_path), fail_after_writing)
    assert (load_table(spark, str(tmp_path)).count(), first_version_df.count()) == (
        2,
        5,
    )
    assert (tmp_path / "notes.txt").read_text() == "kept"
