"""Finding and masking credentials, with SQL functions only and without a shuffle.

Three patterns catch well-known shapes. Any other long run of key characters goes through the randomness tests,
and is reported if it stands out, at a set false-discovery rate, among its document's candidates of the same family.
Each encoding is a family, and words and names have their own, so that the prose around a key does not hide it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from coppice.functions.columns import string_literal_sql
from coppice.llm.documents import with_struct_fields
from coppice.llm.randomness import randomness_tests_sql, fdr_cutoff_sql
from coppice.llm.row_sql import let, prefix_scan_sql

# A value assigned to a telling name, a cloud access key, and a long hexadecimal string.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
MIN_ASSIGNED_LENGTH = 6
KINDS = (*PATTERNS, "random")

# The UTF-32 decoder drops one leading byte-order mark. Given this one, it spares any that belongs to the text.
_BYTE_ORDER_MARK = "x'0000feff'"


def find_secrets(
    docs: DataFrame, min_length: int = 16, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each find, by start and then in the order of ``KINDS``.

    Positions are code points from 0 with the end left out, and cover the whole match. Finds of one kind never
    overlap; those of different kinds may. Runs of ``min_length`` key characters or more are tested for randomness.
    ``false_discovery_rate`` holds for each family of a document's runs, not for all of them together.

    Every row is scanned whole and on its own, however long, repeated or without an id. A null or empty text has
    no finds, and broken UTF-8 is read as replacement characters. A column named ``secrets`` is replaced, all
    others stay, and an empty table gives no rows.
    """
    if min_length < 2 or not 0 < false_discovery_rate < 1:
        raise ValueError(
            "min_length must be at least 2 and the false-discovery rate between 0 and 1"
        )
    matches = {kind: _regex_matches_sql(pattern) for kind, pattern in PATTERNS.items()}
    value = f"regexp_extract(_match.value, {string_literal_sql(PATTERNS['assign'])}, 2)"
    matches["assign"] = (
        f"filter({matches['assign']}, _match -> length({value}) >= {MIN_ASSIGNED_LENGTH})"
    )
    matches["random"] = _significant_matches_sql(
        _regex_matches_sql(f"[A-Za-z0-9+/_-]{{{min_length},}}"), false_discovery_rate
    )
    tagged = ", ".join(
        f"transform({matches[kind]}, _match -> "
        f"named_struct('start', _match.start, 'rank', {rank}, 'end', _match.end, 'kind', '{kind}'))"
        for rank, kind in enumerate(KINDS)
    )
    find = "named_struct('kind', _find.kind, 'start', _find.start, 'end', _find.end)"
    text = "make_valid_utf8(coalesce(string(text), ''))"
    secrets = let(
        f"transform(sort_array(concat({tagged})), _find -> {find})", _text=text
    )
    return with_struct_fields(docs, struct(expr(secrets).alias("secrets")))


def mask_secrets(scanned: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Put ``mask`` in place of the finds of ``find_secrets`` in ``text``, once for finds that overlap or touch.

    Texts without finds stay as they are, null ones included, and so do all other columns. The others are cut as
    UTF-32, where a position needs no search and a character only four bytes of memory.
    """
    before = "if(_no = 0, 0, _reach[_no - 1])"
    gap = f"decode({_BYTE_ORDER_MARK} || substring(_points, 4 * {before} + 1, 4 * (_find.start - {before})), 'UTF-32')"
    parts = f"transform(secrets, (_find, _no) -> if(_no = 0 or _find.start > {before}, {gap} || {string_literal_sql(mask)}, ''))"
    masked = let(
        f"array_join({parts}, '') || substring(_text, element_at(_reach, -1) + 1)",
        _text="make_valid_utf8(text)",
        _points="encode(_text, 'UTF-32')",
        _reach=prefix_scan_sql("secrets.end", "greatest({}, {})"),
    )
    return scanned.withColumn("text", expr(f"if(size(secrets) = 0, text, {masked})"))


def _regex_matches_sql(pattern: str) -> str:
    """The ``value``, ``start`` and ``end`` of each match in ``_text``, from the lengths of matches and gaps."""
    located = "named_struct('value', _value, 'start', _ends[_no] - length(_value), 'end', _ends[_no])"
    with_positions = let(
        f"transform(_found, (_value, _no) -> {located})",
        _gaps=f"split(_text, {string_literal_sql(pattern)}, -1)",
        _ends=prefix_scan_sql(
            "transform(_found, (_value, _no) -> length(_gaps[_no]) + length(_value))",
            "{} + {}",
        ),
    )
    found = f"regexp_extract_all(_text, {string_literal_sql(pattern)}, 0)"
    return let(f"if(size(_found) = 0, array(), {with_positions})", _found=found)


def _significant_matches_sql(candidates: str, rate: float) -> str:
    cutoff = fdr_cutoff_sql(
        "filter(_tests, _test -> _test.family = _family).p_text", rate
    )
    return let(
        "filter(_candidates, (_match, _no) -> _tests[_no].p_text <= _cutoffs[_tests[_no].family])",
        _candidates=candidates,
        _tests=f"transform(_candidates, _match -> {_test_candidate_sql('_match.value')})",
        _families="array_distinct(_tests.family)",
        _cutoffs=f"map_from_arrays(_families, transform(_families, _family -> {cutoff}))",
    )


def _test_candidate_sql(run: str) -> str:
    """The ``family`` and ``p_text`` of a run.

    Without a digit it is a word, or a name if a capital follows a small letter. That keeps a key that happens to
    lack digits apart from plain words too.
    """
    family = f"if({run} rlike '[0-9]', _battery.encoding, if({run} rlike '[a-z][A-Z]', 'name', 'word'))"
    return let(
        f"named_struct('family', {family}, 'p_text', _battery.p_text)",
        _battery=randomness_tests_sql(run),
    )
