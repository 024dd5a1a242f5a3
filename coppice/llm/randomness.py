"""Statistical randomness tests for strings, implemented as SQL expressions.

A string's encoding is inferred from its characters, and three tests compare it with uniform samples from that
encoding's alphabet: a chi-squared test on character counts, a runs test on character classes, and a serial
correlation test. Each statistic is scaled to be approximately standard normal for a random string. Words and
identifiers reuse letters, rarely switch case and cluster in one part of the alphabet, so they deviate in a known
direction.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from coppice.llm.row_sql import let

# Entries are (name, regex, alphabet grouped by character class). The first match takes precedence.
# Single-case strings need a digit to match base32 or base36; without one they are far more likely to be words.
ENCODINGS = (
    ("hex", "[0-9a-f]+", (digits, "abcdef")),
    ("hex", "[0-9A-F]+", (digits, "ABCDEF")),
    ("base32", "(?=.*[2-7])[2-7A-Z]+", ("234567", ascii_uppercase)),
    ("base36", "(?=.*[0-9])[0-9A-Z]+", (digits, ascii_uppercase)),
    ("base36", "(?=.*[0-9])[0-9a-z]+", (digits, ascii_lowercase)),
    ("base62", "[0-9A-Za-z]+", (digits, ascii_uppercase, ascii_lowercase)),
    ("base64", "[0-9A-Za-z+/]+", ("+/", digits, ascii_uppercase, ascii_lowercase)),
    ("base64url", "[0-9A-Za-z_-]+", ("-_", digits, ascii_uppercase, ascii_lowercase)),
    ("mixed", ".*", ("+/-_", digits, ascii_uppercase, ascii_lowercase)),
)

# Effect size: ordinary text of length n is assumed to deviate from randomness by at least TEXT_DEPARTURE * sqrt(n).
TEXT_DEPARTURE = 0.8

# A string is classified as non-random if any absolute z-score exceeds this, regardless of the other tests.
MAX_DEVIATION = 4.5


def randomness_tests_sql(token: str) -> str:
    """Build SQL for a struct of ``encoding``, the three test statistics and ``p_text``.

    The string must have at least two characters. ``p_text`` is the probability that ordinary text of the same length
    looks at least as random. It decreases with length, so short strings, where the tests have little power, need
    stronger evidence to be classified as random.
    """
    combined_z = "(_uniformity - _runs + _serial) / sqrt(3)"
    is_non_random = (
        f"greatest(abs(_uniformity), abs(_runs), abs(_serial)) > {MAX_DEVIATION}"
    )
    p_text = f"if({is_non_random}, 1D, {_normal_cdf_sql(f'{combined_z} - {TEXT_DEPARTURE}D * sqrt(_n)')})"
    return let(
        "named_struct('encoding', _code.name, 'uniformity', _uniformity, 'runs', _runs, 'serial', _serial, "
        f"'p_text', {p_text})",
        _token=token,
        _n="double(length(_token))",
        _code=_encoding_sql(),
        _k="double(length(_code.alphabet))",
        _uniformity=_chi_squared_sql(),
        _runs=_runs_test_sql(),
        _serial=_serial_correlation_sql(),
    )


def fdr_cutoff_sql(p_values: str, fdr: float) -> str:
    """Build SQL for the largest p-value in an array that is significant under Benjamini-Hochberg, or null if none."""
    significant = f"filter(_ranked, (_p, _rank) -> _p <= {float(fdr)!r}D * (_rank + 1) / size(_ranked))"
    return let(f"array_max({significant})", _ranked=f"sort_array({p_values})")


def _encoding_sql() -> str:
    """Build SQL for the encoding's name, alphabet, and probabilities that two and three draws share a class."""
    branches = []
    for name, pattern, classes in ENCODINGS:
        alphabet = "".join(classes)
        p_pair, p_triple = (
            sum((len(chars) / len(alphabet)) ** power for chars in classes)
            for power in (2, 3)
        )
        fields = f"'name', '{name}', 'alphabet', '{alphabet}', 'two', {p_pair!r}D, 'three', {p_triple!r}D"
        branches.append(f"when _token rlike '^{pattern}$' then named_struct({fields})")
    return f"case {' '.join(branches)} end"


def _chi_squared_sql() -> str:
    """Build SQL for Pearson's chi-squared statistic, normalized with the Wilson-Hilferty cube root transform."""
    count = "octet_length(_token) - octet_length(replace(_token, _letter))"
    sum_squares = f"aggregate(split(_code.alphabet, ''), 0D, (_sum, _letter) -> _sum + pow({count}, 2))"
    return let(
        f"(cbrt((_k / _n * {sum_squares} - _n) / (_k - 1)) - 1 + _v) / sqrt(_v)",
        _v="2 / (9 * (_k - 1))",
    )


def _runs_test_sql() -> str:
    transitions = "regexp_count(_token, '[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+') - 1"
    variance = "(_n - 1) * _code.two * (1 - _code.two) + 2 * (_n - 2) * (_code.three - _code.two * _code.two)"
    return f"({transitions} - (_n - 1) * (1 - _code.two)) / sqrt({variance})"


def _serial_correlation_sql() -> str:
    centred = "transform(split(_token, ''), _letter -> instr(_code.alphabet, _letter) - (_k + 1) / 2)"
    products = "transform(_values, (_value, _at) -> if(_at = 0, 0D, _value * _values[_at - 1]))"
    total = f"aggregate({products}, 0D, (_sum, _product) -> _sum + _product)"
    return let(f"{total} / ((_k * _k - 1) / 12 * sqrt(_n - 1))", _values=centred)


def _normal_cdf_sql(z: str) -> str:
    """Build SQL for the normal CDF using the Borjesson-Sundberg approximation (within 0.3% even in the far tail)."""
    tail = "exp(-_z * _z / 2) / sqrt(2 * pi()) / (0.661D * abs(_z) + 0.339D * sqrt(_z * _z + 5.51D))"
    return let("if(_z < 0, _tail, 1 - _tail)", _z=z, _tail=tail)
