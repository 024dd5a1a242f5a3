"""SQL expression builders for per-row array operations that run in near-linear time."""

from __future__ import annotations


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in let-bindings that are each evaluated once. A binding may reference earlier ones.

    Without this, an expression inside a lambda is re-evaluated for every element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def prefix_scan_sql(values: str, combine: str) -> str:
    """Build SQL for an inclusive prefix scan over an array, doubling the stride at each step (Hillis-Steele).

    ``combine`` is an associative operation, given as a format string with two placeholders, such as ``"{} + {}"``.
    """
    strides = "transform(sequence(0, int(log2(size(_terms) + 1))), _power -> shiftleft(1, _power))"
    step = f"if(_at < _distance, _term, {combine.format('_so_far[_at - _distance]', '_term')})"
    scan = f"aggregate({strides}, _terms, (_so_far, _distance) -> transform(_so_far, (_term, _at) -> {step}))"
    return let(scan, _terms=values)
