"""Deterministic random draws computed by hashing the row key.

Unlike ``rand`` and ``sample``, they do not depend on partitioning or row order, so reruns and tasks
retried after executor loss sample exactly the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from coppice.functions.columns import quote

DEFAULT_SEED = 7
MAX_SAMPLE_FRACTION = 100

_DRAW_BITS = 48


def uniform_draw(key_cols: Sequence[str], seed: int) -> Column:
    """Return a deterministic uniform draw from [0, 1) for each distinct key."""
    return expr(f"{_draw_sql(_hash_sql(key_cols, seed, 'uniform'))} / {2**_DRAW_BITS}D")


@dataclass(frozen=True)
class Bootstrap:
    """Poisson bootstrap: independent samples with replacement, each with an expected ``fraction`` of the rows.

    The number of times a row appears in a sample is the number of ``cutoffs`` at or below its uniform draw.
    """

    key: Sequence[str]
    fraction: float = 0.8
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not 0 < self.fraction <= MAX_SAMPLE_FRACTION:
            raise ValueError(
                f"the sample fraction must be above 0 and at most {MAX_SAMPLE_FRACTION}"
            )

    @property
    def row_hash_sql(self) -> str:
        """SQL for the seeded key hash from which all of a row's draws are derived."""
        return _hash_sql(self.key, self.seed, "poisson")

    @property
    def cutoffs(self) -> list[int]:
        """The Poisson CDF scaled to the draw range, truncated where the tail falls below the draw resolution."""
        scale = 2**_DRAW_BITS
        pmf = cdf = math.exp(-self.fraction)
        cutoffs = []
        while len(cutoffs) <= self.fraction or pmf * scale >= 1:
            cutoffs.append(int(cdf * scale))
            pmf *= self.fraction / len(cutoffs)
            cdf += pmf
        return cutoffs

    @staticmethod
    def draws_sql(row_hash: str, sample_ids: Iterable[int]) -> str:
        """Return SQL for an array with the row's draw for each sample."""
        return f"array({', '.join(_draw_sql(f'xxhash64({row_hash}, {sample_id})') for sample_id in sample_ids)})"

    def copies_sql(self, draw: str) -> str:
        """Return SQL that maps a draw to the number of times the row appears in the sample."""
        cutoffs = self.cutoffs
        branches = " ".join(
            f"when {draw} < {cutoff}L then {n_copies}"
            for n_copies, cutoff in enumerate(cutoffs)
        )
        return f"case {branches} else {len(cutoffs)} end"


@dataclass(frozen=True)
class Folds:
    """Cross-validation counterpart of ``Bootstrap``: sample ``k`` contains every row whose ``fold`` is not ``k``."""

    fold: str
    cutoffs = (1,)

    @property
    def row_hash_sql(self) -> str:
        return quote(self.fold)

    @staticmethod
    def draws_sql(row_hash: str, sample_ids: Iterable[int]) -> str:
        return f"array({', '.join(f'int({row_hash} != {sample_id})' for sample_id in sample_ids)})"


def _hash_sql(key_cols: Sequence[str], seed: int, salt: str) -> str:
    """Return SQL for a seeded key hash. The salt keeps a row's holdout and bootstrap draws independent."""
    if not key_cols:
        raise ValueError("a seeded draw needs at least one key column")
    return f"xxhash64({int(seed)}L, '{salt}', {', '.join(map(quote, key_cols))})"


def _draw_sql(hash_expr: str) -> str:
    return f"shiftrightunsigned({hash_expr}, {64 - _DRAW_BITS})"
