"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from coppice.plans.bounded import create_local_dataframe
from tests.support import read_sample

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "  two  Words \n",
    "no break space \x1c \x85 \x00 \x01 \x01\x01",
    "ΟΔΟΣ İstanbul STRASSE é \u0301 ﬁn Ａ ▁ mark▁ed",
    "\U0001f9ee\U0001f9ee 漢字のテキスト <s> </s> <|endoftext|>x<|startoftext|>",
    "it's they'll   \r\n\r\n});\r\n" + " " * 40 + "end",
    "ab" * 1500,
    "a" * 1000,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "kept size copies row id ids n_words n_tokens secrets component_id count group label length position bucket "
    "_text _slice spans removed word n"
).split()

_FUNCTION_WORDS = {
    "en": "the of and to a in is that".split(),
    "de": "der die und in den von zu das".split(),
}
_SYLLABLES = "an er on re ti st ou he ing lo mi ka su de pa".split()
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def extract_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER) if lower else text or ""
    )


def generate_text(
    rng: random.Random, n_words: int, lang: str = "en", common_share: float = 0.35
) -> str:
    words = []
    for _ in range(n_words):
        is_common = rng.random() < common_share
        word = (
            rng.choice(_FUNCTION_WORDS[lang])
            if is_common
            else "".join(rng.choices(_SYLLABLES, k=4))
        )
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0])
    return "".join(words).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = "".join(rng.choices(ascii_lowercase, k=6))
    return " ".join(words)


def make_documents(
    spark: SparkSession, texts: Sequence[str | None], **overrides: Sequence
) -> DataFrame:
    """Create a documents DataFrame with ids from 0 and a single language and source, unless set in ``overrides``."""
    n = len(texts)
    columns = {
        "doc_id": range(n),
        "text": texts,
        "lang": ["en"] * n,
        "source": ["web"] * n,
    } | overrides
    return create_local_dataframe(
        spark,
        zip(*columns.values(), (text and len(text) or 0 for text in texts)),
        SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def with_dirty_data(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add conflicting columns, two duplicates of the row with id 0, and another copy of it with a null id."""
    first_df = docs.filter(col(key) == 0)
    return with_conflicting_columns(
        docs.union(first_df)
        .union(first_df)
        .union(first_df.withColumn(key, lit(None).cast("long")))
    )


def sample_documents() -> list[dict]:
    return read_sample("documents", "sf0.01").to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def brute_force_components(
    ids: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    components = {vertex: {vertex} for vertex in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {vertex: min(component) for vertex, component in components.items()}
