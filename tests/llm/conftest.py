import random

import pytest
from tokenizers import Tokenizer

from coppice.llm.queries import WORD_VOCABULARY
from coppice.llm.vocabularies import DocumentEncoder, vocabulary_path
from coppice.plans import balance, joins


@pytest.fixture
def chance() -> random.Random:
    return random.Random(5)


@pytest.fixture
def salted_keys(monkeypatch) -> set[str]:
    """Lower the hot key threshold to 50 rows regardless of table size, and record which join keys are salted."""
    salted_columns = set()
    original_hot_keys = joins.hot_keys

    def record_hot_keys(df, key):
        hot_keys = original_hot_keys(df, key)
        salted_columns.update(key if hot_keys else ())
        return hot_keys

    monkeypatch.setattr(balance, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    monkeypatch.setattr(joins, "hot_keys", record_hot_keys)
    return salted_columns


@pytest.fixture(scope="session")
def encoder() -> DocumentEncoder:
    return DocumentEncoder.from_file(vocabulary_path(WORD_VOCABULARY), end_id=1)


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text directly with the ``tokenizers`` library, without an end token."""
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
