"""Fixtures for the training-corpus operators. All texts here are made up for the tests."""

import os

import pytest

DOCS = "doc_id long, text string, lang string, score string, found string"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from texts, with columns whose names clash with those of results."""

    def build(texts, langs=None):
        rows = [(i, t, (langs or {}).get(i), "s", "f") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS).repartition(3)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank and very long texts, repeated rows and unusual characters."""
    return [None, "", " ", "  \n\n ", "a", "Hello, world!", "Hello, world!", "x" * 50_000, "word, " * 20_000,
            "é ç ß 字字字 🙂🙂", "tab\tand\r\nline", "<|endoftext|> in <|endoftext|>text", "don't we'll I'M 12 345",
            "no break　space ", "\x01 control \x7f", "İstanbul ΟΔΟΣ Å", "a  b   c ", "..,, word.., end."]


@pytest.fixture(scope="session")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
