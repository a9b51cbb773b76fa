"""Small document tables that hold the odd cases every operator must take."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Invented texts: equal but for white space, empty, null, very long, repeated rows and keys.
ODD_TEXTS = [
    (1, "one two three four five six", "en", "b", 27),
    (2, "One  two three\tfour five\nsix", "en", "b", 28),
    (3, "one two three four five six ", "en", "a", 28),
    (4, "", "en", "a", 0),
    (5, None, None, None, None),
    (6, " \n\t ", "en", "a", 4),
    (7, "word", "en", "a", 4),
    (8, "é ü, ñ. don't 42 x y 中文 <|endoftext|>", "fr", "\U0001f600", 40),
    (9, "lorem ipsum dolor " * 4000, "en", "b", 72000),
    (9, "lorem ipsum dolor " * 4000, "en", "b", 72000),
    (10, "repeated key, first text", "en", "c", 24),
    (10, "repeated key, other text", "en", "c", 24),
    (None, "a row without a key", "en", "c", 19),
] + [(100 + i, " ".join(f"w{(i * 7 + j) % 97}" for j in range(30 * i)), "en", f"s{i % 4}", 0)
     for i in range(40)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ODD_TEXTS, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def clashing(odd_docs):
    """The odd table with further columns named as operators name their results."""
    names = ("fp", "digest", "size", "row", "key", "component_id", "ids", "draw", "score", "source_size",
             "_word", "_bits", "_slot", "copy", "n", "start", "kept", "best", "_k", "_fp")
    return odd_docs.selectExpr("*", *(f"'x' AS {n}" for n in names))
