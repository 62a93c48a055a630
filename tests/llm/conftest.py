"""Small tables that the tests build; all of their content is made up."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def words():
    rng = random.Random(1)
    return ["".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4)))
            for _ in range(3_000)]


@pytest.fixture(scope="session")
def make_text(words):
    def make(seed: int, n: int = 120) -> str:
        rng = random.Random(seed)
        return " ".join(rng.choice(words) for _ in range(n))
    return make


@pytest.fixture(scope="session")
def table(spark):
    """A documents table from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, with a column of a clashing name."""
    def build(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", None if r[1] is None else len(r[1]), "extra")
                for r in rows]
        return spark.createDataFrame(
            full, "doc_id long, text string, lang string, source string, n_chars long, size string").repartition(3)
    return build
