"""Small document tables that the tests make up, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, rank string"


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts with copies, near copies, shared passages, runs of one word, and empty and null ones."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefghiéß") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    some = lambda n: [rng.choice(words) for _ in range(n)]
    passage, base = some(90), some(120)
    rows = [" ".join(some(rng.randint(1, 150))) for _ in range(25)]
    rows += [" ".join(some(20) + passage + some(rng.randint(0, 30))) for _ in range(5)]
    for _ in range(6):
        near = list(base)
        near[rng.randrange(len(near))] = "changed"
        rows.append(" ".join(near))
    rows += [" ".join(base)] * 3 + ["same " * 300, "same " * 40, "x" * 900, "The\tend.\n\nThe end.\n it's  over ", "", " \n ", None, "日本語 " * 150]
    return [(i * 3 + 1, text) for i, text in enumerate(rows)] + [(None, " ".join(base)), (1, rows[0])]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with further columns, some named like those the operators use inside."""
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), 3, "r") for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
