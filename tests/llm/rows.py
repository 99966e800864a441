"""Small tables that the corpus tests build; all texts are made up for the tests."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, count: int, vocabulary: int = 300) -> str:
    return " ".join(f"{'abcdeé'[i % 6]}{chr(97 + i % 23)}{chr(97 + i // 23)}" for i in (rng.randrange(vocabulary) for _ in range(count)))


def documents(spark, texts: list[str | None]):
    """Documents with the given texts; languages and sources vary, and some are null."""
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "s1", "s2", "s1"][i % 4], len(t) if t else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def odd_texts(seed: int = 3) -> list[str | None]:
    """Nulls, empty and blank texts, copies, near copies and one long text."""
    rng = random.Random(seed)
    base = [words(rng, 80) for _ in range(12)]
    near = [b.replace(" ", "  ", 1) + " end" for b in base[:4]]
    return [None, "", " \n\t ", "one", "a" * 350, *base, *base[:5], *near, words(rng, 6000), "x " * 200]
