"""Repeated text and suffix sorting against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlytics.llm.repeated_text import CROWD, remove_repeats
from playlytics.llm.suffix_sort import sorted_classes
from tests.llm.rows import documents, odd_texts, words


def brute_force(texts):
    seen, out = set(), {}
    for doc_id, text in enumerate(texts):
        content = (text or "").encode()
        marked = bytearray(len(content))
        for at in range(len(content) - 99):
            string = content[at : at + 100]
            if string in seen:
                marked[at : at + 100] = b"\1" * 100
            seen.add(string)
        runs = sum(1 for i, m in enumerate(marked) if m and (not i or not marked[i - 1]))
        out[doc_id] = (len(content), sum(marked), runs, bytes(b for b, m in zip(content, marked, strict=True) if not m))
    return out


def found(frame):
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in frame.collect()}


@pytest.mark.parametrize("crowd", [CROWD, 4])
def test_equals_brute_force_on_copies_passages_and_edits(spark, crowd):
    rng = random.Random(5)
    passages = [words(rng, 30) for _ in range(4)]
    texts = odd_texts()
    for i in range(150):
        kind = i % 5
        if kind == 0:
            texts.append(words(rng, 10) + rng.choice(passages) + words(rng, 12))
        elif kind == 1:
            texts.append(rng.choice(passages) + rng.choice(passages))
        elif kind == 2:
            edited = list(rng.choice(texts[5:]))
            edited[rng.randrange(len(edited))] = "Z"
            texts.append("".join(edited))
        else:
            texts.append(words(rng, 40))
    table = documents(spark, texts).repartition(5)
    assert found(remove_repeats(table, crowd)) == brute_force(texts)


def test_repeated_rows_are_one_document_and_empty_tables_stay_empty(spark):
    table = documents(spark, [words(random.Random(1), 60)])
    assert {r["n_removed"] for r in remove_repeats(table.union(table)).collect()} == {0}
    assert remove_repeats(table.limit(0)).count() == 0


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text("ab", min_size=72, max_size=90), min_size=1, max_size=12), st.integers(0, 8))
def test_deep_shallow_order_is_byte_order(texts, copies):
    texts = texts + texts[:1] * copies
    data = "".join(texts).encode()
    starts = np.arange(len(data) - 71)
    order, begins = sorted_classes(data, starts, 72)
    strings = [data[i : i + 72] for i in order]
    assert strings == sorted(strings)
    assert begins.tolist() == [i == 0 or strings[i] != strings[i - 1] for i in range(len(strings))]
