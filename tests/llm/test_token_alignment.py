"""Token alignment against a plain count of links, with odd texts; and the perfect hash."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playlytics.llm.byte_tokens import encoder, vocabulary_file
from playlytics.llm.perfect_hash import PerfectHash
from playlytics.llm.token_alignment import aligned_documents
from tests.llm.rows import documents, odd_texts


@settings(max_examples=60, deadline=None)
@given(st.sets(st.integers(0, 1 << 50), max_size=300), st.sets(st.integers(0, 1 << 50), max_size=30))
def test_perfect_hash_numbers_every_key_once_and_knows_strangers(keys, others):
    number = PerfectHash(np.array(sorted(keys), np.int64))
    assert sorted(number(np.array(sorted(keys), np.int64))) == list(range(len(keys)))
    assert all(number(np.array(sorted(others - keys), np.int64)) == -1)


def slow_alignment(texts):
    """The stated result, text by text, with the two libraries as they are documented."""
    folder = os.environ["TOKENIZER_DIR"]
    bpe = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = {c: b for b, c in _byte_letters().items()}

    def spans(tokens):
        place, out = 0, []
        for token_id, size in tokens:
            out.append((token_id, place, place + size))
            place += size
        return out

    groups = []
    for text in texts:
        a = [(i, bytes(byte_of[c] for c in bpe.id_to_token(i))) for i in bpe.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [
            (i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
            for i, p in ((i, pieces.id_to_piece(i)) for i in (pieces.encode(text) if text else []))
        ]
        if text and b"".join(t for _, t in a) == b"".join(t for _, t in b) == b" " + text.encode():
            a, b = spans([(i, len(t)) for i, t in a]), spans([(i, len(t)) for i, t in b])
            cuts = sorted({end for *_, end in a} & {end for *_, end in b})
            found = [[[i for i, _, end in side if low < end <= high] for side in (a, b)] for low, high in zip([0, *cuts], cuts, strict=False)]
        else:
            found = []
        groups.append(found)
    links = [[(x, y) for a, b in g for x in a for y in b] for g in groups]
    count = Counter(pair for one in links for pair in set(one))
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    return [
        (
            i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(pairs),
            sum(count[p] == best[p[0]] for p in pairs), sum(count[p] for p in pairs),
            hashlib.sha256(";".join("|".join(",".join(map(str, side)) for side in pair) for pair in g).encode()).hexdigest() if g else "",
        )
        for i, (g, pairs) in enumerate(zip(groups, links, strict=True))
    ]


def _byte_letters():
    """The letter that stands for every byte in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(others)}


@pytest.mark.parametrize("table_pairs", [1 << 24, 900])
def test_alignment_equals_a_plain_count(spark, table_pairs):
    # Made-up texts with signs that the two vocabularies cut differently or change.
    texts = [
        *[t if t is None or len(t) < 3000 else t[:3000] for t in odd_texts()],
        "naïve café 東京タワー 😀😀 <|endoftext|> <s> </s> <0x41>", "a▁b", "\x00", "tab\tand\r\nline", " lead", "x" * 700 + "=" * 90, "١٢٣ Ünïcode", "ﬁ ½ ①",
    ]
    table = documents(spark, texts).selectExpr("*", "'extra' AS pairs", "1 AS n_a", "'extra' AS groups_sha256")
    rows = aligned_documents(table, table_pairs=table_pairs).collect()
    assert sorted(map(tuple, rows)) == slow_alignment(texts)


def test_repeated_rows_long_runs_and_empty_tables(spark):
    long = "word " + " " * 1_200_000 + "end"
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None), (2, long)], "doc_id long, text string")
    by_part = [sorted(map(str, aligned_documents(rows, table_pairs=n).collect())) for n in (1 << 24, 2)]
    assert by_part[0] == by_part[1] and len(by_part[0]) == 5
    assert aligned_documents(rows.where("doc_id = 1")).select("count_sum").distinct().count() == 1
    assert aligned_documents(rows.where("doc_id = 9")).collect() == []


def test_byte_ids_of_a_text_of_two_million_blanks():
    text = "made up " + " " * 2_000_000 + "<|endoftext|> end"
    bpe = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert encoder(vocabulary_file(), special=True)(text).tolist() == bpe.encode(text, add_special_tokens=False).ids
