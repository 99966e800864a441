"""The corpus operators on small made-up tables, against brute force or exact rules."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playlytics.llm.mixing import fit_topics, keep_chances, MixTargets, mix_documents, rake, rake_large_table, reached_shares, TopicFit, topic_tokens, word_hashes, word_profiles
from playlytics.llm.packing import Pattern, best_fit, packed_documents, reduce_dominated, token_pieces, training_sequences, vocabulary_file
from playlytics.llm.page_text import article_text, main_texts, page_blocks
from playlytics.llm.quality_lines import judge_documents, LineField, train_line_field
from playlytics.llm.secret_scan import REDACTED, evident_label, find_candidates, redact_secrets, scan_secrets, training_sample, with_features
from playlytics.llm.sharding import hilbert_index, hilbert_shards
from playlytics.llm.simhash import MASKS, keep_one_per_group, near_duplicate_groups
from playlytics.llm.text_blocks import word_starts
from playlytics.llm.top_products import top_products
from playlytics.llm.url_filter import filter_urls
from tests.llm.rows import documents, odd_texts, words


# Near duplicates


def slow_fingerprint(text):
    found = (text or "").encode().lower().split()
    shingles = [b" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_masks_cover_every_pair_of_differing_bits():
    for a, b in itertools.combinations_with_replacement(range(64), 2):
        assert any(not mask >> a & 1 and not mask >> b & 1 for mask in MASKS)


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(2)
    long = [words(rng, 900).split() for _ in range(6)]
    near = [" ".join([*w[:k], "changed", *w[k:]]) for w in long for k in (5, 400, 800)]
    texts = odd_texts() + near
    prints = [slow_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 2:
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
    rows = near_duplicate_groups(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {
        i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group, strict=True))
    }
    kept = keep_one_per_group(documents(spark, texts))
    assert {r["doc_id"] for r in kept.collect()} == set(group)


def test_one_row_stays_of_repeated_rows_and_rows_without_id(spark):
    rng = random.Random(8)
    one, two, three = (words(rng, 80) for _ in range(3))
    rows = [(1, one), (1, one), (None, one), (None, two), (None, two), (None, three), (5, None), (6, "")]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string").withColumn("document", F.lit("extra")))
    assert kept.columns == ["doc_id", "text", "document"]
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(1, one), (None, two), (None, three), (5, None)}
    assert kept.count() == 4


# Packing


def test_packing_round_trip(spark):
    texts = [*odd_texts(), "one <|endoftext|> two<|endoftext|><|endoftext|>\n three <|endoftext"]
    table = documents(spark, texts)
    rows = packed_documents(table, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r["start"] for r in own] == [0, *np.cumsum([r["length"] for r in own])[:-1].tolist()]
        assert all(r["length"] == 1024 for r in own[1:]) and all(zlib.crc32(r["ids"]) == r["ids_crc32"] for r in own)
    for _, sequence in itertools.groupby(sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])), key=lambda r: r["sequence_id"]):
        end = 0
        for r in sequence:
            assert r["offset"] == end
            end += r["length"]
        assert end <= 1024
    sequences = training_sequences(packed_documents(table, with_ids=True)).collect()
    assert sum(len(r["ids"]) for r in sequences) == 4 * sum(r["length"] for r in rows)


def fewest(sizes, capacity):
    """Fewest sequences by trying every partition."""
    best = len(sizes)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(sizes):
            best = len(rooms)
            return
        for k in {r: k for k, r in enumerate(rooms) if r >= sizes[i]}.values():
            place(i + 1, [r - sizes[i] * (j == k) for j, r in enumerate(rooms)])
        place(i + 1, [*rooms, capacity - sizes[i]])

    place(0, [])
    return best


def test_dominance_reduction_keeps_an_optimal_packing():
    rng = random.Random(4)
    for _ in range(150):
        sizes = sorted((rng.randint(1, 12) for _ in range(rng.randint(1, 9))), reverse=True)
        fixed, left = reduce_dominated({s: sizes.count(s) for s in sizes}, 12)
        rest = [s for s, n in left.items() for _ in range(n)]
        assert sum(p.times for p in fixed) + fewest(sorted(rest, reverse=True), 12) == fewest(sizes, 12)
        packed: list[Pattern] = fixed + best_fit(left, 12)
        assert sorted(s for p in packed for s, n in p.items for _ in range(n * p.times)) == sorted(sizes)
        assert all(sum(s * n for s, n in p.items) <= 12 for p in packed)


def test_texts_without_words_are_one_end_id(spark):
    assert [r["length"] for r in token_pieces(documents(spark, [None, ""]), vocabulary_file()).collect()] == [1, 1]


# Urls


def test_url_rules_and_exact_list_membership(spark):
    urls = [
        None, "no scheme", "http://A.Example.NET/en/x?q#f", "http://example.net", "http://example.net/de/", "https://www.example.com/de/1",
        "http://example.org/fr/2", "http://example.org/en/", "http://free-bets.example.org/en/", "http://free-bets.example.org/fr/", "http://notexample.com/de/",
    ]
    urls += [f"http://h{i}.{'casino' if i % 9 == 0 else 'plain'}.example.com/" for i in range(2000)]
    rows = {r["page_id"]: r for r in filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    seen = [(r["host"], r["path"], r["rule"], r["verdict"]) for _, r in sorted(rows.items())[:11]]
    assert seen == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.example.net", "/en/x", "example.net/en/", "allow"), ("example.net", "", None, "allow"),
        ("example.net", "/de/", "net/", "block"), ("www.example.com", "/de/1", "example.com/de/", "block"), ("example.org", "/fr/2", "org/fr/", "allow"),
        ("example.org", "/en/", None, "allow"), ("free-bets.example.org", "/en/", None, "block"), ("free-bets.example.org", "/fr/", "org/fr/", "allow"),
        ("notexample.com", "/de/", None, "allow"),
    ]
    assert all(rows[11 + i]["listed"] == (i % 9 == 0) for i in range(2000))


# Shards


def test_a_long_block_list_is_tested_in_parts(spark):
    pages = spark.createDataFrame([(i, f"http://h{i}.example/") for i in range(300)] + [(900, None)], "page_id long, url string")
    listed = spark.createDataFrame([(f"h{i}.example",) for i in range(0, 300, 3)] + [("other.example",)], "host string")
    rows = filter_urls(pages, block_list=listed, max_filter_bits=64).collect()
    assert {r["page_id"] for r in rows if r["listed"]} == set(range(0, 300, 3)) and len(rows) == 301
    assert filter_urls(pages.limit(0)).collect() == []


def test_hilbert_curve_visits_neighbours(spark):
    cells = spark.range(512).select(*[F.shiftright("id", 3 * i).bitwiseAND(7).cast("int").alias("xyz"[i]) for i in range(3)])
    path = cells.select("*", hilbert_index([F.col(c) for c in "xyz"], 3).alias("at")).orderBy("at").collect()
    assert [r["at"] for r in path] == list(range(512))
    assert all(sum(abs(a[c] - b[c]) for c in "xyz") == 1 for a, b in itertools.pairwise(path))


def test_sources_with_a_long_common_start_lie_in_few_shards(spark):
    rng = random.Random(6)
    rows = [(i, words(rng, rng.randrange(1, 60)), "en", f"https://site.example/{i % 20:02d}") for i in range(1600)]
    placed = hilbert_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).select("doc_id", "shard")
    shards = {}
    for r in placed.collect():
        shards.setdefault(r["doc_id"] % 20, set()).add(r["shard"])
    assert sum(map(len, shards.values())) / 20 <= 4


def test_word_hashes_depend_on_the_whole_word():
    data = np.frombuffer("internal international a\t\ninternal b a internals é".encode(), np.uint8)
    starts = word_starts(data, np.array([0, len(data)]))
    found = word_hashes(data, starts).tolist()
    assert len(found) == 8 and found[0] == found[3] and found[2] == found[5] and len(set(found)) == 6


def test_shards_are_even_and_gapless(spark):
    texts = odd_texts()
    rows = hilbert_shards(documents(spark, texts), 8).collect()
    sizes = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(8)]
    assert all(s == list(range(len(s))) for s in sizes) and max(map(len, sizes)) - min(map(len, sizes)) <= 1
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}


# Quality


def test_decoded_lines_have_the_best_score_of_all_labellings():
    rng = np.random.default_rng(2)
    for size in [1, 2, 3, 7] * 25:
        field, scores = LineField(np.zeros(8), rng.normal(size=(2, 2))), rng.normal(size=size)

        def total(labels, moves=field.transitions, scores=scores):
            return sum(s for s, label in zip(scores, labels, strict=True) if label) + sum(moves[a, b] for a, b in itertools.pairwise(labels))

        best = max(itertools.product([0, 1], repeat=size), key=total)
        assert field.content_lines(scores).astype(int).tolist() == list(best)


def test_line_labels_generalise_to_held_out_documents(spark):
    rng = random.Random(8)
    clean = lambda: "\n".join(words(rng, 30).capitalize() + "." for _ in range(4))
    menu = lambda: "\n".join(words(rng, 30).replace(" ", " | ") for _ in range(4))
    texts = [clean() if i % 2 else menu() for i in range(200)]
    table = documents(spark, texts).withColumn("n_words", F.lit("clash"))
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(100)], "doc_id long, quality int, toxic int")
    judged = judge_documents(table, train_line_field(table, labels)).where("document.doc_id >= 100").collect()
    assert all(r["kept"] == bool(r["document"]["doc_id"] % 2) and r["document"]["n_words"] == "clash" for r in judged)


def test_quality_counts(spark):
    texts = [*odd_texts(), "a b c\n\na b c\n  \na b c x # | é", "a b c a b c"]
    table = documents(spark, texts)
    field = train_line_field(table, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    for r in judge_documents(table, field).collect():
        text = texts[r["document"]["doc_id"]] or ""
        found = text.encode().split()
        lines = [x for x in text.split("\n") if x.encode().strip()]
        windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(windows) < 1000 else None
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"]) == (len(found), sum(len(w.decode()) for w in found), len(lines) - len(set(lines)))
        assert r["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
        assert repeated is None or r["n_repeat_words"] == len(repeated)
        assert r["base_failed"] == (len(found) < 50 or 2 * r["n_repeat_words"] > len(found)) and r["kept"] != r["base_failed"]


# Secrets


def test_secrets_are_found_and_hidden(spark):
    # Keys, card numbers and names below are made up for the test.
    rng = random.Random(6)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    keys = [key() for _ in range(30)]
    texts = [f'{words(rng, 9)} token = "{k}" {words(rng, 5)}' for k in keys]
    texts += [f"{words(rng, 9)} {rng.randrange(10**15, 10**16)} {words(rng, 5)}" for _ in range(30)]
    texts += [None, "", "part-of-sample-file-00012-example", f"TOKEN = '{keys[0].upper()}'"]
    table = documents(spark, texts)
    found = scan_secrets(table).collect()
    assert {r["secret"] for r in found} == {*keys, keys[0].upper()}
    assert all(texts[r["doc_id"]][r["start"] :].startswith(r["secret"]) for r in found)
    hidden = {r["doc_id"]: r for r in redact_secrets(table).collect()}
    assert len(hidden) == len(texts) and hidden[0]["text"] == texts[0].replace(keys[0], REDACTED)
    assert hidden[0]["n_chars"] == len(hidden[0]["text"]) and all(hidden[i]["text"] == texts[i] for i in range(30, 63))


def test_secrets_are_hidden_in_rows_without_id_and_inside_longer_ones(spark):
    # The keys are made up for the test.
    short, long = "a1b2c3d4e5f60718", "zza1b2c3d4e5f60718ff99"
    texts = [f'token = "{short}"', f'token = "{long}" and token = "{short}"']
    table = spark.createDataFrame([(None, texts[0], "s"), (None, texts[1], "s"), (4, texts[0], "s"), (4, texts[1], "s")], "doc_id long, text string, source string")
    hidden = [r["text"] for r in redact_secrets(table).collect()]
    assert sorted(hidden) == sorted([f'token = "{REDACTED}"', f'token = "{REDACTED}" and token = "{REDACTED}"'] * 2)


def test_secrets_are_found_in_every_form_of_assignment(spark):
    # Keys, names and numbers below are made up for the test.
    rng = random.Random(9)
    key = lambda letters, size: "".join(rng.choice(letters) for _ in range(size))
    digits, lower, upper = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    forms = ["API_TOKEN={}", "export AWS_SECRET_ACCESS_KEY={}\n", "https://x.example/a?page=2&api_key={}&b=1", "password: {}", 'MY_LONG_SERVICE_SECRET="{}"']
    secrets = [key(digits + lower, 32) for _ in forms] + [key(lower + upper + digits, 38) + "==" for _ in forms] + ["kQzWvXpRtYbNmGhJdLsF" + key(digits, 1)]
    texts = [form.format(secret) for form, secret in zip(forms * 2, secrets, strict=False)] + [f"secret={secrets[-1]}"]
    plain = ["ghp_" + key(lower + upper + digits, 36), "AKIA" + key(upper + digits, 16)]
    letters = ["qZwXeCrVtByNuMiKoLpJ", "hGtRfEdWsQaZxScDvFbG"]
    texts += [f"we use {p} here" for p in plain] + [f"auth_token={p}" for p in letters]
    harmless = ["Donaudampfschifffahrtsgesellschaft", "1234567890123456", "see/the/long/path/to/it", "part-of-file-00012-of-20", "_" * 30]
    texts += [f"{before}{h} {words(rng, 5)}" for h in harmless for before in ("and then ", "the author of ", '<a href="')]
    texts += ["commit " + key("0123456789abcdef", 40), "id 0b9c1d2e-3f40-4a5b-8c6d-7e8f9a0b1c2d"]
    found = scan_secrets(documents(spark, texts)).collect()
    assert {r["secret"] for r in found} == {*secrets, *plain, *letters}
    assert all(texts[r["doc_id"]][r["start"] :].startswith(r["secret"]) for r in found)


def test_the_forest_decides_and_generalises_to_held_out_findings(spark):
    rng = random.Random(9)
    # Made-up findings: keys after a credential's name, and long words after other names.
    secret = [("".join(rng.choices("abcdefXYZ0123456789", k=24)), f'{name} = "', 1) for name in ("token", "api_key", "password") for _ in range(40)]
    harmless = [("-".join(rng.choices(["release", "north", "garden", "table", "window"], k=4)), f"{name} ", 0) for name in ("file", "page", "about") for _ in range(40)]
    rows = [(c, b, '"', "s", label) for c, b, label in secret + harmless]
    rng.shuffle(rows)
    held_out = [(i, f'{b}{c}" end', "s", label) for i, (c, b, _, _, label) in enumerate(rows[120:])]
    table = spark.createDataFrame(held_out, "doc_id long, text string, source string, label int")

    def found(findings):
        learned = spark.createDataFrame(findings, "candidate string, before string, after string, path string, label int")
        return {r["doc_id"] for r in scan_secrets(table, learned).collect()}

    true = {r[0] for r in held_out if r[3]}
    hits = found(rows[:120])
    assert len(hits & true) >= 0.95 * len(true) and len(hits - true) <= 0.05 * len(held_out)
    assert len(found([(*r[:4], 1 - r[4]) for r in rows[:120]]) & true) <= 0.05 * len(true)  # taught the opposite, it says the opposite


def test_places_in_a_text_with_many_keys(spark):
    text = "é ".join(f'token = "{i:06d}abcdefABCDEF{i:06d}"' for i in range(20_000))
    rows = find_candidates(documents(spark, [text, None, "none"])).select("start", "candidate").collect()
    assert len(rows) == 20_000 and all(text.startswith(r["candidate"], r["start"]) for r in rows)


@pytest.mark.parametrize("copied", ['token = "{}"', "card {} paid"])
def test_copies_of_a_passage_do_not_crowd_the_training_sample(spark, copied):
    # The keys and card numbers are made up for the test.
    rng = random.Random(12)
    secret, card = lambda: f"{rng.getrandbits(128):032x}", lambda: str(rng.randrange(10**15, 10**16))
    passage = copied.format(secret() if "token" in copied else card())
    texts = [passage] * 300 + [f'token = "{secret()}"' for _ in range(8)] + [f"card {card()} paid" for _ in range(8)]
    found = find_candidates(documents(spark, texts))
    found = with_features(found.withColumn("label", evident_label(F.col("candidate"), F.col("before")).cast("double")))
    assert sorted(r["label"] for r in training_sample(found, 10).collect()) == [0.0] * 5 + [1.0] * 5
    hits = {r["doc_id"] for r in scan_secrets(documents(spark, texts), max_findings=10).collect()}
    assert hits >= {i for i, t in enumerate(texts) if "token" in t} and not hits & {i for i, t in enumerate(texts) if "card" in t}


# Exact search


@pytest.mark.parametrize("rows", [0, 3, 400])
def test_top_products_equal_brute_force(spark, rows):
    rng = np.random.default_rng(rows)
    vectors = (rng.normal(size=(rows, 8)) * rng.gamma(1, 1, size=(rows, 1))).round(2)
    table = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1050, [1.0, None] + [0.0] * 6), (1100, [float("nan")] * 8)]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    got = {}
    for r in top_products(frame, F.col("vec_id") % 50 == 0, bucket_rows=64, query_rows=4).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    whole = np.floor(256 * vectors).astype(int)
    expected = {q: sorted(((int(whole[q] @ whole[i]), i) for i in range(rows) if i != q), key=lambda h: (-h[0], h[1]))[:5] for q in range(0, rows, 50)}
    assert got == {q: hits for q, hits in expected.items() if hits}


# Mixing


def test_raking_meets_all_targets():
    tokens = np.array([10.0, 20, 30, 40])
    groups, targets = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])], [np.array([0.5, 0.5]), np.array([0.2, 0.8])]
    chances = rake(tokens, groups, targets)
    scaled = tokens * chances
    assert np.isclose(scaled.sum(), 50, atol=1e-3) and chances.max() <= 1
    for group, target in zip(groups, targets, strict=True):
        assert np.allclose(np.bincount(group, scaled) / scaled.sum(), target, atol=1e-5)
    assert keep_chances([(None, "en", 0, 0)], MixTargets()) == [1.0]


@pytest.mark.parametrize("explicit", [None, {"source": {"s1": 0.3, "s2": 0.3, None: 0.4}}])
def test_many_cells_are_raked_as_few_are(spark, explicit):
    rng = random.Random(5)
    cells = [(s, l, t, rng.choice([0, rng.randrange(1, 900)])) for s in ("s1", "s2", None) for l in ("en", "de", None) for t in range(2)]
    want = keep_chances(cells, MixTargets(0.5, 0.5, 0.5), explicit)
    table = spark.createDataFrame(cells, "source string, lang string, topic int, tokens long")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rake_large_table(table, MixTargets(0.5, 0.5, 0.5), explicit, rounds=12).collect()}
    few = {c[:3]: (p, *shares) for c, p, shares in zip(cells, want, reached_shares(cells, want), strict=True)}
    assert got.keys() == few.keys()
    assert all(got[cell] == pytest.approx(few[cell], abs=0.02) for cell in few)


def test_sample_follows_the_target_shares(spark):
    rng = random.Random(1)
    rows = [(i, words(rng, 60), "en", "big" if i % 4 else "small", 0) for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = mix_documents(table, explicit={"source": {"big": 0.5, "small": 0.5}}).groupBy("document.source").agg(F.sum("tokens").alias("n")).collect()
    shares = {r["source"]: r["n"] for r in kept}
    assert abs(shares["small"] / sum(shares.values()) - 0.5) < 0.06


def test_only_values_over_their_share_are_thinned(spark):
    cells = [("big", "en", 0, 700.0), ("big", "de", 0, 100.0), ("small", "en", 0, 150.0), ("small", "de", 0, 50.0)]
    chances = keep_chances(cells, MixTargets(source=0.7, lang=1, topic=1))
    bound = 1000 * 0.8**0.7 / (0.8**0.7 + 0.2**0.7)
    assert np.isclose(700 * chances[0] + 100 * chances[1], bound, atol=0.1) and np.allclose(chances[2:], 1, atol=1e-3)
    even = [(i, words(random.Random(i), 60), "en", f"s{i % 4}", 0) for i in range(400)]
    kept = mix_documents(spark.createDataFrame(even, "doc_id long, text string, lang string, source string, n_chars long")).collect()
    assert len(kept) > 360
    assert np.isclose(sum({r["document"]["source"]: r["source_share"] for r in kept}.values()), 1)
    assert all(abs(r["source_share"] - 0.25) < 0.01 for r in kept)


def test_topics_are_fitted_over_all_documents_however_they_are_cut(spark):
    # Made-up themes, each with words of its own; the rarest has 1 text in 40.
    rng = random.Random(4)
    themes = [f"theme{k}" for k in range(3)]
    rows = [(theme, None, " ".join(f"{theme}{rng.randrange(12)}" for _ in range(60))) for theme, count in zip(themes, (300, 85, 10), strict=True) for _ in range(count)]
    table = spark.createDataFrame([*rows, ("none", None, None), ("none", None, " ")], "source string, lang string, text string")
    centres = [fit_topics(word_profiles(table.repartition(parts)), TopicFit(topics=12)) for parts in (1, 7)]
    assert np.array_equal(*centres)
    cells = topic_tokens(word_profiles(table), centres[0]).where("tokens > 0").collect()
    assert sum(r["tokens"] for r in cells) == 60 * len(rows)
    assert len({r["topic"] for r in cells}) == len(cells)  # no topic mixes two themes


# Pages


def test_page_text_leaves_the_template_out(spark):
    page = (
        '<html><head><title>t</title><style>p{{}}</style></head><body><header>Site</header><nav><ul><li>Home<li>News</ul></nav>'
        '<div class="cookie-notice">We use cookies</div><{0}><h1>Title {1}</h1><p>One &amp; <b>t</b>wo\n {1}<br>three<p>Four<script>var x="</p>"</script>'
        '<div class="ad">Buy</div><form>Name</form><section id="comments"><p>Nice</section></{0}><aside>More</aside><footer>&copy;</footer>'
    )
    pages = [(i, f"http://{'a' if i % 2 else 'b'}.example/x", page.format("article" if i % 2 else "div", i)) for i in range(8)]
    pages += [(8, None, None), (9, "http://a.example/", ""), (10, "x", "<p>plain")]
    rows = {r["page_id"]: r for r in main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(rows[i]["text"] == f"Title {i} One & two {i} three Four" for i in range(8))
    assert (rows[8]["text"], rows[9]["n_chars"], rows[10]["text"]) == ("", 0, "plain")


def test_every_template_of_a_host_has_its_own_article(spark):
    article = "<body class='has-sidebar'><nav>Home</nav><article><h1>Title {0}</h1><p>One {0}<p>Two {0}</article><footer>End</footer>"
    plain = "<body><nav>Home</nav><div class='text'><h2>Name {0}</h2><p>Three {0}<p>Four {0}</div><p>Printed on paper</p><footer>End</footer>"
    teaser = "<body><div class='post'>Top {0}</div><table><tr><td>Five {0}<td>Six {0}<tr><td>Seven {0}<td>Eight {0}</table><h3>Nine {0}</h3>"
    pages = [(i, "http://a.example/x" if i < 12 else None, (article, plain, teaser)[i % 3].format(i)) for i in range(15)]
    texts = {r["page_id"]: r["text"] for r in main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(texts[i] == f"Title {i} One {i} Two {i}" for i in range(0, 15, 3))
    assert all(texts[i] == f"Name {i} Three {i} Four {i}" for i in range(1, 12, 3))
    assert all(f"Five {i} Six {i} Seven {i} Eight {i} Nine {i}" in texts[i] for i in range(2, 15, 3))


def test_markup_is_read_as_browsers_do():
    # Made-up markup: elements that only begin like unread ones, closed icons, stray quotes, sections with misleading names.
    page = (
        "<article><svg class='i'/><p>One</p><button-group>Two</button-group><select-card>Three</select-card><svg><text>no</text></svg>"
        "<p title=it's>Four</p><p data-x='a>b'>Five's</p><section class='related-work'><p>Six</p></section><div id=search-methods>Seven</div>"
        "<div class='social-science'>Eight</div><div class=ad-hoc>Nine</div><div class='ad-slot'>no</div><div class='related-posts'>no</div>"
        "<div id='site-search'>no</div><script>if (a < b) {'</p>'}</script></article>"
    )
    assert article_text(page_blocks(page), None) == "One Two Three Four Five's Six Seven Eight Nine"


def test_the_wrapper_tells_menus_without_a_name(spark):
    page = "<body><ul><li>Home<li>News</ul><div><h2>Name {0}</h2><p>First {0}</p><p>Second {0}</p></div><table><tr><td><a href=x>See {0}</a><tr><td><a href=y>Also {0}</a></table><b>Printed here</b>"
    pages = spark.createDataFrame([(i, "http://a.example/", page.format(i)) for i in range(6)], "page_id long, url string, html string")
    assert {r["text"] for r in main_texts(pages).collect()} == {f"Name {i} First {i} Second {i}" for i in range(6)}
    empty = main_texts(pages.limit(0).withColumns({"text": F.lit("x"), "wrapper": F.lit("x")}))
    assert empty.collect() == [] and empty.columns == ["page_id", "url", "text", "n_chars"]


@pytest.mark.parametrize("made", [near_duplicate_groups, keep_one_per_group, packed_documents, hilbert_shards, scan_secrets, redact_secrets, mix_documents])
def test_empty_tables_give_empty_results(spark, made):
    assert made(documents(spark, ["x"]).limit(0)).count() == 0


def test_top_products_sends_no_copied_vectors_through_the_driver(spark):
    frame = spark.range(300).select(F.col("id").alias("vec_id"), F.array(F.rand(1), F.rand(2)).alias("embedding"))
    assert "Broadcast" not in top_products(frame, F.col("vec_id") % 50 == 0)._jdf.queryExecution().toString()
