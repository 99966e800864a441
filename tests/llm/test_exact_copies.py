"""Groups of equal texts against a dictionary, and an index that documents enter and leave."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from playlytics.llm.exact_copies import DigestIndex, LiveText, exact_copy_groups, live_texts, text_digests, update_live_texts
from playlytics.llm.storage import stored
from tests.llm.rows import documents, odd_texts


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.integers(0, 400)), max_size=900))
def test_digest_index_holds_what_a_dictionary_holds(changes):
    index, known = DigestIndex(buckets=2), {}
    for insert, number in changes:
        digest = hashlib.sha256(str(number).encode()).digest()
        assert (index.get(digest) is not None) == (digest in known)
        if insert and digest not in known:
            known[digest] = LiveText(digest, 1, None)
            index.insert(known[digest])
        elif not insert and digest in known:
            index.delete(digest)
            del known[digest]
    assert sorted(e.digest for e in index.live()) == sorted(known) and index.size == len(known)


def test_equal_fingerprints_and_buckets_make_the_index_grow():
    index = DigestIndex(buckets=2)
    digests = [bytes([7, i % 4]) + bytes(6) + bytes([i]) + bytes(23) for i in range(12)]
    for digest in digests:
        assert index.get(digest) is None
        index.insert(LiveText(digest, 1, None))
    assert all(index.get(d).digest == d for d in digests) and index.buckets > 2


def slow_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0))
    return {
        hashlib.sha256(text.encode()).hexdigest(): (len(g), None if min(g)[1] else min(g)[2]) for text, g in groups.items()
    }


def test_groups_equal_a_dictionary(spark):
    base = odd_texts()
    texts = [*base, *[t.replace(" ", "\t\n") + " " for t in base[5:9]], "a b", "ab", "a b", "\x0b\x0c", *["copy"] * 300]
    table = documents(spark, texts).unionByName(documents(spark, texts[:7])).selectExpr("*", "1 AS digest", "2 AS copies", "3 AS row")
    orphans = spark.createDataFrame([(None, "copy"), (None, "alone"), (None, "alone")], "doc_id long, text string")
    table = table.unionByName(orphans, allowMissingColumns=True)
    rows = exact_copy_groups(table).collect()
    want = slow_groups([*enumerate(texts), *enumerate(texts[:7]), (None, "copy"), (None, "alone"), (None, "alone")])
    assert len(rows) == len(texts) + 10
    assert all((r["group_size"], r["keep_id"]) == want[r["text_sha256"]] for r in rows)
    kept = [r for r in rows if r["kept"]]
    assert len(kept) == len(want) and all(r["doc_id"] == r["keep_id"] for r in kept)
    assert exact_copy_groups(table.where("doc_id < 0")).collect() == []


def test_index_follows_documents_that_come_and_go(spark):
    rng = random.Random(4)
    texts = ["", "a", "b", "a b", "a  b", "c", "d "]
    rows = [(i, rng.choice(texts)) for i in range(120)]

    def digests(part):
        return stored(text_digests(spark.createDataFrame(part, "doc_id long, text string")), "digests")

    before, removed = rows[:80], rng.sample(rows[:80], 60) + [r for r in rows[:80] if r[1] == "c"]
    removed, added = sorted(set(removed)), rows[80:]
    remaining = [r for r in before if r not in removed] + added
    index = stored(live_texts(digests(before)), "index")
    after = update_live_texts(index, digests(removed), digests(added), digests(remaining))
    got = {r["digest"].hex(): (r["copies"], r["doc_id"]) for r in after.collect()}
    assert got == slow_groups(remaining)
