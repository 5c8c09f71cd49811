"""Duplicate detection against brute-force versions on small texts made for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from pyspark.sql import functions as F

from riskloom.llm import edit_fingerprint, exact_dedup, fuse_filter, simhash
from riskloom.llm.components import connected_components, local_components
from riskloom.llm.edit_fingerprint import compare_with_edits, edited, fingerprints, likeness

WORDS = "alpha beta gamma delta épsilon zeta eta theta iota kappa".split()


def closure(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def plain_simhash(text: str | None) -> int:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("leaf", [1, 4, 64])
def test_trie_join_finds_every_close_pair(leaf):
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 2**63, 12, dtype=np.uint64)
    values = np.concatenate([c ^ (np.uint64(1) << draw.integers(0, 64, 30, dtype=np.uint64)) for c in centres])
    group = np.sort(draw.integers(0, 3, len(values)))
    values = np.concatenate([np.sort(values[group == g]) for g in range(3)])
    found = {tuple(sorted(p)) for left, right in simhash.close_pairs(values, group, 3, leaf) for p in zip(left.tolist(), right.tolist(), strict=True)}
    assert found == {(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
                     if group[i] == group[j] and int(values[i] ^ values[j]).bit_count() <= 3}


def test_near_duplicate_groups(spark):
    draw = random.Random(5)
    texts = [None, "", " \t", "One two", "ONE  two\n", "É one"]
    for _ in range(12):
        base = [draw.choice(WORDS) for _ in range(400)]
        for _ in range(4):
            base = list(base)
            base[draw.randrange(400)] = draw.choice(WORDS)
            texts.append(" ".join(base))
    docs = spark.createDataFrame([(i * 3, t, 0) for i, t in enumerate(texts)] * 2 + [(None, "", 1)], "doc_id long, text string, fp int")
    prints = {i * 3: plain_simhash(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = closure(prints, links)
    assert 6 < len(set(expected.values())) < len(expected) - 5
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == 2 * len(texts) + 1
    for r in rows:
        key = r["doc_id"] or 0
        assert (r["fingerprint"], r["component_id"]) == (f"{prints[key]:016x}", expected[key])


def test_large_tries_are_split(spark):
    draw = np.random.default_rng(1)
    centre = int(draw.integers(0, 2**62))
    values = sorted({centre ^ (1 << int(a)) ^ (1 << int(b)) ^ (1 << int(c)) for a, b, c in draw.integers(0, 63, (300, 3))})
    distinct = spark.createDataFrame([(v,) for v in values], "fp long")
    roots = {r["node"]: r["root"] for r in connected_components(simhash.linked_fingerprints(distinct, part_rows=20)).collect()}
    links = [(a, b) for a in values for b in values if (a ^ b).bit_count() <= 4]
    assert {v: roots.get(v, v) for v in values} == closure(values, links)


def test_components(spark):
    chain = [(i, i + 1) for i in range(40) if i != 20] + [(100, 100), (-5, 7)]
    rows = connected_components(spark.createDataFrame(chain, "u long, v long")).collect()
    expected = closure({n for link in chain for n in link}, chain)
    assert {r["node"]: r["root"] for r in rows} == {n: r for n, r in expected.items() if n != 100}
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0
    root = local_components(5, iter([(np.array([4, 3]), np.array([3, 1]))]))
    assert root.tolist() == [0, 1, 2, 1, 1]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 60_000])
def test_filter_holds_its_keys_and_few_others(size):
    keys = np.unique(np.random.default_rng(size).integers(0, 2**64, 2 * size + 20_000, dtype=np.uint64))
    built = fuse_filter.build(keys[:size])
    assert fuse_filter.contains(built, keys[:size]).all()
    assert fuse_filter.contains(built, keys[size:]).mean() < 0.01 or size == 0
    assert len(built) < 1.4 * size + 200


def test_exact_duplicates(spark):
    texts = [None, "", " ", "  ", "a b", "a\t\nb", "a b ", "A b", "x" * 5000, "é ü", "é\u00a0ü"]
    rows = [(2**60 + 7 * i, texts[i % len(texts)], "s") for i in range(60)]
    docs = spark.createDataFrame([*rows, rows[5], rows[0], rows[0], rows[4], (None, "a b", "s"), (None, "alone", "s")], "doc_id long, text string, digest string")
    same = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    found = exact_dedup.exact_duplicates(docs).collect()
    assert len(found) == docs.count()
    groups = {}
    for doc_id, text, _ in docs.collect():
        groups.setdefault(hashlib.sha256(same(text).encode()).hexdigest(), []).append(doc_id)
    for r in found:
        ids = groups[r["text_sha256"]]
        assert r["doc_id"] in ids and r["group_size"] == len(ids)
        assert r["keep_id"] == min((i for i in ids if i is not None), default=None)
        assert not r["kept"] or r["doc_id"] == r["keep_id"]
    # Exactly one row of each group stays, also where the kept id is repeated.
    assert sorted(r["text_sha256"] for r in found if r["kept"]) == sorted(groups)
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_a_stored_snapshot_serves_later_batches(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(i, f"text {i % 40}") for i in range(100)], "doc_id long, text string")
    groups = lambda df: exact_dedup.digest_groups(exact_dedup.digests(df).withColumn("nth", F.col("doc_id")))
    exact_dedup.write_snapshot(groups(docs.where("doc_id < 30")), str(tmp_path / "s"), keys_per_filter=10, least_buckets=2)
    monkeypatch.setattr(fuse_filter, "build", None)  # a filter that had to be built again would fail
    for low, high in ((30, 60), (60, 100)):
        snapshot = exact_dedup.open_snapshot(spark, str(tmp_path / "s"))
        assert snapshot.buckets == 3
        found = exact_dedup.find_copies(docs, groups(docs.where(f"doc_id >= {low} AND doc_id < {high}")), snapshot)
        want = {i % 40 for i in range(low, high)} & set(range(30))
        assert {r["old"]["doc_id"] for r in found.collect()} == want


def test_different_texts_with_one_digest_stay_apart(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c  d"), (4, "c d")], "doc_id long, text string")
    raw = {r["doc_id"]: r["raw"] for r in exact_dedup.digests(docs).collect()}
    pairs = [(bytearray(b"x"), [(1, raw[1]), (2, raw[2])]), (bytearray(b"y"), [(3, raw[3]), (4, raw[4])])]
    matches = spark.createDataFrame(pairs, "digest binary, rows array<struct<doc_id: long, raw: long>>")
    assert [bytes(r["digest"]) for r in exact_dedup.equal_texts(docs, matches).collect()] == [b"y"]


def test_fingerprints_follow_edits():
    draw = random.Random(2)
    text = " ".join(draw.choice(WORDS) + str(draw.randrange(99)) for _ in range(600))
    inserted = text[:1000] + "more" + text[1000:2000] + text[2003:]
    other = " ".join(draw.choice(WORDS) + str(draw.randrange(99)) for _ in range(600))
    prints = fingerprints([text, inserted, other, text, "", "\0a\0b" * 50, "\U0001F600"])
    like = likeness(np.repeat(prints[:1], len(prints), axis=0), prints)
    assert like[3] == 1 and like[1] > 0.6 > 0.2 > like[2]
    assert (prints == fingerprints([text, inserted, other, text, "", "\0a\0b" * 50, "\U0001F600"], at_once=100)).all()


def test_bands_find_edited_texts(spark, monkeypatch):
    """Edited copies made for the test, among them a large group that shares its bands."""
    monkeypatch.setattr(edit_fingerprint, "MOST_SHARED", 20)
    draw = random.Random(5)
    texts = []
    for size in [120] + [3] * 60 + [1] * 100:
        text = " ".join(draw.choice(WORDS) + str(draw.randrange(99)) for _ in range(300))
        for _ in range(size):
            cut = draw.randrange(len(text))
            texts.append(text[:cut] + draw.choice(["", "new words", "x"]) + text[cut + draw.randrange(30):])
    texts += ["", None, texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("fingerprint", F.lit(1))
    members, pairs = edit_fingerprint.alike_texts(docs, F.col("doc_id") % 10 == 0)
    prints = fingerprints([t or "" for t in texts])
    names = edit_fingerprint.as_text(prints)
    assert dict(map(tuple, members.collect())) == dict(enumerate(names))
    expected = {(names[i], names[j]) for i in range(0, len(texts), 10) for j in np.flatnonzero(likeness(np.repeat(prints[i:i + 1], len(texts), axis=0), prints) >= 0.8)
                if names[i] != names[j]}
    found = pairs.select("query", "other").collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) <= expected
    assert len(found) >= 0.9 * len(expected) > 250
    assert [t.count() for t in edit_fingerprint.alike_texts(docs.limit(0), F.lit(True))] == [0, 0]


@pytest.mark.parametrize("ranges", [1, 7])
def test_compare_with_edits(spark, ranges):
    draw = random.Random(4)
    texts = ["", None, "é\U0001F600xyz"] + ["".join(draw.choices("abc é", k=draw.randrange(900))) for _ in range(40)]
    ids = draw.sample(range(2**55, 2**55 + 10**6), len(texts))
    docs = spark.createDataFrame([*zip(ids, texts, strict=True), (None, "no id at all")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in compare_with_edits(docs, ranges).collect()}
    assert len(rows) == len(texts) + 1
    order = sorted(zip(ids, (t or "" for t in texts), strict=True))
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1], strict=True):
        n = len(text) // 4
        changed = text[:len(text) - n] + following[:n]
        assert changed == edited(text, following)
        assert rows[doc_id]["n_chars"] == len(text)
        assert rows[doc_id]["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
    assert compare_with_edits(docs.limit(0), ranges).count() == 0
