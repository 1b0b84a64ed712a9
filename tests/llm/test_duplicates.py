"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from engagekit.llm.exact_duplicates import exact_duplicates, frequent_values
from engagekit.llm.simhash import BKForest, fingerprint, near_duplicates


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("capacity", [2, 1000])
def test_the_largest_id_of_equal_texts_stays(spark, capacity):
    rng = random.Random(3)
    rows = [(i, rng.choice(["Hot", "hot", "HOT", f"own {i % 40}", None, "", "É", "é"])) for i in range(400)]
    got = {r.doc_id: r for r in exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), capacity=capacity).collect()}
    groups: dict[str, list[int]] = {}
    for i, text in rows:
        groups.setdefault(lower(text), []).append(i)
    assert len(got) == len(rows)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert bytes(got[i].digest) == hashlib.sha256(text.encode()).digest()


def test_frequent_values_are_never_missed(spark):
    values = [b"a"] * 300 + [b"b"] * 150 + [str(i).encode() for i in range(550)]
    random.Random(1).shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "v binary").repartition(5)
    found = {bytes(r.value): r.estimate for r in frequent_values(df, "v", 9).collect()}
    assert 200 <= found[b"a"] <= 300 and 50 <= found[b"b"] <= 150


def test_odd_and_empty_tables(odd_docs, no_docs):
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(odd_docs).collect()}
    assert {(1, 2, 2, False), (2, 2, 2, True), (3, 4, 2, False), (6, 6, 2, True), (None, None, 1, True)} <= rows
    assert exact_duplicates(no_docs).count() == near_duplicates(no_docs).count() == 0
    near = {r.doc_id: r.component_id for r in near_duplicates(odd_docs).collect()}
    assert near[2] == 1 and near[3] == near[4] == near[5] == 3


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition(odd_docs):
    long = " ".join(str(i % 977) for i in range(40_000))
    for text in [r.text for r in odd_docs.collect()] + [long, "a b", "A\x0bb c\x85d e"]:
        assert fingerprint(text) == plain_fingerprint(text)


def test_trees_find_every_close_pair():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = [np.uint64(sum(1 << int(b) for b in rng.choice(64, n, replace=False))) for n in rng.integers(0, 7, 400)]
    prints = np.unique(rng.choice(base, 400) ^ np.array(flips, dtype=np.uint64))
    shards = np.arange(len(prints)) % 3
    a, b = BKForest(prints, shards).links(np.arange(len(prints)), 4)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    near &= (shards[:, None] == shards[None]) & ~np.eye(len(prints), dtype=bool)
    assert sorted(zip(a.tolist(), b.tolist(), strict=True)) == sorted(zip(*(x.tolist() for x in np.nonzero(near)), strict=True))


def test_components_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        words = [str(rng.randrange(500)) for _ in range(400)]
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(400)] = "edit"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    prints = [plain_fingerprint(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        new = [min(label[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
        if new == label:
            break
        label = new
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(label))
    assert len(set(label)) < len(texts)
