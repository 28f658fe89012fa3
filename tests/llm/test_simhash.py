"""SimHash fingerprints and groups against comparing all pairs."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from mortality_panel.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(bits: list[int]) -> list[int]:
    """Per place the first place that it is linked with."""
    label = list(range(len(bits)))
    for a, b in combinations(range(len(bits)), 2):
        if (bits[a] ^ bits[b]).bit_count() <= 3:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return label


def test_groups_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(1)
    texts: list[str | None] = [None, "", "\t\n", "One", "ONE ", "one\x0btwo", "É é", "x " * 70_000]
    for _ in range(6):
        words = [f"w{k}" for k in rng.integers(0, 900, 400)]
        for n in range(5):
            texts.append(" ".join(words[:400 - n]))
    texts += texts[:12]
    docs = spark.createDataFrame([(k, t, t, t) for k, t in enumerate(texts)],
                                 "doc_id long, text string, bits string, component string")
    prints = [plain_fingerprint(t) for t in texts]
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.simhash_groups(docs).collect()}
    assert got == {k: (f"{p:016x}", g) for k, (p, g) in enumerate(zip(prints, groups(prints), strict=True))}
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def test_rows_without_an_id_and_repeated_rows_stay(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "b"), (7, "a"), (7, "a")], "doc_id long, text string")
    got = [(r["doc_id"], r["component_id"]) for r in simhash.simhash_groups(docs).collect()]
    assert sorted(got, key=str) == [(7, 7), (7, 7), (None, 7), (None, None)]


@pytest.mark.parametrize("tile", [16, 1024])
def test_crowded_tiles_lose_no_link(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 4, dtype=np.uint64)
    bits = [int(c) for c in centres]
    for _ in range(500):  # most share many bits with a centre, some are far from it
        flips = sum(1 << int(b) for b in rng.choice(64, int(rng.integers(1, 8)), replace=False))
        bits.append(int(centres[int(rng.integers(0, 4))]) ^ flips)
    bits = sorted(set(bits))
    signed = np.array(bits, np.uint64).view(np.int64).tolist()
    found = simhash.links(spark.createDataFrame([(b,) for b in signed], "bits long")).collect()
    label = {b: k for k, b in enumerate(signed)}
    for a, b in found:
        low, high = sorted((label[a], label[b]))
        label = {x: low if v == high else v for x, v in label.items()}
    assert list(label.values()) == groups(bits)


def test_any_two_near_fingerprints_share_pieces():
    rng = np.random.default_rng(3)
    for n in (100, 1 << 24, 1 << 40):
        masks = simhash.piece_masks(n)
        for _ in range(300):
            flips = sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
            assert any(flips & m & (1 << 64) - 1 == 0 for m in masks)
