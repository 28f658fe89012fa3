"""Spelling variants against comparing every word with every other."""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from mortality_panel.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(a == b[:k] + b[k + 1:] for k in range(len(b)))


def expected(rows: list[tuple]) -> dict[str, tuple]:
    counts: Counter = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 7 and c >= 2}
    near = {w: sorted((-n[x], x) for x in n if one_edit(w, x)) for w in n}
    form = {w: x[0][1] if x and -x[0][0] >= 10 * n[w] else None for w, x in near.items()}
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near[w]), n.get(form[w]))
    return out


@pytest.mark.parametrize("tile", [7, 20_000])
def test_variants_equal_comparing_all_words(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    rng = np.random.default_rng(4)
    words = ["banana" * 2, "Àéîõüßÿ×÷", "aaaaaaa", "aaaaaaaa", "abcdefg", "Z" * 3000]
    for _ in range(60):  # made-up words and misspellings of them
        base = "".join(rng.choice(list("abcé"), int(rng.integers(7, 12))))
        words.append(base)
        for _ in range(5):
            k, how = int(rng.integers(0, len(base))), int(rng.integers(0, 3))
            words.append(base[:k] + ["", "b", base[k] + "c"][how] + base[k + 1:])
    rows: list[tuple] = [(k, " ".join(rng.choice(words, 150)) + " Bananabanana;" * 9 + " bananabanan")
                         for k in range(40)]
    rows += [(41, None), (42, ""), (43, "word " * 30_000), (None, "lettered, lettered!"), (None, "lettered"),
             (1, "aaaaaaa " * 300), (1, "aaaaaaa " * 300), (2, "aaaaaaaa " * 9000), (3, "aaaaaab " * 20), (2, "Longest " * 200)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n int, word string")
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
    assert got == expected(rows)
    assert any(v[0] and v[0] != v[1] for v in got.values())


def test_no_texts_give_no_words(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(docs).count() == 0
