"""Filter interactions against applying the filters one after another."""

from __future__ import annotations

import re
from itertools import permutations

from mortality_panel.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{k}" for k in range(120))
# (doc_id, text, lang); doc_id 9 has two texts, one row is there twice.
DOCS = [(1, LONG, "en"), (2, LONG, "en"), (3, LONG + " #", None), (4, None, ""), (5, "", "de"),
        (6, "same " * 130, "de"), (7, LONG.upper(), "en"), (8, LONG.upper() + "\n& more", "en"),
        (9, LONG, "de"), (9, "few words $", "en"), (9, "few words $", "en"), (None, "few words $", "en"),
        (None, None, None), (10, "x " * 20_000, "en"), (11, LONG + "\x0bnbsp stays", "en")]
LABELS = [(1, 1, 0), (2, 1, 1), (3, None, 1), (5, 0, None), (7, 1, 0), (7, 0, 1), (None, 1, 1), (99, 1, 1)]
SCHEMA = "doc_id long, text string, lang string"


def failed_letters(doc_id: int | None, text: str | None) -> set[str]:
    text = text or ""
    w = WORD.findall(text)
    smaller = [i for i, t, _ in DOCS if (t or "") == text and i is not None and (doc_id is None or i < doc_id)]
    return {letter for letter, fails in {
        "A": len(w) < 100, "B": 100 * len(set(w)) < 80 * len(w),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)), "E": bool(smaller)}.items() if fails}


def applied_in_order() -> dict[tuple, tuple]:
    good = {1, 2, 7}
    toxic = {2, 3, 7}
    rows, removals = {}, {}
    failed = [(i, lang or "", failed_letters(i, text)) for i, text, lang in DOCS]
    for part in {p for _, p, _ in failed}:
        for order in map("".join, permutations("ABCDE")):
            left = [(i, f) for i, p, f in failed if p == part]
            gone: list = []
            for step, letter in enumerate(order, 1):
                out = [(i, f) for i, f in left if letter in f]
                redundant = sum(letter in f for _, f in gone)
                left = [(i, f) for i, f in left if letter not in f]
                gone += out
                removals[part, letter] = removals.get((part, letter), 0) + len(out)
                rows[part, order, step] = [len(left), len(out), redundant,
                                           sum(f == {letter} for _, p, f in failed if p == part),
                                           sum(i in good for i, _ in out), sum(i in toxic for i, _ in out)]
    return {(p, o, s): (*v, removals[p, o[s - 1]]) for (p, o, s), v in rows.items()}


def test_counts_equal_applying_the_filters_in_every_order(spark):
    docs = spark.createDataFrame(DOCS, SCHEMA)
    for name in ("hash", "mask", "bucket", "first_id", "part", "may_repeat", "words"):
        docs = docs.withColumn(name, docs["text"])
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = filter_audit.audit(filter_audit.mask_counts(filter_audit.failures(docs), labels)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == applied_in_order()
    assert len(got) == 3 * 120 * 5


def test_a_full_sketch_changes_no_result(spark, monkeypatch):
    texts = [(k, f"text {k % 400}", "en") for k in range(600)]
    docs = spark.createDataFrame(texts, SCHEMA)
    monkeypatch.setattr(filter_audit, "MOST_CELLS", 64)
    masks = {r["doc_id"]: r["mask"] for r in filter_audit.failures(docs).collect()}
    assert [k for k in sorted(masks) if masks[k] & 16] == list(range(400, 600))


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.mask_counts(filter_audit.failures(docs), labels)).count() == 0
