"""Quality ledger, source mixing, language profiles, toxicity chain and page text."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from mortality_panel.llm import language_id, main_text, quality_rules, source_mixing, toxicity
from mortality_panel.llm.page_examples import PAGES
from mortality_panel.session import ship_package

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " \t\n", "one", "a b c a b c a b c", "x\ny\nx\n \n \nx", "# <b> $5 & | %",
         "  nbsp stays one", "a a a a a a", "word " * 3000, "é ü\r\nß\x0bz", "a b a b c a b a"]


def measured(text: str | None) -> tuple[int, ...]:
    text = text or ""
    w = WORD.findall(text)
    windows = Counter(zip(w, w[1:], w[2:], strict=False))
    covered = {k + d for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for d in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_measurements_equal_a_plain_count(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"],
                         r["n_repeat_words"]) for r in quality_rules.ledger(docs).collect()}
    assert got == {k: measured(t) for k, t in enumerate(TEXTS)}
    assert quality_rules.ledger(docs.limit(0)).count() == 0


def test_policy_masks_and_ablation(spark):
    names = quality_rules.RULE_NAMES
    rows = [(1, 0), (2, 1), (3, 3), (4, 1 << names.index("symbols"))]
    ledger = spark.createDataFrame(rows, "doc_id long, failures long")
    kept = ledger.where(quality_rules.passes(quality_rules.BASE_POLICY)).select("doc_id").collect()
    assert sorted(r[0] for r in kept) == [1, 4]
    effect = {r["rule"]: (r["failed"], r["rejected_only_by_rule"])
              for r in quality_rules.ablation(ledger, quality_rules.BASE_POLICY).collect()}
    assert effect == {"too_short": (2, 1), "repeated_phrases": (1, 0)}


def test_targets_stop_at_the_limit_and_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 600), ("b", 10), ("c", 300), (None, 90), ("d", 0)],
                                  "source string, size long")
    got = {r["source"]: r["target"] for r in source_mixing.source_targets(sizes).collect()}
    # Weights a 1, b 2, c 3, d 1, null 2: b stops at 30, d at 0, null at 270, the rest is shared 1 to 3.
    assert got == {"a": pytest.approx(175), "b": 30, "c": pytest.approx(525), "d": 0, None: 270}


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rows = [(k, "w " * (k % 7), None if k % 5 == 0 else f"s{k % 5}", "kept") for k in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    shares = source_mixing.source_shares(docs)
    mixed = [source_mixing.with_repeats(docs, shares).toPandas().sort_values("doc_id") for _ in range(2)]
    assert mixed[0].equals(mixed[1]) and len(mixed[0]) == len(rows)
    mixed[0]["taken"] = mixed[0]["repeats"] * mixed[0]["text"].str.count("w")
    by = mixed[0].groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (by["taken"] - by["target"]).abs().max() <= 6
    assert mixed[0]["repeats"].max() <= 3
    none = docs.limit(0)
    assert source_mixing.with_repeats(none, source_mixing.source_shares(none)).count() == 0


def test_languages_of_unseen_texts(spark):
    ship_package(spark)
    kinds = {"en": "the thing that was with them and then ", "es": "el que los una para con ñandú más "}
    rng = np.random.default_rng(0)
    rows = [(k, " ".join(rng.permutation(kinds[lang].split())), lang)
            for k, lang in enumerate(["en", "es"] * 20)]
    docs = spark.createDataFrame([*rows, (99, None, "en"), (98, "text", None)],
                                 "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(docs)
    new = spark.createDataFrame([(1, "then with the thing"), (2, "para los que más"), (3, None),
                                 (4, "12 !"), (5, "")], "doc_id long, text string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify(new, profiles).collect()}
    assert [got[k][0] for k in range(1, 6)] == ["en", "es", "und", "und", "und"]
    assert all(0 <= s <= 1 for _, s in got.values())
    untrained = language_id.identify(new, language_id.learn_profiles(docs.limit(0)))
    assert {r["lang_pred"] for r in untrained.collect()} == {"und"}


def test_text_vector_bundles_bound_sequences():
    a, b, c = (language_id.letter_vector(ord(x)) for x in "abc")
    gap = np.ones_like(a)
    expected = sum(np.roll(x, 2) * np.roll(y, 1) * z for x, y, z in
                   [(a, b, c), (b, c, gap), (c, gap, gap)])
    got = language_id.text_vectors(["abc"])[0]
    assert float(got @ expected / np.linalg.norm(expected)) > 0.8


def test_toxicity_chain_on_held_out_texts(spark):
    ship_package(spark)
    rng = np.random.default_rng(1)
    plain = ["garden", "river", "window", "paper", "morning", "table", "yellow", "letter"]

    def text(bad: bool) -> str:
        return " ".join([*rng.choice(plain, 30), *(["grobble"] if bad else [])])  # an invented insult

    rows = [(k, text(k % 4 == 0)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2, int(k % 4 == 0)) for k in range(200)] + [(7, None, None)],
                                   "doc_id long, quality int, toxic int")
    chain = toxicity.train(docs, labels)
    got = toxicity.score(docs.where("doc_id >= 200"), chain).collect()
    assert all(r["is_toxic"] == (r["doc_id"] % 4 == 0) for r in got)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123")], "doc_id long, text string")
    assert {r["p_toxic"] for r in toxicity.score(odd, chain).collect()} == {0.0}
    assert toxicity.score(odd, toxicity.train(docs, labels.limit(0))).where("is_toxic").count() == 0


# An invented page with the usual parts around an article.
PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div id="cookie-notice"><p>We use cookies to make this
site better for every reader who comes here.</p></div><article><h1>A&nbsp;title</h1><p>Short.<p><b>First
&amp; longer</b> paragraph, with a number of words in it.<br>Next line.</p><div class="ad">Buy the very best
thing today, it is cheap!</div><ul><li>One</li><li>Two.</li></ul></article><section class="comments"><p>I
liked this article a lot and will come back to read more.</p></section><footer>&copy; 2020</footer></body>"""


def test_main_text_of_a_page():
    assert main_text.main_text(PAGE) == ("A title Short. First & longer paragraph, with a number of words "
                                         "in it. Next line. One Two.")
    assert [main_text.main_text(h) for h in (None, "", "<p>", "<nav>Menu</nav>")] == ["", "", "", ""]


@pytest.mark.parametrize("html, text", [
    ('<article><div class="article-header"><h1>Big news</h1></div><p>It is here.</p></article>',
     "Big news It is here."),
    ('<article><h2 class="entry-header">Big news</h2><p>It is here.</p></article>', "Big news It is here."),
    ('<article><p>Start.</p><section id="related-work"><h2>Related work</h2><p>Some did this.</p></section>'
     "</article>", "Start. Related work Some did this."),
    ("<body><p>I wrote this</p><p>5 &lt; 6 and <b>x</b></p></body>", "I wrote this 5 < 6 and x"),
    ('<body class="has-sidebar"><form><article><p>Kept</p></article></form></body>', "Kept"),
    ('<main><p>Kept.</p><ol class="comment-list"><li><article>Well said, all of it.</article></ol></main>',
     "Kept."),
    ('<article><p>Kept.</p><div class="ad">Buy this long and lovely thing today.</div><p>Too</p></article>',
     "Kept. Too"),
])
def test_main_text_does_not_hang_on_one_word(html, text):
    assert main_text.main_text(html) == text


@pytest.mark.parametrize("left_out", range(len(PAGES)))
def test_weights_hold_on_a_page_they_were_not_learned_from(left_out):
    weights = main_text.fit_weights(PAGES[:left_out] + PAGES[left_out + 1:])
    blocks, texts = main_text.read_blocks(PAGES[left_out])
    known = np.array([t.startswith("+") for t in texts])
    found = main_text.block_features(blocks, [t.removeprefix("+") for t in texts]) @ weights > 0
    assert (found == known).mean() >= 0.75


def test_minimum_cut_equals_trying_every_labelling():
    rng = np.random.default_rng(2)
    for _ in range(200):
        n = int(rng.integers(1, 8))
        costs = rng.normal(size=n).round(2).tolist()
        edges = [(a, b, float(rng.random())) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def total(label, costs=costs, edges=edges):
            return sum(max(-c, 0) if x else max(c, 0) for c, x in zip(costs, label, strict=True)) \
                + sum(w for a, b, w in edges if label[a] != label[b])

        best = min(total([bool(m >> k & 1) for k in range(n)]) for m in range(1 << n))
        assert total(main_text.minimum_cut(costs, edges)) == pytest.approx(best)


def test_extract_keeps_other_columns(spark):
    ship_package(spark)
    pages = spark.createDataFrame([(1, PAGE, 5), (2, None, None)], "page_id long, html string, text int")
    got = {r["page_id"]: r["n_chars"] for r in main_text.extract(pages).collect()}
    assert got == {1: len(main_text.main_text(PAGE)), 2: 0}
