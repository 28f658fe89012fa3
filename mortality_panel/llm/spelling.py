"""Group spelling variants: rare words with a much more frequent word one edit away.

The sorted vocabulary is scanned with an edit matrix of which only the band that one
edit can reach is kept. Words that follow each other share a prefix, so a row of the
matrix is worked out once for all words that begin alike, and a range of words is left
as soon as its shared prefix is more than one edit away.

Two words one edit apart begin or end with the same ``KEY`` letters, so the vocabulary
is sorted into blocks by its first letters, and reversed by its last ones, and each
block is scanned on its own. Blocks larger than ``TILE`` are divided, and every two
parts are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortality_panel.llm.common import read_table, stored
from mortality_panel.session import ship_package

LETTERS = "A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SHORTEST = 7
LEAST_COUNT = 2
MORE_FREQUENT = 10  # a word's form is at least so many times as frequent
ONE_IN = 31  # one in so many runs loses a letter
KEY = (SHORTEST - 1) // 2
TILE = 20_000
_SCANNED = 8_000  # words looked up at a time
_FAR = 2


def vocabulary(docs: DataFrame) -> DataFrame:
    """Words of at least seven letters that occur twice or more, with their number ``n``.

    A run of letters whose checksum with the doc_id is a multiple of 31 loses the letter
    that the checksum names, so the corpus holds misspelled words of known origin.
    A null doc_id counts as an empty one; a null text has no words.
    """
    runs = docs.select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"),
        F.explode(F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{SHORTEST},}})"), F.lit(1))).alias("run")) \
        .withColumn("run", F.translate("run", CAPITALS, CAPITALS.lower()))
    lost = F.col("h") % F.length("run")
    cut = F.concat(F.substring("run", F.lit(1), lost.cast("int")),
                   F.substring("run", lost.cast("int") + 2, F.length("run")))
    return runs.withColumn("h", F.crc32(F.concat("id", F.lit(":"), "run"))) \
        .select(F.when(F.col("h") % ONE_IN == 0, cut).otherwise(F.col("run")).alias("word")) \
        .where(F.length("word") >= SHORTEST) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_COUNT)


class _Letters:
    """Letters of many words, one after another; 0 stands for what lies beyond a word."""

    def __init__(self, words: list[str]):
        self.size = np.array([len(w) for w in words], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.points = np.frombuffer("".join([*words, "\0"]).encode("utf-32-le"), np.uint32)

    def at(self, word: np.ndarray, place: int) -> np.ndarray:
        inside = place < self.size[word]
        return np.where(inside, self.points[np.where(inside, self.start[word] + place, -1)], 0)


def _shared_prefixes(words: _Letters, block: np.ndarray) -> np.ndarray:
    """Length of the prefix that each word shares with the one before it in its block.

    A 0 follows for the end of the list.
    """
    shared = np.zeros(len(block) + 1, np.int64)
    same, place = 1 + np.flatnonzero(block[1:] == block[:-1]), 0
    while len(same):
        letter = words.at(same, place)
        same = same[(letter == words.at(same - 1, place)) & (letter != 0)]
        place += 1
        shared[same] = place
    return shared


def _continued(low: np.ndarray, high: np.ndarray, parent: np.ndarray, letters: np.ndarray,
               edits: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, range) of the ranges low[k]:high[k] that row k may go on with.

    A row with an edit to spare takes all of them. Any other takes those whose letter is
    the next one of a prefix that it has reached; letters ascend among the ranges of a parent.
    """
    spare = edits.min(axis=0) == 0
    n = np.where(spare, high - low, 0)
    row = np.repeat(np.arange(len(low)), n)
    rows, ranges = [row], [np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + low[row]]
    key = (parent[:-1] << 32) + letters
    for k in range(len(edits)):
        use = ~spare & (edits[k] < _FAR) & (low < high) & (wanted[k] != 0)
        for other in range(k):  # equal letters lead to the same range
            use &= (edits[other] >= _FAR) | (wanted[other] != wanted[k])
        row = np.flatnonzero(use)
        sought = (parent[low[row]] << 32) + wanted[k][row]
        at = np.minimum(np.searchsorted(key, sought), len(key) - 1)
        rows.append(row[key[at] == sought])
        ranges.append(at[key[at] == sought])
    return np.concatenate(rows), np.concatenate(ranges)


def scan(words: _Letters, shared: np.ndarray, first: np.ndarray, end: np.ndarray, asked: _Letters
         ) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asked word, word) exactly one edit apart.

    The words lie sorted in blocks, and ``shared`` tells how much of each is also the
    beginning of the word before it in its block. Asked word k is looked up in the block
    first[k]:end[k], which begins with the same ``KEY`` letters.
    """
    query = np.flatnonzero(first < end)
    low, high = first[query], end[query]
    # The row of the matrix for the prefix read so far: edits from it to the query's
    # prefixes that are one letter shorter, as long, and one letter longer.
    before, here, after = (np.full(len(query), d, np.uint8) for d in (1, 0, 1))
    found_q, found_w, depth = [], [], KEY
    while len(query):
        # A word that ends here is the first of its range.
        ends = words.size[low] == depth
        gap = asked.size[query] - depth
        edits = np.select([gap == -1, gap == 0, gap == 1], [before, here, after], _FAR)
        hit = ends & (edits == 1)
        found_q.append(query[hit])
        found_w.append(low[hit])
        # Ranges of the words that go on with one more common letter.
        low = low + ends
        breaks = np.flatnonzero(shared <= depth)
        letters = words.at(breaks[:-1], depth)
        row, child = _continued(np.searchsorted(breaks, low), np.searchsorted(breaks, high),
                                np.cumsum(shared[breaks] < depth), letters,
                                np.stack([before, here, after]),
                                np.stack([asked.at(query, depth + k) for k in (-1, 0, 1)]))
        letter = letters[child]
        query, old_before, old_here, old_after = query[row], before[row], here[row], after[row]
        before = np.minimum(old_before + (asked.at(query, depth - 1) != letter), old_here + 1)
        here = np.minimum(np.minimum(old_here + (asked.at(query, depth) != letter), old_after + 1), before + 1)
        after = np.minimum(old_after + (asked.at(query, depth + 1) != letter), here + 1)
        depth += 1
        near = np.minimum(np.minimum(before, here), after) < _FAR
        query, before, here, after = query[near], before[near], here[near], after[near]
        low, high = breaks[child[near]], breaks[child[near] + 1]
    return np.concatenate([*found_q, query]), np.concatenate([*found_w, query])


def _near_words(frame: pd.DataFrame, reverse: bool) -> Iterator[pd.DataFrame]:
    """Per looked-up word of some whole blocks: its near words' number and the best one."""
    block = pd.factorize(frame["block"])[0]
    offered, asking = frame["offered"].to_numpy(), np.flatnonzero(frame["asks"])
    listed = frame[offered]
    word, n, inside = listed["word"].to_list(), listed["n"].to_numpy(), block[offered]
    letters = _Letters(listed["text"].to_list())
    shared = _shared_prefixes(letters, inside)
    # The best word is the most frequent one and of equals the first in order.
    order = sorted(range(len(word)), key=lambda k: (-n[k], word[k]))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    for k in range(0, len(asking), _SCANNED):
        at = asking[k:k + _SCANNED]
        first, end = (np.searchsorted(inside, block[at], side) for side in ("left", "right"))
        queries = frame.iloc[at]
        query, near = scan(letters, shared, first, end, _Letters(queries["text"].to_list()))
        if reverse:  # words that also begin alike meet in the other order
            begins, own = listed["word"].str[:KEY].to_numpy(), queries["word"].str[:KEY].to_numpy()
            apart = begins[near] != own[query]
            query, near = query[apart], near[apart]
        best = np.full(len(at), len(rank))
        np.minimum.at(best, query, rank[near])
        count = np.bincount(query, minlength=len(at))
        has = np.flatnonzero(count)
        if not len(has):
            continue
        form = [order[r] for r in best[has]]
        yield pd.DataFrame({"word": queries["word"].to_numpy()[has], "n_near": count[has],
                            "form_n": n[form], "form": [word[f] for f in form]})


def near_words(words: DataFrame) -> DataFrame:
    """Per word with others exactly one edit away: their number, and the most frequent one.

    ``words`` holds distinct words of at least ``SHORTEST`` letters with their number ``n``.
    """
    ship_package(words.sparkSession)

    def scan_blocks(reverse: bool):
        def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            rest = None  # the rows of a block may go on in the next batch
            for frame in frames:
                frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
                last = int((frame["block"] != frame["block"].iloc[-1]).sum()) if len(frame) else 0
                rest = frame.iloc[last:]
                if last:
                    yield from _near_words(frame.iloc[:last], reverse)
            if rest is not None and len(rest):
                yield from _near_words(rest, reverse)
        return blocks

    found = None
    for reverse in (False, True):
        text = F.reverse("word") if reverse else F.col("word")
        keyed = words.select("word", "n", text.alias("text"), F.substring(text, 1, KEY).alias("key"))
        large = keyed.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("parts")).where("parts > 1")
        parts = keyed.join(large, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1))) \
            .withColumn("own", F.pmod(F.xxhash64("word"), "parts")) \
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        # A part looks up its words in itself and in every other part of the block.
        same = F.col("own") == F.col("other")
        asks = parts.select(F.concat_ws(" ", "key", "own", "other").alias("block"), "text", "word", "n",
                            F.lit(True).alias("asks"), same.alias("offered"))
        offers = parts.where(~same).select(
            F.concat_ws(" ", "key", "other", "own").alias("block"), "text", "word", "n",
            F.lit(False).alias("asks"), F.lit(True).alias("offered"))
        near = asks.union(offers).repartition("block").sortWithinPartitions("block", "text") \
            .mapInPandas(scan_blocks(reverse), "word string, n_near long, form_n long, form string")
        found = near if found is None else found.union(near)
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")) \
        .select("word", "n_near", "best.form", "best.form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that following (word, form) reaches. Every round doubles the steps,
    and a chain is short: each form is ten times as frequent as the word before."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(on, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(on, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root")), "word-roots")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of the vocabulary with its number ``n``, its ``form`` and its ``root``.

    The form is the most frequent word one letter away (inserted, deleted or replaced), if
    it is at least ten times as frequent; the root is the last of a chain of forms, and the
    word itself where there is none. Without texts there are no rows.
    """
    words = stored(vocabulary(docs), "vocabulary")
    is_form = F.col("form_n") >= MORE_FREQUENT * F.col("n")
    grouped = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")),
        "word-forms")
    return grouped.join(_roots(grouped.where("form is not null")), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants in the vocabulary of all documents."""
    return spelling_variants(read_table(spark, tables_dir, "documents"))
