"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule; a policy is a versioned set of rules, applied by
masking the stored bits, so a new policy or an ablation never reads the texts
again. Everything is a row-local built-in expression: no shuffle, no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mortality_panel.llm.common import SPACES, read_table, without, words

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
SYMBOLS = "#*$%&|<>"


def _rules() -> dict[str, Column]:
    """Failure condition per rule over the measurements; the order gives the bit."""
    m = {name: F.col(name) for name in MEASURES}
    return {
        "too_short": m["n_words"] < 50,
        "repeated_phrases": 100 * m["n_repeat_words"] > 50 * m["n_words"],
        "repeated_lines": 100 * m["n_dup_lines"] > 50 * m["n_lines"],
        "symbols": 10 * m["n_symbols"] > 3 * m["n_words"],
        "short_words": m["word_chars"] < 2 * m["n_words"],
        "long_words": m["word_chars"] > 20 * m["n_words"],
    }


RULE_NAMES = ("too_short", "repeated_phrases", "repeated_lines", "symbols", "short_words",
              "long_words")


@dataclass(frozen=True)
class Policy:
    """A named version of the rules a document must pass."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << RULE_NAMES.index(r) for r in self.rules)


BASE_POLICY = Policy("base", ("too_short", "repeated_phrases"))
CURRENT_POLICY = Policy("2", RULE_NAMES)


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return the ``doc_id`` and measurements of every document.

    A null text has no words and every measurement 0. ``n_repeat_words`` counts
    the words inside three-word windows that occur at least twice in the text:
    windows are hashed to 64 bits, sorted, and equal neighbours give the
    positions, so the cost stays n log n for texts of any length.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.trim(x, F.lit(SPACES)) != "")
    base = docs.select(
        F.col("doc_id"), words(F.col(text)).alias("_w"), lines.alias("_lines"),
        (F.length(body) - F.length(without(body, SYMBOLS))).cast("long").alias("n_symbols"))
    hashed = base.select(
        "doc_id", "n_symbols", F.length(F.array_join("_w", "")).cast("long").alias("word_chars"),
        F.size("_w").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")
        .alias("n_dup_lines"),
        F.transform(F.slice("_w", 1, F.greatest(F.size("_w") - 2, F.lit(0))),
                    lambda x, i: F.xxhash64(x, F.get(F.col("_w"), i + 1),
                                            F.get(F.col("_w"), i + 2))).alias("_h"))
    # Positions are sorted only where some window repeats.
    ranked = hashed.withColumn("_s", F.when(
        F.size(F.array_distinct("_h")) < F.size("_h"),
        F.sort_array(F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = F.filter(F.col("_s"), lambda x, k: (
        (x["h"] == F.get(F.col("_s"), k + 1)["h"])
        | ((k > 0) & (x["h"] == F.get(F.col("_s"), F.greatest(k - 1, F.lit(0)))["h"]))))
    placed = ranked.withColumn("_p", F.sort_array(F.transform(same, lambda x: x["i"])))
    # Each repeated window adds the words up to the next one, three at most.
    covered = F.aggregate(
        F.transform(F.col("_p"), lambda p, k: F.least(
            F.lit(3), F.coalesce(F.get(F.col("_p"), k + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    return placed.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"),
                         "n_lines")


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measurements and the bitmask ``failures`` of every document."""
    bits = F.lit(0).cast("long")
    for bit, failed in enumerate(_rules().values()):
        bits = bits.bitwiseOR(F.when(failed, F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return with_measures(docs, text).withColumn("failures", bits)


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes every rule of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and that only it rejects.

    The ledger is first counted per distinct bitmask, at most two to the number
    of rules rows, whatever the number of documents.
    """
    masks = entries.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("mask")) \
        .agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"),
                                         F.lit(1 << RULE_NAMES.index(r)).cast("long").alias("bit"))
                                for r in policy.rules]))
    return masks.select("mask", "n", rules.alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("mask").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0))
        .alias("failed"),
        F.sum(F.when(F.col("mask") == F.col("r.bit"), F.col("n")).otherwise(0))
        .alias("rejected_only_by_rule"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, base verdict and current verdict of every document."""
    base_failed = ~passes(BASE_POLICY)
    return ledger(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & passes(CURRENT_POLICY)).alias("kept"), "failures")
