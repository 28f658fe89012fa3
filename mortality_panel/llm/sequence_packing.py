"""Pack tokenized documents into as few fixed-length sequences as possible.

The number of pieces per length is all that packing needs, at most one number
per length up to the capacity. On these numbers the reduction of Martello and
Toth fixes small sets of pieces that dominate every other way to fill their
sequence; the remainder is packed best-fit, longest first. The plan says, for
ranges of equally long pieces, where they go; every piece then finds its place by
its number among those of its length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mortality_panel.llm.common import read_table, stored
from mortality_panel.llm.tokens import encoder, tokenizer_path
from mortality_panel.session import ship_package

CAPACITY = 4096
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
# Pieces whose places are numbered together; more pieces make more groups, not larger ones.
GROUP_ROWS = 100_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
# Pieces [first, first + n) of a length go to sequences from ``sequence`` on,
# ``each`` to a sequence, the first of them at ``offset``.
PLAN = "length long, first long, n long, sequence long, each long, offset long"


def token_pieces(docs: DataFrame, file: str, capacity: int = CAPACITY,
                 end_id: int = END_ID) -> DataFrame:
    """Tokenize every whole text, append ``end_id``, and cut what exceeds ``capacity``.

    A null text is empty, so its only id is ``end_id``. Repeated rows each give
    their own pieces.
    """
    end = end_id.to_bytes(4, "little")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, ids in zip(frame["doc_id"], encoder(file).encode(list(frame["text"])),
                                   strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]) \
                .astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECES)


class _Counts:
    """How many pieces of each length are left, and the numbers already given out."""

    def __init__(self, counts: dict[int, int]) -> None:
        self.left = {k: n for k, n in counts.items() if n > 0}
        self.lengths = sorted(self.left)
        self.used = dict.fromkeys(self.left, 0)

    def take(self, length: int, n: int) -> int:
        first = self.used[length]
        self.used[length] += n
        self.left[length] -= n
        if not self.left[length]:
            del self.left[length]
            del self.lengths[bisect_left(self.lengths, length)]
        return first

    def largest(self, most: int, without: tuple[int, ...] = ()) -> int:
        """The largest length up to ``most``, leaving out single pieces; 0 if none fits."""
        k = bisect_right(self.lengths, most) - 1
        while k >= 0 and self.left[self.lengths[k]] <= without.count(self.lengths[k]):
            k -= 1
        return self.lengths[k] if k >= 0 else 0

    def smallest(self, above: int, n: int, without: tuple[int, ...]) -> list[int]:
        """The ``n`` smallest single pieces longer than ``above``, fewer if there are no more."""
        out, k = [], bisect_right(self.lengths, above)
        while k < len(self.lengths) and len(out) < n:
            length = self.lengths[k]
            out += [length] * min(n - len(out), self.left[length] - without.count(length))
            k += 1
        return out


def _dominating(counts: _Counts, length: int, capacity: int) -> tuple[int, ...] | None:
    """Partners of a piece that dominate all others it could share a sequence with."""
    room, own = capacity - length, (length,)
    best = counts.largest(room, own)
    if not best:
        return ()
    if best == room:
        return (best,)
    least = counts.smallest(0, 3, own)
    if len(least) < 2 or sum(least[:2]) > room:
        return (best,)  # never two partners, so the largest one
    if len(least) == 3 and sum(least) <= room:
        return None  # three or more partners are possible: undecided
    # Two partners at most. The largest with the largest beside it dominates if
    # no fitting pair has both of its pieces longer than the second.
    second = counts.largest(room - best, (length, best))
    longer = counts.smallest(second, 2, own)
    if len(longer) < 2 or sum(longer) > room:
        return (best, second) if second else (best,)
    return None


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """Rows of ``PLAN`` for so many pieces of each length.

    Its size and time depend on the number of different lengths, not of pieces.
    """
    left, plan, sequence = _Counts(counts), [], 0
    for length in sorted(left.lengths, reverse=True):
        while length in left.left:
            partners = _dominating(left, length, capacity)
            if partners is None:
                break
            members = (length, *partners)
            n = min(left.left[m] // members.count(m) for m in members)
            offset = 0
            for m in members:
                plan.append((m, left.take(m, n), n, sequence, 1, offset))
                offset += m
            sequence += n
    # Best fit: open sequences by free room, as (room, first sequence, number).
    rooms: list[tuple[int, int, int]] = []
    for length in sorted(left.lengths, reverse=True):
        n = left.left[length]
        while n:
            k = bisect_left(rooms, (length, -1, -1))
            if k < len(rooms):
                room, first, number = rooms.pop(k)
            else:
                each = capacity // length
                room, first, number = capacity, sequence, -(-n // each)
                sequence += number
            each = room // length  # the fullest sequence stays the best fit until it is full
            for fill in (each, n % each):
                whole = min(number, n // fill) if fill else 0
                if fill != each:
                    whole = min(whole, 1)
                if whole:
                    plan.append((length, left.take(length, whole * fill), whole * fill, first, fill,
                                 capacity - room))
                    if room > fill * length:
                        insort(rooms, (room - fill * length, first, whole))
                    first, number, n = first + whole, number - whole, n - whole * fill
                if not number or not n:
                    break
            if number:
                insort(rooms, (room, first, number))
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces.

    The driver sees one number per length. Pieces of one length are numbered
    inside groups of bounded size, and the groups' totals give each its start, so
    a very frequent length is never ordered in one task.
    """
    groups = F.lit(max(1, -(-pieces.count() // GROUP_ROWS)))
    keyed = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), groups))
    order = Window.partitionBy("_group", "length").orderBy("doc_id", "piece", "ids_crc32")
    numbered = stored(keyed.withColumn("_at", F.row_number().over(order) - 1), "pack-numbered")
    sums = numbered.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("length", "_group",
                         F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    totals = {r["length"]: r["n"] for r in
              numbered.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    ranges: dict[int, list[tuple[int, ...]]] = {}
    for row in sorted(packing_plan(totals, capacity)):
        ranges.setdefault(row[0], []).append(row[1:])
    # One row per length, at most ``capacity`` rows: safe to broadcast.
    plan = pieces.sparkSession.createDataFrame(
        list(ranges.items()), "length long, ranges array<struct<first:long,n:long,sequence:long,"
                              "each:long,offset:long>>")
    number = F.col("_at") + F.col("_before")
    placed = numbered.join(starts, ["length", "_group"]).withColumn("_number", number) \
        .join(F.broadcast(plan), "length") \
        .withColumn("_r", F.get(F.filter("ranges", lambda r: (r["first"] <= F.col("_number"))
                                         & (F.col("_number") < r["first"] + r["n"])), 0))
    at = F.col("_number") - F.col("_r.first")
    return placed.select(
        *pieces.columns,
        (F.col("_r.sequence") + F.floor(at / F.col("_r.each"))).cast("long").alias("sequence_id"),
        (F.col("_r.offset") + at % F.col("_r.each") * F.col("length")).cast("long").alias("offset"))


def pack_documents(docs: DataFrame, file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack documents of (doc_id, text)."""
    ship_package(docs.sparkSession)
    return pack(stored(token_pieces(docs, file, capacity), "pack-pieces"), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(TOKENIZER))
