"""Token ids of a corpus in compact binary files.

Ids are stored in blocks by patched frame of reference: a block's minimum is
subtracted, the differences are packed at the width that most of them fit, and
the few that do not are listed as exceptions. An index of block starts lets a
reader open any block alone.

File layout, all numbers little-endian:

    magic b"PFOR", then unsigned 64-bit: ids, documents, blocks
    per document: doc_id int64, null flag uint8, number of ids int64 (as columns)
    per block: start uint64 within the block area, then one closing start
    blocks: minimum uint32, exceptions uint16, width uint8, packed differences,
            exceptions' places uint16, their full differences uint32
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mortality_panel.llm.common import read_table, stored
from mortality_panel.llm.tokens import encoder, tokenizer_path
from mortality_panel.session import new_work_dir, ship_package

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
BLOCK = 1024  # ids per block
FIT = 90  # per cent of a block's differences that its width must hold
FILE_IDS = 16_000_000  # a file is closed after the document that reaches this
SUFFIX = ".pfor"
_HEAD = np.dtype([("low", "<u4"), ("exceptions", "<u2"), ("width", "u1")])
_AT_ONCE = 1024  # blocks unpacked together


def pack_blocks(ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Block starts (one more than blocks) and the packed blocks of some ids."""
    n = -(-len(ids) // BLOCK)
    parts, starts, at = [], [0], 0
    for first in range(0, n, _AT_ONCE):
        own = ids[first * BLOCK:(first + _AT_ONCE) * BLOCK].astype("<u4")
        rows = -(-len(own) // BLOCK)
        full = np.full(rows * BLOCK, own[-1], "<u4")
        full[:len(own)] = own
        full = full.reshape(rows, BLOCK)
        low = full.min(axis=1)
        rest = full - low[:, None]
        bits = np.frexp(rest.astype(np.float64))[1].astype(np.uint8)
        width = np.partition(bits, BLOCK * FIT // 100, axis=1)[:, BLOCK * FIT // 100]
        packed: list[bytes] = [b""] * rows
        for w in np.unique(width):
            chosen = np.flatnonzero(width == w)
            wide = np.unpackbits(rest[chosen].view(np.uint8).reshape(len(chosen), BLOCK, 4), axis=2,
                                 bitorder="little")[:, :, :w]
            for k, row in zip(chosen, np.packbits(wide.reshape(len(chosen), -1), axis=1,
                                                  bitorder="little"), strict=True):
                packed[k] = row.tobytes()
        for k in range(rows):
            places = np.flatnonzero(bits[k] > width[k])
            head = np.array([(low[k], len(places), width[k])], _HEAD).tobytes()
            block = head + packed[k] + places.astype("<u2").tobytes() + rest[k][places].tobytes()
            parts.append(block)
            at += len(block)
            starts.append(at)
    return np.array(starts, "<u8"), b"".join(parts)


def unpack_block(block: memoryview) -> np.ndarray:
    """The ids of one block (the last block of a file is filled up at its end)."""
    low, exceptions, width = np.frombuffer(block, _HEAD, 1)[0]
    at, size = _HEAD.itemsize, BLOCK * int(width) // 8
    wide = np.zeros((BLOCK, 32), np.uint8)
    if width:
        wide[:, :width] = np.unpackbits(np.frombuffer(block, np.uint8, size, at),
                                        bitorder="little").reshape(BLOCK, width)
    rest = np.packbits(wide, axis=1, bitorder="little").view("<u4")[:, 0]
    if exceptions:
        places = np.frombuffer(block, "<u2", exceptions, at + size)
        rest[places] = np.frombuffer(block, "<u4", exceptions, at + size + 2 * int(exceptions))
    return rest + low


def to_file(doc_ids: list[int | None], texts: list[bytes]) -> bytes:
    """The file of some documents, given their ids as unsigned 32-bit bytes."""
    ids = np.frombuffer(b"".join(texts), "<u4")
    starts, blocks = pack_blocks(ids)
    null = np.array([d is None for d in doc_ids], np.uint8)
    return b"".join([
        b"PFOR", np.array([len(ids), len(doc_ids), len(starts) - 1], "<u8").tobytes(),
        np.array([0 if d is None else d for d in doc_ids], "<i8").tobytes(), null.tobytes(),
        np.array([len(t) // 4 for t in texts], "<i8").tobytes(), starts.tobytes(), blocks])


def from_file(content: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, numbers of ids, and all ids of one file."""
    if content[:4] != b"PFOR":
        raise ValueError("not a token file")
    n_ids, n_docs, n_blocks = (int(x) for x in np.frombuffer(content, "<u8", 3, 4))
    at = 28
    doc_ids = np.frombuffer(content, "<i8", n_docs, at)
    null = np.frombuffer(content, np.uint8, n_docs, at + 8 * n_docs)
    lengths = np.frombuffer(content, "<i8", n_docs, at + 9 * n_docs)
    at += 17 * n_docs
    starts = np.frombuffer(content, "<u8", n_blocks + 1, at).astype(np.int64)
    area = memoryview(content)[at + 8 * (n_blocks + 1):]
    ids = np.empty(n_blocks * BLOCK, "<u4")
    for k in range(n_blocks):
        ids[k * BLOCK:(k + 1) * BLOCK] = unpack_block(area[starts[k]:starts[k + 1]])
    return [None if x else int(d) for d, x in zip(doc_ids, null, strict=True)], lengths, ids[:n_ids]


def write_files(docs: DataFrame, folder: str, file: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of (doc_id, text) to ``folder`` in ascending doc_id order, null first.

    Documents are range-partitioned by doc_id, so files sort by name as their
    documents do. A file appears under its name only when complete, and a
    repeated task writes the same content again. A null text has only the end
    id. Returns one row per file: ``name`` and ``n_ids``.
    """
    folder = folder.replace("file:///", "/").replace("file:/", "/")
    end = end_id.to_bytes(4, "little")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        names, counts = [], []
        doc_ids: list[int | None] = []
        texts: list[bytes] = []

        def close() -> None:
            name = f"part-{task.partitionId():07d}-{len(names):05d}{SUFFIX}"
            unfinished = f"{root}/_{name}-{task.taskAttemptId()}"
            store.create_dir(root, recursive=True)
            with store.open_output_stream(unfinished) as out:
                out.write(to_file(doc_ids, texts))
            store.move(unfinished, f"{root}/{name}")
            names.append(name)
            counts.append(sum(map(len, texts)) // 4)
            doc_ids.clear()
            texts.clear()

        size = 0
        for frame in frames:
            known = frame["doc_id"].notna()
            for start in range(0, len(frame), 500):
                part = frame.iloc[start:start + 500]
                for doc_id, ok, ids in zip(part["doc_id"], known[start:start + 500],
                                           encoder(file).encode(list(part["text"])), strict=True):
                    doc_ids.append(int(doc_id) if ok else None)
                    texts.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= FILE_IDS:
                        close()
                        size = 0
        if doc_ids:
            close()
        yield pd.DataFrame({"name": names, "n_ids": counts}).astype({"name": object, "n_ids": int})

    # The text's hash spreads rows that share a doc_id over several partitions.
    key = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*key) \
        .sortWithinPartitions(*key)
    return stored(ordered.mapInPandas(write, "name string, n_ids long"), "token-file-list")


def read_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Per document of the files: ``start`` among all ids, ``n_tokens`` and ``ids_crc32``.

    ``files`` is the list that ``write_files`` returned, one row per file.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, content in zip(frame["path"], frame["content"], strict=True):
                doc_ids, lengths, ids = from_file(content)
                ends = np.cumsum(lengths)
                raw = memoryview(ids.tobytes())
                yield pd.DataFrame({
                    "name": path.rsplit("/", 1)[-1], "doc_id": pd.array(doc_ids, "Int64"),
                    "inside": ends - lengths, "n_tokens": lengths,
                    "ids_crc32": [crc32(raw[4 * (e - n):4 * e])
                                  for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]})

    found = spark.read.format("binaryFile").schema(
        "path string, modificationTime timestamp, length long, content binary") \
        .option("pathGlobFilter", f"part-*{SUFFIX}").load(folder).select("path", "content") \
        .mapInPandas(read, "name string, doc_id long, inside long, n_tokens long, ids_crc32 long")
    before = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("name", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    return found.join(starts, "name").select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, and describe what the files hold."""
    ship_package(spark)
    folder = new_work_dir(spark, "tokens")
    files = write_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_path(TOKENIZER))
    if files.isEmpty():
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    return read_files(spark, folder, files)
