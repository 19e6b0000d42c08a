"""Token ids of a corpus in wavelet matrix files.

Documents are range-partitioned by id, encoded, and written as shards of
consecutive documents. A shard stores its ids as sixteen bit planes, the
highest bit first; behind each plane the ids are reordered, zeros before ones,
so that rank and select on the planes give token access, counts and the places
of a token without unpacking the shard. A task writes its shards to one
compressed Parquet file, which any file system that Spark knows can hold.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from steerage.llm.byte_bpe import SPLIT_PATTERN
from steerage.llm.chunks import Memo
from steerage.llm.tables import corpus_table, file_bytes, fresh_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
BITS = 16
#: Ids after which a shard is closed; a longer document has a shard of its own size.
SHARD_TOKENS = 1 << 18
#: Bits between two stored ranks.
RANK_STEP = 4096

SHARD_SCHEMA = (
    "shard long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "zeros array<long>, planes array<binary>, ranks array<binary>"
)


@dataclass
class WaveletMatrix:
    """Bit planes of a sequence of ids below 2**16."""

    size: int
    zeros: list[int]
    planes: list[bytes]
    ranks: list[bytes]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """The planes of ``ids`` (unsigned 16-bit)."""
        zeros, planes, ranks = [], [], []
        for level in range(BITS - 1, -1, -1):
            ones = (ids & np.uint16(1 << level)) != 0
            packed = np.packbits(ones)
            planes.append(packed.tobytes())
            steps = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), RANK_STEP // 8), dtype=np.int64) if len(packed) else np.zeros(0, np.int64)
            ranks.append((np.cumsum(steps) - steps).astype("<i8").tobytes())
            low, high = ids.take(np.flatnonzero(~ones)), ids.take(np.flatnonzero(ones))
            zeros.append(len(low))
            ids = np.concatenate([low, high])
        return cls(len(ids), zeros, planes, ranks)

    def _ones(self, level: int, at: int) -> int:
        """Set bits of a plane before position ``at``."""
        block = at // RANK_STEP
        first = block * (RANK_STEP // 8)
        known = int(np.frombuffer(self.ranks[level], "<i8")[block]) if first < len(self.planes[level]) else None
        if known is None:
            return self.size - self.zeros[level]
        part = np.frombuffer(self.planes[level], np.uint8)[first : at // 8 + 1]
        return known + int(np.unpackbits(part)[: at - 8 * first].sum())

    def _bit(self, level: int, at: int) -> int:
        return self.planes[level][at // 8] >> (7 - at % 8) & 1

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level in range(BITS):
            bit, ones = self._bit(level, at), self._ones(level, at)
            value = value << 1 | bit
            at = self.zeros[level] + ones if bit else at - ones
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` stand behind the last plane."""
        low, high = 0, end
        for level in range(BITS):
            ones_low, ones_high = self._ones(level, low), self._ones(level, high)
            if token >> (BITS - 1 - level) & 1:
                low, high = self.zeros[level] + ones_low, self.zeros[level] + ones_high
            else:
                low, high = low - ones_low, high - ones_high
        return low, high

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` stands before ``end`` (default: in all)."""
        low, high = self._range(token, self.size if end is None else end)
        return high - low

    def select(self, token: int, nth: int) -> int:
        """The position of the ``nth`` occurrence (from 0) of ``token``."""
        low, high = self._range(token, self.size)
        if not 0 <= nth < high - low:
            raise IndexError(f"token {token} has {high - low} occurrences")
        at = low + nth
        for level in range(BITS - 1, -1, -1):
            bit = token >> (BITS - 1 - level) & 1
            at = self._select_bit(level, bit, at - self.zeros[level] * bit)
        return at

    def _select_bit(self, level: int, bit: int, nth: int) -> int:
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            ones = self._ones(level, middle + 1)
            if (ones if bit else middle + 1 - ones) > nth:
                high = middle
            else:
                low = middle + 1
        return low

    def tokens(self) -> np.ndarray:
        """All ids in order, put back plane by plane."""
        ids = np.zeros(self.size, dtype=np.uint16)
        for level in range(BITS - 1, -1, -1):
            ones = np.unpackbits(np.frombuffer(self.planes[level], np.uint8), count=self.size).view(bool)
            back = np.empty_like(ids)
            back[np.flatnonzero(~ones)] = ids[: self.zeros[level]]
            back[np.flatnonzero(ones)] = ids[self.zeros[level] :] | np.uint16(1 << (BITS - 1 - level))
            ids = back
        return ids


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies spell each byte: printable Latin-1 characters
    stand for themselves, the others for the letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [value for value in range(256) if value not in plain]
    return {value: chr(value) for value in plain} | {value: chr(0x100 + at) for at, value in enumerate(others)}


_memos: dict[str, Memo] = {}


def _memo(tokenizer_json: str) -> Memo:
    """One tokenizer model per Python worker, with the ids of words it has met.
    Special tokens' strings in a text are ordinary text."""
    if tokenizer_json not in _memos:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        if tokenizer.get_vocab_size() > 1 << BITS:
            raise ValueError(f"ids must fit {BITS} bits")
        tokenize, letters = tokenizer.model.tokenize, _byte_letters()

        def encode_one(token: str) -> bytes:
            if token.isascii() and token.isprintable():
                spelled = token.replace(" ", letters[0x20])
            else:
                spelled = token.encode().decode("latin-1").translate(letters)
            return array("H", [found.id for found in tokenize(spelled)]).tobytes()

        _memos.clear()
        _memos[tokenizer_json] = Memo(regex.compile(SPLIT_PATTERN).findall, encode_one)
    return _memos[tokenizer_json]


def write_shards(docs: DataFrame, tokenizer_path: str, folder: str) -> None:
    """Encode every text, end each document with id 0, and write wavelet
    matrix shards in ascending doc_id order to the new folder ``folder``.

    A null text is an empty one and holds the end id alone. Rows without a
    doc_id come first. Repeated ids are kept as documents of their own."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(file_bytes(spark, tokenizer_path).decode())
    end = np.array([END_ID], dtype="<u2").tobytes()

    def shard(number: int, ids: list[int], parts: list[bytes]) -> pa.RecordBatch:
        matrix = WaveletMatrix.build(np.frombuffer(b"".join(parts), dtype="<u2"))
        row = {
            "shard": number, "n_tokens": matrix.size, "doc_ids": ids, "doc_tokens": [len(part) // 2 for part in parts],
            "zeros": matrix.zeros, "planes": matrix.planes, "ranks": matrix.ranks,
        }
        return pa.RecordBatch.from_pylist([row], schema=_arrow_schema())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _memo(shared.value)
        number = TaskContext.get().partitionId() << 32
        ids: list[int] = []
        parts: list[bytes] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                part = memo.encode(text.as_py() or "") + end
                if parts and held + len(part) // 2 > SHARD_TOKENS:
                    yield shard(number, ids, parts)
                    number, ids, parts, held = number + 1, [], [], 0
                ids.append(doc_id)
                parts.append(part)
                held += len(part) // 2
        if parts:
            yield shard(number, ids, parts)

    ordered = docs.selectExpr("CAST(doc_id AS LONG) doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SHARD_SCHEMA).write.option("compression", "zstd").option("parquet.block.size", 16 << 20).parquet(folder)


def _arrow_schema() -> pa.Schema:
    longs, binaries = pa.list_(pa.int64()), pa.list_(pa.binary())
    return pa.schema([
        ("shard", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", longs), ("doc_tokens", longs),
        ("zeros", longs), ("planes", binaries), ("ranks", binaries),
    ])


def matrix_of(row) -> WaveletMatrix:
    """The matrix held by one row of a shard file."""
    return WaveletMatrix(row["n_tokens"], list(row["zeros"]), list(row["planes"]), list(row["ranks"]))


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document from shard files: doc_id, start (ids of all
    documents before it), n_tokens and ids_crc32 (of the ids as little-endian
    unsigned 32-bit integers)."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(at, 1).to_pylist()[0] for at in range(batch.num_rows)):
                wide = matrix_of(row).tokens().astype("<u4")
                ends = np.cumsum(np.array(row["doc_tokens"], dtype=np.int64))
                starts = ends - row["doc_tokens"]
                sums = [zlib.crc32(wide[start:stop]) for start, stop in zip(starts, ends, strict=True)]
                columns = [row["doc_ids"], [row["shard"]] * len(sums), starts, row["doc_tokens"], sums]
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names=["doc_id", "shard", "inner", "n_tokens", "ids_crc32"])

    documents = shards.mapInArrow(run, "doc_id long, shard long, inner long, n_tokens long, ids_crc32 long")
    # Shards are numbered within the task that wrote them: tasks are added up
    # first, so no window holds more than one task's shards or one row per task.
    writer = F.shiftright("shard", 32).alias("writer")
    earlier = lambda window: F.coalesce(F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = shards.select("shard", writer, "n_tokens")
    writers = sizes.groupBy("writer").agg(F.sum("n_tokens").alias("n_tokens")).select("writer", earlier(Window.orderBy("writer")).alias("before"))
    inner = sizes.select("shard", "writer", earlier(Window.partitionBy("writer").orderBy("shard")).alias("within"))
    bases = inner.join(writers, "writer").select("shard", (F.col("before") + F.col("within")).alias("base"))
    return documents.join(bases, "shard").select("doc_id", (F.col("base") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")


def tokens_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every document's token ids as wavelet matrix files and report each
    document from the files."""
    folder = fresh_dir(spark, "tokens")
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_shards(corpus_table(spark, base_dir, "documents"), path, folder)
    return read_shards(spark, folder)
