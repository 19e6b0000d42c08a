"""Byte-level BPE encoding and decoding with a two-tier lookup.

A pre-token that is itself in the vocabulary is resolved by a minimal perfect
hash: one probe and one comparison. Any other pre-token is merged from its
bytes with a heap of candidate pairs over a linked list. Encoding runs inside
Spark tasks, one text at a time; the vocabulary is read once by the driver and
sent to the executors as a broadcast of fixed size.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession

from steerage.llm.chunks import Memo
from steerage.llm.tables import corpus_table, file_bytes

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: How the vocabulary splits a text into pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RESULT = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def load_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """Token bytes by id from a rank file (base64 bytes and rank per line)."""
    pairs = (line.split() for line in file_bytes(spark, path).splitlines() if line)
    table = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(table) != list(range(len(table))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [table[rank] for rank in range(len(table))]


class PerfectHash:
    """Minimal perfect hash from the vocabulary's byte strings to their ids.

    Keys fall into small buckets by one part of their hash; each bucket gets
    the first displacement that sends all of its keys to free slots, and a key
    alone in its bucket gets any slot still free. There are exactly as many
    slots as keys."""

    def __init__(self, tokens: list[bytes]):
        size = len(tokens)
        buckets: list[list[tuple[int, int]]] = [[] for _ in range(size // 2 + 1)]
        for rank, token in enumerate(tokens):
            value = xxhash.xxh3_64_intdigest(token)
            buckets[value % len(buckets)].append((value >> 32, rank))
        self.tokens = tokens
        self.slots = [-1] * size
        self.shifts = [0] * len(buckets)
        order = sorted((bucket for bucket in range(len(buckets)) if buckets[bucket]), key=lambda bucket: -len(buckets[bucket]))
        free = None
        for bucket in order:
            members, shift = buckets[bucket], 0
            if len(members) == 1:
                free = free or [slot for slot in range(size) if self.slots[slot] < 0]
                slot = free.pop()
                self.slots[slot], self.shifts[bucket] = members[0][1], -slot - 1
                continue
            while True:
                places = {self._place(high, shift) for high, _ in members}
                if len(places) == len(members) and all(self.slots[place] < 0 for place in places):
                    break
                shift += 1
            for high, rank in members:
                self.slots[self._place(high, shift)] = rank
            self.shifts[bucket] = shift

    def _place(self, high: int, shift: int) -> int:
        if shift < 0:
            return -shift - 1
        return ((high ^ (shift * 0x9E3779B1)) * 0x85EBCA6B + shift >> 7) % len(self.slots)

    def find(self, token: bytes) -> int:
        """The id of ``token``, or -1 if the vocabulary doesn't hold it."""
        value = xxhash.xxh3_64_intdigest(token)
        rank = self.slots[self._place(value >> 32, self.shifts[value % len(self.shifts)])]
        return rank if self.tokens[rank] == token else -1


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, whole: PerfectHash, pattern: str = SPLIT_PATTERN):
        self.whole = whole
        self.tokens = tokens = whole.tokens
        # Merges look up pairs of ids, so that no byte strings are joined.
        self.bytes_to_id = [self.whole.find(bytes([value])) for value in range(256)]
        if min(self.bytes_to_id) < 0:
            raise ValueError("the vocabulary must hold every single byte")
        self.merged: dict[tuple[int, int], int] = {}
        lengths = np.array([len(token) for token in tokens], dtype=np.int64)
        self.lengths, self.offsets = lengths, np.cumsum(lengths) - lengths
        self.blob = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.memo = Memo(regex.compile(pattern).findall, self._encode_token)

    def _pair(self, left: int, right: int) -> int:
        """The id of two joined tokens, or -1."""
        found = self.merged.get((left, right))
        if found is None:
            found = self.whole.find(self.tokens[left] + self.tokens[right])
            if len(self.merged) >= 1_000_000:
                self.merged.clear()
            self.merged[left, right] = found
        return found

    def merge(self, piece: bytes) -> list[int]:
        """Merge a pre-token's bytes, lowest rank first and leftmost on ties."""
        ids = [self.bytes_to_id[value] for value in piece]
        size = len(ids)
        after = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        pair = self._pair
        heap = [(rank, at) for at in range(size - 1) if (rank := pair(ids[at], ids[at + 1])) >= 0]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            right = after[at]
            # An entry is stale once either side was merged into something else.
            if ids[at] < 0 or right >= size or pair(ids[at], ids[right]) != rank:
                continue
            ids[at], ids[right] = rank, -1
            after[at] = follower = after[right]
            if follower < size:
                before[follower] = at
                if (new := pair(rank, ids[follower])) >= 0:
                    heapq.heappush(heap, (new, at))
            if (leader := before[at]) >= 0 and (new := pair(ids[leader], rank)) >= 0:
                heapq.heappush(heap, (new, leader))
        return [value for value in ids if value >= 0]

    def _encode_token(self, token: str) -> bytes:
        raw = token.encode()
        rank = self.whole.find(raw)
        return array("I", [rank] if rank >= 0 else self.merge(raw)).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without special tokens."""
        return np.frombuffer(self.memo.encode(text), dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return self.blob[np.repeat(self.offsets[ids] - ends + sizes, sizes) + np.arange(total)].tobytes()


_ready: dict[str, ByteBpe] = {}


def _coder(key: str, whole: PerfectHash) -> ByteBpe:
    """One coder per Python worker, kept from task to task."""
    if key not in _ready:
        _ready.clear()
        _ready[key] = ByteBpe(whole)
    return _ready[key]


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns doc_id, n_tokens, and SHA-256 sums of the ids (little-endian
    unsigned 32-bit) and of the decoded bytes. A null text counts as empty and
    has no tokens. One row comes back per input row, repeated rows included."""
    spark = docs.sparkSession
    tokens = load_ranks(spark, ranks_path)
    key = hashlib.sha256(b"\n".join(tokens)).hexdigest()
    shared = spark.sparkContext.broadcast(PerfectHash(tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(key, shared.value)
        for batch in batches:
            counts, ids_sums, text_sums = [], [], []
            for text in batch.column(1):
                ids = coder.encode(text.as_py() or "")
                counts.append(len(ids))
                ids_sums.append(hashlib.sha256(ids).hexdigest())
                text_sums.append(hashlib.sha256(coder.decode(ids)).hexdigest())
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sums, pa.string()), pa.array(text_sums, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.selectExpr("CAST(doc_id AS LONG) doc_id", "text").mapInArrow(run, RESULT)


def encode_and_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, with the decoded text's check sum."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return encode_documents(corpus_table(spark, base_dir, "documents"), path)
