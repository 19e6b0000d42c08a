"""Remove passages that stand earlier in the corpus, word by word.

Level-wise doubling: a window can only repeat if the windows inside it repeat.
So windows of half the length are counted first, and only those that occur more
than once are extended to the full length. Of the half-length windows inside a
full one, the one with the smallest hash speaks for it. Equal windows choose
equal speakers, so about one window in six is counted and no repeat is missed.

Both levels are plain aggregates on a window's hash with map-side combining: a
passage that a third of all documents share costs one row per task. What comes
back to a document is the list of its own windows that are unique (first level)
or stand in it first (second level). A window is removed only if both of its
64-bit hashes were met before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.llm.tables import corpus_table
from steerage.llm.textarrays import Words, find_words, inside_texts, joined_words, mix, small_batches, spaced_words, window_hashes

#: Consecutive words that must repeat before any of them is removed.
WINDOW_WORDS = 20


def _in_text(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """One key for a hash within one text of the batch."""
    return mix(hashes + (texts.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def _listed(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """The keys of all hashes that a list column holds for each text."""
    lists = batch.column(column)
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return _in_text(values, np.repeat(np.arange(len(sizes)), sizes))


class _Windows:
    """The full-length windows of a batch and the half-length windows that
    speak for them."""

    def __init__(self, words: Words, length: int):
        half = length // 2
        short = window_hashes(words.hashes, half)
        inside = inside_texts(words.borders, length)
        count = len(inside)
        best, speaker = short[:count].copy(), np.arange(count, dtype=np.int32)
        for step in range(1, length - half + 1):
            other = short[step : step + count]
            less = other < best
            np.copyto(best, other, where=less)
            np.copyto(speaker, np.arange(step, step + count, dtype=np.int32), where=less)
        texts = words.text_of()
        self.starts = np.flatnonzero(inside)
        self.speaker = speaker[self.starts]
        chosen = np.zeros(len(words.hashes), dtype=bool)
        chosen[self.speaker] = True
        self.speakers = np.flatnonzero(chosen)
        self.speaker_hashes = short[self.speakers]
        self.speaker_texts = texts[self.speakers]
        self.words, self.length, self.texts = words, length, texts

    def repeated(self, unique: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, hash and text of the windows whose speaker isn't in ``unique``."""
        known = np.isin(_in_text(self.speaker_hashes, self.speaker_texts), unique)
        open_speaker = np.zeros(len(self.words.hashes), dtype=bool)
        open_speaker[self.speakers[~known]] = True
        starts = self.starts[open_speaker[self.speaker]]
        return starts, window_hashes(self.words.hashes, self.length)[starts], self.texts[starts]


def _rows(batch: pa.RecordBatch, hashes: np.ndarray, texts: np.ndarray) -> pa.RecordBatch:
    """One row per hash and text, with how often the text holds it."""
    _, first, times = np.unique(_in_text(hashes, texts), return_index=True, return_counts=True)
    key = batch.column("key").take(pa.array(texts[first]))
    return pa.RecordBatch.from_arrays([pa.array(hashes[first].view(np.int64)), key, pa.array(times)], names=["hash", "key", "times"])


def _mapped(docs: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(work, small_batches(batches))

    return docs.mapInArrow(run, schema)


def remove_repeats(docs: DataFrame, length: int = WINDOW_WORDS, spacing: bool = False) -> DataFrame:
    """Remove each word covered by a window of ``length`` words that also starts
    earlier: in a smaller doc_id, or before it in the same document.

    Returns doc_id, n_words, n_removed and kept: the words left, joined by one
    space or, with ``spacing``, with the line ends, indents and other white space
    that stood before each of them. Words are what stands between spaces, tabs and line ends. A null or
    empty text has no words. A null doc_id counts as the smallest. Rows that
    share a doc_id count as one document whose rows don't repeat each other.
    Other columns play no part."""
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text")

    def half_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = _Windows(find_words(batch.column("text")), length)
        return _rows(batch, found.speaker_hashes, found.speaker_texts)

    def full_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, hashes, texts = _Windows(find_words(batch.column("text")), length).repeated(_listed(batch, "unique"))
        return _rows(batch, hashes, texts)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(batch.column("text"))
        starts, hashes, texts = _Windows(words, length).repeated(_listed(batch, "unique"))
        keys = _in_text(hashes, texts)
        _, first = np.unique(keys, return_index=True)
        repeats = np.ones(len(keys), dtype=bool)
        repeats[first[np.isin(keys[first], _listed(batch, "firsts"))]] = False
        edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        np.add.at(edges, starts[repeats], 1)
        np.add.at(edges, starts[repeats] + length, -1)
        keep = np.cumsum(edges[:-1]) == 0
        kept = np.concatenate([[0], np.cumsum(keep)])[words.borders]
        sizes = np.diff(words.borders)
        left = spaced_words(words, batch.column("text"), keep) if spacing else joined_words(words, keep)
        columns = [batch.column("doc_id"), pa.array(sizes), pa.array(sizes - np.diff(kept)), left]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "kept"])

    rows = "hash long, key long, times long"
    halves = _mapped(docs.select("key", "text"), half_windows, rows).groupBy("hash").agg(F.min("key").alias("key"), F.sum("times").alias("times"))
    unique = halves.where("times = 1").groupBy("key").agg(F.collect_list("hash").alias("unique"))
    open_docs = docs.join(unique, "key", "left")
    firsts = _mapped(open_docs, full_windows, rows).groupBy("hash").agg(F.min("key").alias("key")).groupBy("key").agg(F.collect_list("hash").alias("firsts"))
    return _mapped(open_docs.join(firsts, "key", "left"), cut, "doc_id long, n_words long, n_removed long, kept string")


def substring_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's word count, removed words and the digest of what is left."""
    result = remove_repeats(corpus_table(spark, base_dir, "documents"))
    return result.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
