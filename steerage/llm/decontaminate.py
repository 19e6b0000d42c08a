"""Find benchmark questions in documents, also with new names and numbers.

Texts are canonicalised into templates: numbers, names and units become typed
placeholders. Windows of template words are hash-joined with the benchmark's,
and so are windows of the words themselves: they find copies that are mostly
names and numbers. An item shorter than a window is one window as a whole.
Windows of one document and one item that follow each other form a piece, and
its slots are then checked for consistency: a name or number of the question
must stand for the same name or number wherever it returns. Word-for-word copies
need no such check. Pieces that lie close together add up to a passage, so added or dropped words don't hide a copy.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.llm.tables import corpus_table, whole_groups, written
from steerage.llm.textarrays import find_words, inside_texts, lowered, mix, small_batches, window_hashes

#: Words in a window, and how many of them must be words of the text itself for
#: its names, numbers and units to be exchangeable.
WINDOW_WORDS, PLAIN_WORDS = 8, 4
#: Share of an item's words, or number of its words, that make a leak.
LEAK_SHARE, LEAK_WORDS = 0.6, 20
#: An item shorter than a window is no evidence if the corpus would hold it this
#: often with its words in random order, like "Yes" or "And then".
BY_CHANCE = 0.5
#: From this many items on, a window that they share, like one of a common
#: instruction, no longer brings documents and items together by itself.
SHARED_ITEMS = 8
#: Benchmark windows that are sent to every task at once (8 bytes each).
SENT_WINDOWS = 2_000_000
UNITS = """percent dollars dollar euros euro cents pounds kg km cm mm g m l ml miles mile metres meters feet inches
hours hour minutes minute seconds days day weeks years stunden minuten jahre heures minutes années horas minutos años""".split()

_BREAKS = np.array([value < 0x80 and not chr(value).isalnum() for value in range(256)])
_DIGIT = np.array([0x30 <= value <= 0x39 for value in range(256)])
#: What a sentence ends with; the capital behind it makes no name.
_STOP = np.array([chr(value) in ".!?:\n\"" for value in range(256)])
_NUMBER, _NAME, _UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
_UNIT_HASHES = np.unique(find_words(pa.array([" ".join(UNITS)]), _BREAKS, lower=True).hashes)


def _whole_numbers(data: np.ndarray) -> np.ndarray:
    """Bytes with points and commas inside numbers made digits: 3,500 is one number."""
    digit = _DIGIT[data]
    inner = np.zeros(len(data), dtype=bool)
    inner[1:-1] = ((data[1:-1] == 0x2C) | (data[1:-1] == 0x2E)) & digit[:-2] & digit[2:]
    return np.where(inner, np.uint8(0x30), data)


def templates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template words of a batch, the hashes of the words themselves, and the
    word numbers at which each text begins."""
    words = find_words(texts, _BREAKS, lower=True, change=_whole_numbers)
    data, starts, ends = words.data, words.starts, words.ends
    small = lowered(data) != data
    sums = np.concatenate([np.zeros((3, 1), np.int64), np.cumsum([_DIGIT[data], small, _STOP[data]], axis=1)], axis=1)
    number = sums[0, ends] > sums[0, starts]
    # A capital's second byte is the changed one outside ASCII.
    lead = np.minimum(starts + 2, ends)
    first_capital = sums[1, lead] > sums[1, starts]
    single = sums[1, ends] - sums[1, starts] == 1
    before = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    opening = sums[2, starts] > sums[2, before]
    opening[words.borders[:-1][np.diff(words.borders) > 0]] = True
    name = first_capital & single & ~opening & ~number
    after_number = np.concatenate([[False], number[:-1]]) if len(number) else number
    unit = after_number & np.isin(words.hashes, _UNIT_HASHES)
    return np.select([number, name, unit], [_NUMBER, _NAME, _UNIT], words.hashes), words.hashes, words.borders


def _windows(batch: pa.RecordBatch, lengths: list[int] | None = None, wanted: np.ndarray | None = None) -> pa.RecordBatch:
    """Windows of each text with their words and the kinds of these (0 for a
    word of the text itself): those of the given lengths whose hash is in
    ``wanted``, or else all that an item is known by."""
    words, values, borders = templates(batch.column("text"))
    sizes = np.diff(borders)
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    slots = words <= _UNIT
    filled = np.concatenate([[0], np.cumsum(slots)])
    kinds = np.where(slots, words, 0).astype(np.int64)
    parts = []
    for length in lengths or range(1, WINDOW_WORDS + 1):
        inside = inside_texts(borders, length)
        count = len(inside)
        if lengths is None and length < WINDOW_WORDS:
            inside &= sizes[text_of[:count]] == length
        n_slots = filled[length:][:count] - filled[:count]
        open_slots = length - n_slots >= PLAIN_WORDS
        # Without slots both hashes are the same, so one is enough.
        for row, use in ((words, inside & open_slots), (values, inside & ~(open_slots & (n_slots == 0)))):
            at = np.flatnonzero(use)
            hashes = window_hashes(row, length)[at]
            if wanted is not None:
                known = wanted[np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)] == hashes
                at, hashes = at[known], hashes[known]
            if row is values and length < WINDOW_WORDS:
                # One copy of a whole short item tells as much as many.
                _, first = np.unique(mix(hashes + text_of[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
                at, hashes = at[first], hashes[first]
            places = (at[:, None] + np.arange(length)).ravel()
            ends = np.arange(len(at) + 1, dtype=np.int32) * length
            lists = [pa.ListArray.from_arrays(ends, flat[places]) for flat in (values.view(np.int64), kinds)]
            texts = text_of[at]
            columns = [batch.column(0).take(pa.array(texts)), pa.array(hashes.view(np.int64)), pa.array(at - borders[texts]), pa.array(sizes[texts]), *lists]
            parts.append(pa.RecordBatch.from_arrays(columns, names=["id", "hash", "at", "n_words", "words", "kinds"]))
    return pa.concat_batches(parts)


_SCHEMA = "id long, hash long, at long, n_words long, words array<long>, kinds array<long>"


def _slots(window: tuple) -> list[tuple]:
    """What stands for each slot: (kind, the item's value, the document's)."""
    return [slot for slot in zip(window[4], window[2], window[3], strict=True) if slot[0]]


class _Piece:
    """Matching windows that follow each other without a gap."""

    def __init__(self, windows: list[tuple]):
        self.start, self.end = windows[0][1], windows[-1][1] + len(windows[-1][2])
        self.shift = windows[0][0]
        self.size = self.end - self.start
        slots = {slot for window in windows for slot in _slots(window)}
        self.changed = any(old != new for _, old, new in slots)
        #: What must be consistent. A word-for-word copy always counts.
        self.slots = slots if self.changed else set()

    def follows(self, other: _Piece) -> bool:
        """Whether it stands behind ``other`` in the item and in the document."""
        return self.start > other.start and self.end > other.end and self.start + self.shift > other.start + other.shift and self.end + self.shift > other.end + other.shift


def _consistent(slots: set[tuple]) -> bool:
    """Whether each value stands for one other value, and no two names for the same."""
    names = [slot for slot in slots if slot[0] == _NAME]
    return len({slot[:2] for slot in slots}) == len(slots) and len({new for _, _, new in names}) == len(names)


def _runs(windows: list[tuple]) -> list[list[tuple]]:
    """Windows sorted by shift and place in the item, parted at gaps."""
    runs: list[list[tuple]] = []
    for window in windows:
        if runs and runs[-1][-1][0] == window[0] and window[1] <= runs[-1][-1][1] + len(window[2]):
            runs[-1].append(window)
        else:
            runs.append([window])
    return runs


def _usual_numbers(run: list[tuple]) -> list[tuple]:
    """The windows in which each number stands for the one it mostly stands for."""
    usual: dict[int, int] = {}
    for (_, old, new), _ in Counter(slot for window in run for slot in _slots(window) if slot[0] == _NUMBER).most_common():
        usual.setdefault(old, new)
    return [window for window in run if all(kind != _NUMBER or usual[old] == new for kind, old, new in _slots(window))]


def _pieces(windows: list[tuple]) -> list[_Piece]:
    """Word-for-word pieces, and consistent ones with other names, numbers or units."""
    copied = [_Piece(run) for run in _runs([window for window in windows if window[2] == window[3]])]
    others = [_Piece(part) for run in _runs(windows) for part in _runs(_usual_numbers(run))]
    return copied + [piece for piece in others if piece.changed and _consistent(piece.slots)]


def _passage(windows: list[tuple], item_words: int) -> tuple[int, bool]:
    """The most item words that one passage covers, and whether it is unchanged.

    A passage grows from each piece by those before and behind it that keep its
    slots consistent. No more words may be added or dropped between two pieces
    than the passage covers already, nor in all than the item has."""
    pieces = sorted(_pieces(windows), key=lambda piece: (-piece.size, piece.changed))
    best = (0, False)
    for first in pieces:
        chosen, slots, covered = [first], first.slots, set(range(first.start, first.end))
        for piece in pieces:
            apart = [abs(piece.shift - other.shift) for other in chosen]
            if min(apart) <= len(covered) and max(apart) <= item_words and all(piece.follows(other) or other.follows(piece) for other in chosen) and _consistent(slots | piece.slots):
                chosen.append(piece)
                slots = slots | piece.slots
                covered.update(range(piece.start, piece.end))
        best = max(best, (len(covered), not any(piece.changed for piece in chosen)))
        if best == (item_words, True):
            break
    return best


def _judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The leaks among matching windows, which come sorted by stretch."""
    keys = ["id", "item_id", "stretch"]
    for frame in whole_groups(batches, keys):
        leaks = []
        for (doc, item, _), group in frame.groupby(keys, sort=False):
            item_words = int(group["item_words"].iloc[0])
            columns = [group[name] for name in ("shift", "item_at", "item_values", "words", "kinds")]
            windows = {(shift, at): (shift, at, old.tolist(), new.tolist(), kinds.tolist()) for shift, at, old, new, kinds in zip(*columns, strict=True)}
            matched, same = _passage([windows[key] for key in sorted(windows)], item_words)
            if matched >= LEAK_WORDS or matched >= LEAK_SHARE * item_words:
                leaks.append((doc, item, matched, same))
        yield pd.DataFrame(leaks, columns=["id", "item_id", "matched", "same"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each batch holds a word; the count for 0 is that of all its words."""
    for batch in small_batches(batches):
        hashes, counts = np.unique(find_words(batch.column("text"), _BREAKS, lower=True, change=_whole_numbers).hashes, return_counts=True)
        columns = [np.append(hashes.view(np.int64), 0), np.append(counts, counts.sum())]
        yield pa.RecordBatch.from_arrays([pa.array(column.astype(np.int64)) for column in columns], names=["word", "times"])


def _without_common_items(known: DataFrame, texts: DataFrame) -> DataFrame:
    """Benchmark windows without those of short items that texts hold by chance."""
    short = known.where(F.col("n_words") < WINDOW_WORDS).dropDuplicates(["id"]).select("id", "n_words", F.explode("words").alias("word"))
    if short.isEmpty():
        return known
    asked = short.select("word").unionAll(known.sparkSession.range(1).toDF("word")).distinct()
    counts = written(texts.select("text").mapInArrow(_word_counts, "word long, times long").join(asked, "word").groupBy("word").agg(F.sum("times").alias("times")), "word-counts")
    total = counts.where("word = 0").head()
    if total is None or not total["times"]:
        return known
    # The number of words times the share of each of the item's words.
    expected = F.exp(F.sum(F.log(F.coalesce("times", F.lit(1)) / total["times"]))) * total["times"]
    common = short.join(counts, "word", "left").groupBy("id").agg(expected.alias("expected")).where(F.col("expected") >= BY_CHANCE)
    return written(known.join(common.select("id"), "id", "left_anti").select(known.columns), "rare-benchmark-windows")


def _shared_windows(known: DataFrame) -> DataFrame:
    """(hash, item_id) of windows that an item shares with many others and that
    cover too few of its words for a leak, so that another must match as well.
    Items that consist of shared windows have none here."""
    shared = known.groupBy("hash").agg(F.count_distinct("id").alias("holders")).where(F.col("holders") >= SHARED_ITEMS).select("hash")
    common = known.join(shared, "hash").select("hash", F.col("id").alias("item_id"), "n_words", F.explode(F.expr("sequence(at, at + size(words) - 1)")).alias("place"))
    covered = common.groupBy("item_id", "n_words").agg(F.count_distinct("place").alias("covered"))
    too_few = covered.where((F.col("covered") < LEAK_WORDS) & (F.col("covered") < LEAK_SHARE * F.col("n_words"))).select("item_id")
    return common.select("hash", "item_id").distinct().join(too_few, "item_id").select("hash", "item_id")


def matching_windows(matches: DataFrame, known: DataFrame) -> DataFrame:
    """Each document's windows with the equal ones of items. Windows of an
    instruction that many items share are compared only where a document and an
    item have another one in common."""
    item = known.select("hash", F.col("id").alias("item_id"), F.col("at").alias("item_at"), F.col("n_words").alias("item_words"), F.col("words").alias("item_values"), "kinds")
    shared = written(_shared_windows(known), "shared-windows")
    if shared.isEmpty():
        return matches.join(item, "hash")
    matches = written(matches, "benchmark-matches")
    telling = written(matches.join(item.join(shared, ["hash", "item_id"], "left_anti"), "hash"), "telling-windows")
    met = telling.select("id", "item_id").distinct()
    common = matches.join(shared.select("hash").distinct(), "hash", "left_semi").join(met, "id")
    return telling.unionByName(common.join(item.join(shared, ["hash", "item_id"], "left_semi"), ["hash", "item_id"]))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents hold a benchmark item, as it is or re-parameterised.

    Returns one row per row of ``docs``: doc_id, leaked (boolean), item_id of the
    item with the most matching words (ties to the smallest), matched_words, and
    changed (true if the passage has other names, numbers or units). A leak
    covers 60 % of an item's words or 20 of them, close together and in order; an
    item of fewer than eight words must stand there as a whole, and be rarer than
    its words are by chance, so a single word never leaks. Null and empty texts
    leak nothing. Rows that share a doc_id share their leaks, repeated items count
    once under their smallest id, and other columns play no part."""
    spark = docs.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_windows(batch) for batch in small_batches(batches))

    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").groupBy("text").agg(F.min("item_id").cast("long").alias("id")).select("id", "text")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    known = _without_common_items(written(items.mapInArrow(cut, _SCHEMA), "benchmark-windows"), texts)
    hashes = known.select("hash").distinct()
    lengths = sorted(row[0] for row in known.select(F.size("words")).distinct().collect())
    parts = -(-hashes.count() // SENT_WINDOWS)
    matches = None
    for part in range(parts):
        # Each part is bounded, so a larger benchmark takes more passes, not more memory.
        rows = hashes.where(F.pmod(F.xxhash64("hash"), F.lit(parts)) == part).toPandas()["hash"].to_numpy(np.int64)
        shared = spark.sparkContext.broadcast(np.sort(rows.view(np.uint64)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            return (_windows(batch, lengths, shared.value) for batch in small_batches(batches))

        found = texts.mapInArrow(search, _SCHEMA)
        matches = found if matches is None else matches.unionAll(found)
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"))
    if matches is None:
        return own.selectExpr("doc_id", "false leaked", "CAST(NULL AS LONG) item_id", "0L matched_words", "false changed")

    pairs = matching_windows(matches.where("id IS NOT NULL").drop("kinds", "n_words"), known).withColumn("shift", F.col("at") - F.col("item_at"))
    # Stretches of four item lengths that overlap by half: each holds few windows, and one holds the whole passage.
    stretch = F.expr("explode(array(at div (2 * item_words), at div (2 * item_words) - 1))").alias("stretch")
    stretches = pairs.select("id", "item_id", stretch, "item_words", "shift", "item_at", "item_values", "words", "kinds")
    judged = stretches.repartition("id", "item_id").sortWithinPartitions("id", "item_id", "stretch").mapInPandas(_judged, "id long, item_id long, matched long, same boolean")
    best = judged.groupBy("id").agg(F.max(F.struct("matched", (-F.col("item_id")).alias("item"), "same")).alias("best"))
    leaks = best.selectExpr("id doc_id", "true leaked", "-best.item item_id", "best.matched matched_words", "NOT best.same changed")
    return own.join(leaks, "doc_id", "left").selectExpr("doc_id", "coalesce(leaked, false) leaked", "item_id", "coalesce(matched_words, 0L) matched_words", "coalesce(changed, false) changed")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return find_leaks(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark"))
