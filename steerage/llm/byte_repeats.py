"""Remove byte strings that stand earlier in the corpus, found by sorting suffixes.

Which strings of ``length`` bytes are equal is read from the order of all their
suffixes: the Burrows-Wheeler transform of a collection of pieces is built from
right to left, one byte of every piece in each round, and the lengths of common
prefixes grow with it. Neighbours that share ``length`` bytes are repeats.

Sorting one collection of everything would need as many rounds as the longest
document has bytes, and one place that holds it. So the corpus is first cut into
pieces of less than twice ``length`` bytes. The lowest hash among the short
strings inside a window (its anchor) says which piece and which task it belongs
to; equal windows have equal anchors, so they always meet. Anchors that occur
once need no sorting, and equal pieces are sorted once. An anchor with very many
different pieces is dealt out again by longer anchors, up to whole windows. No
match is decided by a hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.llm.tables import corpus_table, written
from steerage.llm.textarrays import inside_texts, mix, powers, range_hashes, small_batches, utf8_bytes

#: Bytes that must repeat before any of them is removed.
LENGTH = 100
#: Different pieces that an anchor may have before longer anchors deal them out.
CROWD = 20_000
#: Pieces whose suffixes are sorted together.
COLLECTION = 2000
#: Stands for the end of a piece; no UTF-8 text holds this byte.
_END = 0xFF
_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_NO_ID = -(1 << 63)


def short_string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from every position on."""
    count = len(data) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * powers(_BASE, len(data)), out=sums[1:])
    return (sums[size:] - sums[:count]) * powers(_INVERSE, count)


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` values, the place of the first lowest one."""
    places, span = np.arange(len(values), dtype=np.int32), 1
    while span < width:
        step = min(span, width - span)
        less = values[step:] < values[:-step]
        values = np.where(less, values[step:], values[:-step])
        places = np.where(less, places[step:], places[:-step])
        span += step
    return places


class _Windows:
    """The windows of a batch of texts and the anchor of each."""

    def __init__(self, data: np.ndarray, borders: np.ndarray, length: int, anchor: int):
        self.data, self.borders, self.length = data, borders, length
        self.starts = np.flatnonzero(inside_texts(borders, length)) if len(data) >= length else np.zeros(0, dtype=np.int64)
        hashes = short_string_hashes(data, anchor)
        self.anchors = lowest(hashes, length - anchor + 1)[self.starts] if len(self.starts) else np.zeros(0, dtype=np.int32)
        #: Runs of neighbouring windows with one anchor: first window, and one past the last run.
        self.runs = np.flatnonzero(np.diff(self.anchors, prepend=-1))
        self.run_hashes = hashes[self.anchors[self.runs]] if len(self.runs) else np.zeros(0, dtype=np.uint64)
        self.run_texts = np.searchsorted(borders, self.starts[self.runs], side="right") - 1
        self.run_sizes = np.diff(self.runs, append=len(self.starts))

    def piece_hashes(self, chosen: np.ndarray) -> np.ndarray:
        """A second hash, of all the bytes of the chosen runs' pieces."""
        starts = self.starts[self.runs[chosen]]
        return mix(range_hashes(self.data, starts, starts + self.run_sizes[chosen] + self.length - 1) ^ self.run_hashes[chosen])

    def pieces(self, chosen: np.ndarray) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Anchor hashes, bytes and starts (within their text) of the chosen runs."""
        starts = self.starts[self.runs[chosen]]
        sizes = self.run_sizes[chosen] + self.length - 1
        return pa.array(self.run_hashes[chosen].view(np.int64)), _slices(self.data, starts, sizes), starts - self.borders[self.run_texts[chosen]]


def _slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The given stretches of ``data`` as a binary array."""
    ends = np.cumsum(sizes)
    source = np.repeat(starts - ends + sizes, sizes) + np.arange(int(ends[-1]) if len(ends) else 0)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[source])])


def _in_text(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    return mix(hashes + (texts.astype(np.uint64) + np.uint64(1)) * _BASE)


def _listed(batch: pa.RecordBatch, column: str, values: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Which of the values a list column holds for their text."""
    lists = batch.column(column)
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    listed = _in_text(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), np.repeat(np.arange(len(sizes)), sizes))
    return np.isin(_in_text(values, texts), listed)


def equal_strings(data: np.ndarray, borders: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """All strings of ``length`` bytes within the pieces of ``data``, sorted:
    their starts, and which of them differ from the one before.

    Each round puts one more byte in front of every piece's suffix. Where the
    new suffixes belong follows from how often their first byte occurs before
    them in the transform, and their common prefixes are one longer than the
    shortest ones between them and the last suffix that the same byte precedes."""
    ends, sizes = borders[1:], np.diff(borders)
    count = len(ends)
    before, common = data[ends - 1], np.zeros(count, dtype=np.min_scalar_type(int(sizes.max()) + 1))
    starts = None
    # Pieces that still grow, in the order of their last suffix, and its place.
    active, place = np.arange(count), np.arange(count)
    for size in range(1, int(sizes.max()) + 1):
        order = np.argsort(before, kind="stable")
        symbol = before[place]
        growing = np.zeros(len(order), dtype=bool)
        growing[place] = True
        sorted_at, by_symbol = np.flatnonzero(growing[order]), np.argsort(symbol, kind="stable")
        at = np.empty(len(place), dtype=np.int64)
        at[by_symbol] = sorted_at
        # The shortest common prefix since the last suffix behind the same byte, and up to the next.
        last, following = order[np.maximum(at - 1, 0)], order[np.minimum(at + 1, len(order) - 1)]
        has_last = (at > 0) & (before[last] == symbol)
        has_next = (at + 1 < len(order)) & (before[following] == symbol)
        # Taken from the last place to the first, so nothing between two stretches is read.
        stretches = np.empty((len(place), 3), dtype=np.int64)
        stretches[:, 0] = np.where(has_last, last, place) + has_last
        stretches[:, 1] = place + 1
        stretches[:, 2] = np.where(has_next, following, place) + 1
        shortest = np.minimum.reduceat(np.append(common, common.dtype.type(0)), stretches[::-1].ravel()).reshape(-1, 3)[::-1] + common.dtype.type(1)
        own, after = np.where(has_last, shortest[:, 0], common.dtype.type(0)), shortest[has_next, 1]

        new = count + at
        total = count + int(np.count_nonzero(before != _END))
        old = np.ones(total, dtype=bool)
        old[new] = False
        before, common = _merged(old, before), _merged(old, common)
        longer = sizes[active] > size
        before[new] = np.where(longer, data[ends[active] - size - 1], _END)
        common[new[has_next] + 1] = after
        common[new] = own
        if size >= length:
            starts = np.full(total, -1, dtype=np.int64) if starts is None else _merged(old, starts)
            starts[new] = ends[active] - size
        by_symbol = by_symbol[longer[by_symbol]]
        active, place = active[by_symbol], new[by_symbol]
    whole = np.flatnonzero(starts >= 0)
    # Suffixes in between are shorter than a window, so they end a run of equal ones too.
    return starts[whole], common[whole] < length


def _merged(old: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``values`` moved to the marked places, in order."""
    out = np.zeros(len(old), dtype=values.dtype)
    out[old] = values
    return out


def _first_runs(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Of the windows in these pieces, the runs that stand nowhere earlier."""
    offsets = np.frombuffer(batch.column("piece").buffers()[1], dtype=np.int32)[batch.column("piece").offset :][: batch.num_rows + 1].astype(np.int64)
    data = np.frombuffer(batch.column("piece").buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    borders = offsets - offsets[0]
    anchors, keys, twins, starts = (batch.column(name).to_numpy() for name in ("anchor", "key", "twin", "start"))
    first = np.zeros(len(data) + 1, dtype=bool)
    first[:-1][inside_texts(borders, length).nonzero()[0]] = True
    # A piece alone with its anchor has nothing to be compared with.
    alone = (np.diff(anchors, prepend=anchors[0] - 1) != 0) & (np.diff(anchors, append=anchors[-1] - 1) != 0)
    shared = np.flatnonzero(~alone)
    if len(shared):
        own = np.concatenate([[0], np.cumsum(np.diff(borders)[shared])])
        part = np.frombuffer(_slices(data, borders[shared], np.diff(borders)[shared]).buffers()[2], dtype=np.uint8)
        where, differs = equal_strings(part, own, length)
        piece = np.searchsorted(own, where, side="right") - 1
        position = where - own[piece]
        _, text = np.unique(np.stack([keys, twins], axis=1), axis=0, return_inverse=True)
        order = (text.ravel()[shared[piece]].astype(np.int64) << 32) + starts[shared[piece]] + position
        groups = np.flatnonzero(np.concatenate([[True], differs[1:]]))
        earliest = np.repeat(np.minimum.reduceat(order, groups), np.diff(groups, append=len(order)))
        first[borders[shared[piece]] + position] = order == earliest
    edges = np.flatnonzero(np.diff(first.astype(np.int8), prepend=0))
    lows, highs = edges[::2], edges[1::2]
    piece = np.searchsorted(borders, lows, side="right") - 1
    columns = [pa.array(keys[piece]), pa.array(twins[piece]), pa.array(starts[piece] + lows - borders[piece]), pa.array(highs - lows)]
    return pa.RecordBatch.from_arrays(columns, names=["key", "twin", "start", "windows"])


def _collections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted pieces in batches that don't cut through an anchor."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(part.num_rows for part in waiting) < COLLECTION:
            continue
        rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
        cuts = np.flatnonzero(np.diff(rows.column("anchor").to_numpy())) + 1
        done = 0
        while len(cuts) and (later := cuts[cuts >= done + COLLECTION]).size:
            yield rows.slice(done, int(later[0]) - done)
            done = int(later[0])
        waiting = [rows.slice(done)]
    if sum(part.num_rows for part in waiting):
        yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]


def _mapped(rows: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, column: str = "text") -> DataFrame:
    return rows.mapInArrow(lambda batches: map(work, small_batches(batches, column)), schema)


def _distinct(pieces: DataFrame) -> DataFrame:
    """Each different piece once, with the earliest place that it stands in."""
    first = F.min(F.struct("key", "twin", "start"))
    return pieces.groupBy("anchor", "piece").agg(first.alias("first")).select("anchor", "piece", "first.*")


_PIECES = "anchor long, piece binary, key long, twin long, start long"


def _dealt_out(pieces: DataFrame, length: int, anchor: int) -> DataFrame:
    """Pieces of crowded anchors cut again by longer anchors."""

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(batch.column("piece").to_pylist()), dtype=np.uint8)
        borders = np.concatenate([[0], np.cumsum(pc.binary_length(batch.column("piece")).to_numpy())])
        found = _Windows(data, borders, length, anchor)
        hashes, parts, starts = found.pieces(np.arange(len(found.runs)))
        own = pa.array(found.run_texts)
        columns = [batch.column("key").take(own), batch.column("twin").take(own), pa.array(batch.column("start").to_numpy()[found.run_texts] + starts)]
        return pa.RecordBatch.from_arrays([hashes, parts, *columns], names=["anchor", "piece", "key", "twin", "start"])

    while anchor < length:
        anchor = (anchor + length + 1) // 2 if anchor + 4 < length else length
        crowded = written(pieces.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor"), "crowded-anchors")
        size = crowded.count()
        if size == 0:
            break
        # One anchor in CROWD pieces at most; a long list is joined by a shuffle.
        listed = F.broadcast(crowded) if size <= 1_000_000 else crowded
        again = _distinct(_mapped(pieces.join(listed, "anchor", "left_semi"), cut, _PIECES, "piece"))
        pieces = written(pieces.join(listed, "anchor", "left_anti").unionByName(again), "pieces")
    return pieces


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts
    earlier: in a smaller doc_id, or before it in the same document.

    Returns doc_id, n_bytes, n_removed, n_spans (removed stretches) and kept (the
    bytes left; a character may be cut). Texts are UTF-8 bytes, a null text has
    none, and strings are judged on the texts as given. A null doc_id counts as
    the smallest. Different texts with one doc_id are ordered by a hash; rows equal
    in both count as one document, and each is returned. Other columns play no part."""
    if length < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    anchor = max(length // 3, 4)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("key"), F.xxhash64("text").alias("twin"), F.col("doc_id").cast("long").alias("doc_id"), "text")

    def windows(batch: pa.RecordBatch) -> _Windows:
        return _Windows(*utf8_bytes(batch.column("text")), length, anchor)

    def open_runs(batch: pa.RecordBatch, found: _Windows) -> np.ndarray:
        return np.flatnonzero(~_listed(batch, "unique", found.run_hashes, found.run_texts))

    def anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = windows(batch)
        _, first, times = np.unique(_in_text(found.run_hashes, found.run_texts), return_index=True, return_counts=True)
        columns = [pa.array(found.run_hashes[first].view(np.int64)), batch.column("key").take(pa.array(found.run_texts[first])), pa.array(times)]
        return pa.RecordBatch.from_arrays(columns, names=["anchor", "key", "times"])

    def holders(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = windows(batch)
        chosen = open_runs(batch, found)
        columns = [pa.array(found.run_hashes[chosen].view(np.int64)), pa.array(found.piece_hashes(chosen).view(np.int64)), batch.column("key").take(pa.array(found.run_texts[chosen]))]
        return pa.RecordBatch.from_arrays(columns, names=["anchor", "piece", "key"])

    def pieces(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = windows(batch)
        chosen = open_runs(batch, found)
        hashes, texts = found.piece_hashes(chosen), found.run_texts[chosen]
        held = np.flatnonzero(_listed(batch, "held", hashes, texts))
        # Within a text, a piece counts where it stands first.
        _, first = np.unique(_in_text(hashes[held], texts[held]), return_index=True)
        chosen = chosen[held[first]]
        hashes, parts, starts = found.pieces(chosen)
        own = pa.array(found.run_texts[chosen])
        return pa.RecordBatch.from_arrays([hashes, parts, batch.column("key").take(own), batch.column("twin").take(own), pa.array(starts)], names=["anchor", "piece", "key", "twin", "start"])

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = windows(batch)
        chosen = open_runs(batch, found)
        edges = np.zeros(len(found.data) + 1, dtype=np.int32)
        # Windows with a repeated anchor, without those that stand nowhere earlier.
        lows = found.starts[found.runs[chosen]]
        np.add.at(edges, lows, 1)
        np.add.at(edges, lows + found.run_sizes[chosen], -1)
        lists = batch.column("firsts")
        text = np.repeat(np.arange(batch.num_rows), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        twin, start, count = (lists.flatten().field(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("twin", "start", "windows"))
        own = twin == batch.column("twin").to_numpy()[text]
        text, start, count = text[own], start[own], count[own]
        np.add.at(edges, found.borders[text] + start, -1)
        np.add.at(edges, found.borders[text] + start + count, 1)
        repeated = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
        cover = np.zeros(len(found.data) + 1, dtype=np.int32)
        np.add.at(cover, repeated, 1)
        np.add.at(cover, repeated + length, -1)
        gone = np.cumsum(cover[:-1]) > 0
        # A stretch begins where the byte before stays or belongs to another text.
        begins = gone & ~np.concatenate([[False], gone[:-1]])
        inner = found.borders[:-1][found.borders[:-1] < len(gone)]
        begins[inner] = gone[inner]
        removed, spans, left = (np.concatenate([[0], np.cumsum(marks)])[found.borders] for marks in (gone, begins, ~gone))
        kept = found.data[~gone].tobytes()
        values = [kept[low:high] for low, high in zip(left[:-1], left[1:], strict=True)]
        columns = [batch.column("doc_id"), pa.array(np.diff(found.borders)), pa.array(np.diff(removed)), pa.array(np.diff(spans)), pa.array(values, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    # All joins are on the document alone, so one shuffle of the texts serves several.
    counted = _mapped(docs.select("key", "text"), anchors, "anchor long, key long, times long").groupBy("anchor").agg(F.min("key").alias("key"), F.sum("times").alias("times"))
    unique = written(counted.where("times = 1").groupBy("key").agg(F.collect_list("anchor").alias("unique")), "unique-anchors")
    open_docs = docs.join(unique, "key", "left")
    first_holders = _mapped(open_docs, holders, "anchor long, piece long, key long").groupBy("anchor", "piece").agg(F.min("key").alias("key"))
    held = first_holders.groupBy("key").agg(F.collect_list("piece").alias("held"))
    distinct = _dealt_out(written(_mapped(open_docs.join(held, "key"), pieces, _PIECES), "pieces"), length, anchor)
    sorted_pieces = distinct.repartition("anchor").sortWithinPartitions("anchor")
    firsts = sorted_pieces.mapInArrow(lambda batches: (_first_runs(batch, length) for batch in _collections(batches)), "key long, twin long, start long, windows long")
    firsts = firsts.groupBy("key").agg(F.collect_list(F.struct("twin", "start", "windows")).alias("firsts"))
    return _mapped(open_docs.join(firsts, "key", "left"), cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def byte_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's bytes, removed bytes and stretches, and the digest of what is left."""
    result = remove_repeated_bytes(corpus_table(spark, base_dir, "documents"))
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
