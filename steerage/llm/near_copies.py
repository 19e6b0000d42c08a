"""N-gram Jaccard join of documents with Bayesian pruning of candidates.

1. Documents with the same words in the same order are one text; the smallest
   doc_id speaks for it.
2. Every text gets a MinHash signature of its word 5-grams. Texts that agree in
   all values of one band are candidates.
3. Inside a band's bucket, pairs compare their signatures a few values at a
   time. A pair is dropped once the posterior probability that its similarity
   reaches the threshold falls below a tolerance. Pairs never leave the task: a
   bucket reports only which texts hang together.
4. Texts that hang together are compared exactly, on their whole sets of 5-grams.

Large buckets and groups are cut into blocks and every two blocks meet in one
task, so a task holds two blocks at most and the output stays one row per text
and block, however many pairs a group has.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.llm.components import components, local_minima
from steerage.llm.tables import corpus_table, whole_groups, written
from steerage.llm.textarrays import Words, find_words, inside_texts, mix, powers, small_batches, window_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_VALUES = 30, 4
VALUES = BANDS * BAND_VALUES
#: Signature values compared before each look at the posterior.
STEP = 12
TOLERANCE = 1e-6
#: Texts in a block of a large bucket or group.
BLOCK = 256

_SEEDS = np.random.default_rng(5).integers(0, 1 << 32, (2, VALUES), dtype=np.uint32)
_FACTORS, _SHIFTS = _SEEDS[0] | np.uint32(1), _SEEDS[1]
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
_BREAKS = np.array([value < 0x80 and not chr(value).isalnum() for value in range(256)])


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All word 5-grams of a batch with their text's number, in order. A text
    of one to four words has one, made of all its words."""
    inside = inside_texts(words.borders, SHINGLE_WORDS)
    hashes, texts = window_hashes(words.hashes, SHINGLE_WORDS)[inside], words.text_of()[: len(inside)][inside]
    sizes = np.diff(words.borders)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    if len(short):
        extra = sequence_keys(words)[0][short]
        order = np.argsort(np.concatenate([texts, short]), kind="stable")
        hashes, texts = np.concatenate([hashes, extra])[order], np.concatenate([texts, short])[order]
    return hashes, texts


def sequence_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit keys per text that tell its word sequence."""
    sizes = np.diff(words.borders)
    place = np.arange(len(words.hashes)) - np.repeat(words.borders[:-1], sizes)
    longest = int(sizes.max()) + 1 if len(sizes) else 1
    keys = []
    for base in (0xD1342543DE82EF95, 0xA0761D6478BD642F):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.hashes ^ np.uint64(base)) * powers(np.uint64(base), longest)[place], dtype=np.uint64)])
        keys.append(mix(sums[words.borders[1:]] - sums[words.borders[:-1]] + sizes.astype(np.uint64)))
    return keys[0], keys[1]


def signatures(hashes: np.ndarray, texts: np.ndarray, count: int) -> np.ndarray:
    """MinHash values (texts x VALUES) of the shingles of ``count`` texts."""
    out = np.full((count, VALUES), 0xFFFFFFFF, dtype=np.uint32)
    if len(hashes):
        starts = np.flatnonzero(np.concatenate([[True], texts[1:] != texts[:-1]]))
        base = (hashes >> np.uint64(32)).astype(np.uint32)
        for at in range(VALUES):
            out[texts[starts], at] = np.minimum.reduceat(base * _FACTORS[at] + _SHIFTS[at], starts)
    return out


def least_matches(values: int, similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> int:
    """The fewest equal values among the first ``values`` with which a pair may
    still reach ``similarity``: with any similarity equally likely beforehand,
    the posterior probability of reaching it is a sum of binomial terms."""
    total = 0.0
    for matches in range(values + 1):
        total += comb(values + 1, matches) * similarity**matches * (1 - similarity) ** (values + 1 - matches)
        if total >= tolerance:
            return matches
    return values


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, size=1 << 20):
        words = find_words(batch.column("text"), _BREAKS, lower=True)
        first, second = sequence_keys(words)
        signature = signatures(*shingles(words), batch.num_rows)
        mixed = mix(signature.astype(np.uint64) + np.uint64(1)).reshape(-1, BANDS, BAND_VALUES)
        steps = np.arange(1, 2 * BAND_VALUES, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        bands = mix((mixed * steps).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        columns = [
            batch.column("doc_id"), pa.array(np.diff(words.borders)), pa.array(first.view(np.int64)), pa.array(second.view(np.int64)),
            pa.array([row.tobytes() for row in signature.astype("<u2")], pa.binary()),
            pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64)),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "key1", "key2", "signature", "bands"])


def _in_blocks(members: DataFrame, group: str) -> DataFrame:
    """Send each row to every pair of blocks that its own block is part of."""
    sizes = members.groupBy(group).agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("rep"), blocks).cast("int")
    return (
        members.join(sizes, group)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("members", "other")
    )


def _pairs(frame: pd.DataFrame, keys: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows within each group of a frame sorted by ``keys``, some
    at a time; two rows of one block meet only where the block meets itself."""
    size = len(frame)
    new = np.concatenate([[True], (frame[keys].to_numpy()[1:] != frame[keys].to_numpy()[:-1]).any(axis=1)])
    ends = np.append(np.flatnonzero(new)[1:], size)[np.cumsum(new) - 1]
    later = ends - np.arange(size) - 1
    own, same = frame["own"].to_numpy(), (frame["low"] == frame["high"]).to_numpy()
    total = np.cumsum(later)
    at = 0
    while at < size:
        stop = max(int(np.searchsorted(total, total[at] - later[at] + (1 << 19))), at + 1)
        count = later[at:stop]
        left = np.repeat(np.arange(at, stop), count)
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count)
        use = same[left] | (own[left] != own[right])
        yield left[use], right[use]
        at = stop


def _prune(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    keys = ["band", "low", "high"]
    needed = [(stop, least_matches(stop)) for stop in range(STEP, VALUES + 1, STEP)]
    for frame in whole_groups(batches, keys):
        signature = np.frombuffer(b"".join(frame["signature"]), dtype="<u2").reshape(len(frame), VALUES)
        lefts, rights = [], []
        for left, right in _pairs(frame, keys):
            matches = np.zeros(len(left), dtype=np.int16)
            for stop, least in needed:
                matches += (signature[left, stop - STEP : stop] == signature[right, stop - STEP : stop]).sum(axis=1, dtype=np.int16)
                alive = matches >= least
                left, right, matches = left[alive], right[alive], matches[alive]
            lefts.append(left)
            rights.append(right)
        yield _stars(frame["rep"].to_numpy(), np.concatenate(lefts), np.concatenate(rights))


def _stars(reps: np.ndarray, left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
    """Links of each row to the first row that it hangs together with. Rows come
    sorted by text, so that the buckets of a group name the same few texts."""
    roots = local_minima(left, right, len(reps))
    linked = np.flatnonzero(roots != np.arange(len(reps)))
    return pd.DataFrame({"a": reps[linked], "b": reps[roots[linked]]})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its set of shingles, as sorted 64-bit values."""
    for batch in small_batches(batches):
        hashes, texts = shingles(find_words(batch.column("text"), _BREAKS, lower=True))
        borders = np.searchsorted(texts, np.arange(batch.num_rows + 1))
        sets = [np.unique(hashes[start:stop]).tobytes() for start, stop in zip(borders[:-1], borders[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("rep"), batch.column("copies"), batch.column("root"), pa.array(sets, pa.large_binary()).cast(pa.binary())], names=["rep", "copies", "root", "shingles"])


def exact_similarities(sets: list[np.ndarray], chunk: int = 4096) -> np.ndarray:
    """Jaccard similarity of every two sets, by products of 0/1 matrices."""
    sizes = np.array([len(one) for one in sets], dtype=np.float64)
    rows = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    order = np.argsort(columns[shared], kind="stable")
    rows, columns = rows[shared][order], columns[shared][order]
    columns = np.cumsum(np.concatenate([[0], columns[1:] != columns[:-1]])) if len(columns) else columns
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, chunk):
        low, high = np.searchsorted(columns, [start, start + chunk])
        part = np.zeros((len(sets), chunk), dtype=np.float32)
        part[rows[low:high], columns[low:high] - start] = 1
        common += part @ part.T
    return common / np.maximum(sizes[:, None] + sizes[None, :] - common, 1)


def _verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    keys = ["root", "low", "high"]
    for whole in whole_groups(batches, keys):
        for _, frame in whole.groupby(keys, sort=False):
            close = exact_similarities([np.frombuffer(one, dtype=np.uint64) for one in frame["shingles"]]) >= SIMILARITY
            own, reps = frame["own"].to_numpy(), frame["rep"].to_numpy()
            np.fill_diagonal(close, False)
            if frame["low"].iloc[0] != frame["high"].iloc[0]:
                close &= own[:, None] != own[None, :]
            roots = local_minima(*np.nonzero(np.triu(close)), len(reps))
            yield pd.DataFrame({"rep": reps, "near": reps[roots], "links": close @ frame["copies"].to_numpy()})


def near_copies(docs: DataFrame) -> DataFrame:
    """Link documents whose sets of word 5-grams have a Jaccard similarity of
    at least 0.8.

    Returns one row per doc_id: doc_id, class_id (the smallest doc_id that it
    reaches over links) and n_links (the number of other documents that it is
    linked to, copies included). Words are lower-cased and free of punctuation.
    Null and empty texts and those without any word have no links and are
    classes of their own. Rows without a doc_id are left out; rows that share
    one count as one document each in n_links. Other columns play no part."""
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_words long, key1 long, key2 long, signature binary, bands array<long>"
    signed = written(rows.mapInArrow(_sign, schema), "near-signatures")
    worded = signed.where("n_words > 0")
    texts = written(worded.groupBy("key1", "key2").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies")), "near-texts")

    # A doc_id may stand on several rows, so the keys are part of the join.
    reps = worded.withColumnRenamed("doc_id", "rep").join(texts, ["rep", "key1", "key2"]).dropDuplicates(["rep"])
    banded = reps.select("rep", F.explode("bands").alias("band"))
    busy = _in_blocks(banded, "band").join(reps.select("rep", "signature"), "rep")
    sorted_buckets = busy.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high", "rep")
    hanging = components(sorted_buckets.select("band", "low", "high", "own", "rep", "signature").mapInPandas(_prune, "a long, b long"), "near-candidates")

    members = hanging.withColumnRenamed("node", "rep").join(texts.select("rep", "copies"), "rep")
    sets = rows.withColumnRenamed("doc_id", "rep").join(members, "rep").dropDuplicates(["rep"]).select("rep", "copies", "root", "text")
    blocks = _in_blocks(sets.mapInArrow(_sets, "rep long, copies long, root long, shingles binary"), "root")
    sorted_blocks = blocks.repartition("root", "low", "high").sortWithinPartitions("root", "low", "high", "rep")
    compared = written(sorted_blocks.select("root", "low", "high", "own", "rep", "copies", "shingles").mapInPandas(_verify, "rep long, near long, links long"), "near-links")

    links = compared.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = components(compared.where("rep <> near").select(F.col("rep").alias("a"), F.col("near").alias("b")), "near-classes")
    known = texts.join(links, "rep", "left").join(classes.withColumnRenamed("node", "rep"), "rep", "left")
    found = signed.select("doc_id", "key1", "key2").join(known, ["key1", "key2"], "left")
    own = F.coalesce("root", "rep", "doc_id").alias("class_id")
    others = (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links")
    return found.select("doc_id", own, others)


def ngram_jaccard_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class and number of near copies of every document."""
    return near_copies(corpus_table(spark, base_dir, "documents"))
