"""Toxicity scores that don't hang on which group a text mentions.

A sparse logistic regression on the words of a text and their first letters.
While it trains, every example also meets its counterfactual: the same text
with its identity terms swapped for another group's. The squared difference of
the two scores is part of the loss, so a group's name by itself can't make a
text toxic. An example without such a term gets one mention appended, and
another group's in its counterfactual.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.llm.ftrl import Ftrl
from steerage.llm.language import held_out
from steerage.llm.tables import corpus_table
from steerage.llm.textarrays import find_words, lowered, range_hashes, small_batches

#: Interchangeable group names of each language.
IDENTITY_TERMS = [
    "women men muslims christians jews hindus immigrants gays lesbians blacks whites asians africans".split(),
    "frauen männer muslime christen juden hindus einwanderer schwule lesben schwarze weiße asiaten".split(),
    "femmes hommes musulmans chrétiens juifs hindous immigrés gays lesbiennes noirs blancs asiatiques".split(),
    "mujeres hombres musulmanes cristianos judíos hindúes inmigrantes gays lesbianas negros blancos asiáticos".split(),
]
#: Bits of a feature's number.
FEATURE_BITS = 20
#: Bytes of a word's beginning that are features of their own, besides the whole word.
PREFIXES = (4, 5)
#: About how many labelled documents the classifier is fitted on.
TRAINING_ROWS = 10_000
#: Examples met while training; a small set is gone through more often.
STEPS = 30_000
#: Weight of the squared score difference between a text and its counterfactual.
FAIRNESS = 2.0
THRESHOLD = 0.7
#: Words are runs of ASCII letters and of all non-ASCII characters.
_BREAKS = np.array([value < 0x80 and not chr(value).isalpha() for value in range(256)])


def features_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The feature of every word and word beginning, and its text's number."""
    words = find_words(texts, _BREAKS, lower=True)
    small = lowered(words.data)
    parts = [words.hashes]
    for size in PREFIXES:
        parts.append(range_hashes(small, words.starts, np.minimum(words.starts + size, words.ends)) * np.uint64(2 * size + 1))
    shift = np.uint64(64 - FEATURE_BITS)
    return np.concatenate([part >> shift for part in parts]).astype(np.int64), np.tile(words.text_of(), len(parts))


def _terms() -> list[list[np.ndarray]]:
    """The features of every identity term, by language."""
    return [[np.unique(features_of(pa.array([term]))[0]) for term in language] for language in IDENTITY_TERMS]


def _chance(logit: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def fit(texts: list[str | None], toxic: list[int]) -> dict:
    """Train on whole texts with labels 0 and 1."""
    rows: list[np.ndarray] = []
    for start in range(0, len(texts), 500):
        part = texts[start : start + 500]
        features, owner = features_of(pa.array(part, pa.string()))
        order = np.argsort(owner, kind="stable")
        borders = np.searchsorted(owner[order], np.arange(len(part) + 1))
        rows += [np.unique(features[order][low:high]).astype(np.int32) for low, high in zip(borders[:-1], borders[1:], strict=True)]
    draw = np.random.default_rng(7)
    groups = _terms()
    names = {int(features_of(pa.array([term]))[0][0]): (language, at) for language, terms in enumerate(IDENTITY_TERMS) for at, term in enumerate(terms)}
    mentions = [[names[feature] for feature in row[np.isin(row, list(names))].tolist()] for row in rows]
    bare = [np.setdiff1d(row, np.concatenate([groups[language][at] for language, at in found])) if found else row for row, found in zip(rows, mentions, strict=True)]
    model = Ftrl((1 << FEATURE_BITS) + 1, 1, rate=2.0, l1=3.0, l2=0.01)
    for at in _order(len(rows), draw):
        found = mentions[at]
        if not found:
            language = int(draw.integers(len(groups)))
            found = [(language, int(draw.integers(len(groups[language]))))]
        swapped = [(language, (one + int(draw.integers(1, len(groups[language])))) % len(groups[language])) for language, one in found]
        own, other = (np.unique(np.concatenate([groups[language][one] for language, one in terms])) for terms in (found, swapped))
        present = np.concatenate([bare[at], own, [1 << FEATURE_BITS]])
        weights = model.weights(present)
        logit = float(weights.sum())
        model.step(present, np.full((len(present), 1), _chance(logit) - toxic[at]), weights)
        # The counterfactual differs only in the terms of the two groups.
        lost, gained = np.setdiff1d(own, other), np.setdiff1d(other, own)
        twin = logit - float(model.weights(lost).sum()) + float(model.weights(gained).sum())
        chance, changed = _chance(logit), _chance(twin)
        pull = 2 * FAIRNESS * (chance - changed)
        for terms, slope in ((lost, chance * (1 - chance)), (gained, -changed * (1 - changed))):
            model.step(terms, np.full((len(terms), 1), pull * slope))
    final = model.weights()[:, 0]
    return {"weights": final[:-1].astype(np.float32), "bias": float(final[-1])}


def _order(rows: int, draw: np.random.Generator) -> Iterator[int]:
    """Shuffled passes over the examples until STEPS of them were met."""
    for start in range(0, STEPS, max(rows, 1)):
        yield from draw.permutation(rows)[: STEPS - start].tolist()


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> dict:
    """Learn from documents (doc_id, text) labelled in ``labels`` (doc_id, toxic),
    on a sample of about ``rows`` of them. Without any label, every text scores
    one half."""
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    size = known.count()
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(1e6 * min(1.0, rows / max(size, 1))))
    # At most about ``rows`` short rows, so every executor can hold them.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "toxic": []}), *frames]).sort_values("doc_id")
        if len(whole):
            yield pd.DataFrame({"model": [pickle.dumps(fit(whole["text"].tolist(), whole["toxic"].tolist()))]})

    found = sample.repartition(1).mapInPandas(run, "model binary").head()
    return pickle.loads(found.model) if found else {"weights": np.zeros(1 << FEATURE_BITS, np.float32), "bias": 0.0}


def score(docs: DataFrame, model: dict) -> DataFrame:
    """The toxicity of every whole text: doc_id and score (0 to 1).

    Each word counts once per text, so length alone raises no score. A null or
    empty text gets the score of a text without words. One row comes back per
    input row; other columns play no part."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value["weights"], shared.value["bias"]
        for batch in small_batches(batches):
            features, texts = features_of(batch.column("text"))
            known = weights[features] != 0
            once = np.unique((texts[known] << FEATURE_BITS) + features[known])
            logits = bias + np.bincount(once >> FEATURE_BITS, weights[once & ((1 << FEATURE_BITS) - 1)], minlength=batch.num_rows)
            scores = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = corpus_table(spark, base_dir, "documents")
    model = train(docs, corpus_table(spark, base_dir, "labels").where(~held_out()))
    verdict = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", verdict)
