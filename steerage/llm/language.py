"""Language identification from character n-grams.

A sparse multinomial logistic regression on TF-IDF weights of hashed character
2- and 3-grams, trained with follow-the-regularised-leader steps and an
elastic-net penalty; a temperature fitted on examples kept out of the training
then makes the scores honest probabilities. Document frequencies are counted
over every document that may be learned from. Only the fit itself uses a
bounded sample, drawn evenly from the languages.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.llm.ftrl import Ftrl
from steerage.llm.tables import corpus_table
from steerage.llm.textarrays import small_batches

FEATURES = 1 << 15
#: About how many labelled documents the classifier is fitted on, all languages together.
TRAINING_ROWS = 6000
EPOCHS = 3
UNKNOWN = "und"


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of all documents that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def ngram_counts(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text, how often every hashed 2- and 3-gram of its lower-cased
    characters occurs."""
    small = [(text or "").lower() for text in texts]
    codes = np.frombuffer("".join(small).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    mixed = codes * np.uint32(0x9E3779B1)
    pairs = mixed[:-1] * np.uint32(0x85EBCA6B) + mixed[1:]
    triples = pairs[:-1] * np.uint32(0xC2B2AE35) + mixed[2:]
    pairs, triples = ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17) for grams in (pairs, triples))
    at = 0
    for size in map(len, small):
        counts = np.bincount(pairs[at : max(at + size - 1, at)], minlength=FEATURES)
        yield counts + np.bincount(triples[at : max(at + size - 2, at)], minlength=FEATURES)
        at += size


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features that occur and their weights, scaled to length one."""
    present = np.flatnonzero(counts)
    weights = np.log1p(counts[present]) * idf[present]
    return present, weights / max(float(np.sqrt((weights**2).sum())), 1e-12)


def _softmax(logits: np.ndarray) -> np.ndarray:
    grown = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def fit(texts: list[str], languages: list[str], idf: np.ndarray) -> dict:
    """Train on four fifths of the examples and calibrate on the rest."""
    names = sorted(set(languages))
    rows = [tf_idf(counts, idf) for counts in ngram_counts(texts)]
    target = np.array([names.index(language) for language in languages])
    order = np.random.default_rng(11).permutation(len(rows))
    kept, learned = order[: len(rows) // 5], order[len(rows) // 5 :]
    model = Ftrl(FEATURES, len(names), rate=0.5, l1=0.02, l2=0.1)
    for _ in range(EPOCHS):
        for at in learned:
            features, weights = rows[at]
            errors = _softmax(weights @ model.weights(features))
            errors[target[at]] -= 1
            model.step(features, weights[:, None] * errors[None, :])
    final = model.weights().astype(np.float32)
    # A text without a clear language may come with any label, so calibration matters.
    checked = kept if len(kept) else learned
    logits = np.array([rows[at][1] @ final[rows[at][0]] for at in checked])
    temperatures = np.geomspace(0.02, 5, 60)
    losses = [-np.log(_softmax(logits / t)[np.arange(len(checked)), target[checked]] + 1e-12).mean() for t in temperatures]
    return {"names": names, "weights": final, "temperature": float(temperatures[int(np.argmin(losses))]), "idf": idf}


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """Inverse document frequencies over all rows of ``docs``. Every task adds
    up its own documents first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(FEATURES, dtype=np.int64), 0
        for batch in small_batches(batches):
            for counts in ngram_counts(batch.column("text").to_pylist()):
                found += counts > 0
                rows += 1
        ids = np.append(np.flatnonzero(found), -1)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.append(found[ids[:-1]], rows))], names=["feature", "found"])

    totals = docs.select("text").mapInArrow(run, "feature long, found long").groupBy("feature").agg(F.sum("found").alias("found")).toPandas()
    counts = dict(zip(totals["feature"], totals["found"], strict=True))
    every = counts.pop(-1, 0)
    idf = np.full(FEATURES, np.log(1 + every))
    idf[list(counts)] = np.log((1 + every) / (1 + np.array(list(counts.values())))) + 1
    return idf


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> dict | None:
    """Learn the languages of ``docs`` (text, lang) from a sample of about
    ``rows`` documents. None if no row has both a text and a language."""
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {row.lang: row.n for row in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    idf = document_frequencies(known)
    shares = F.create_map(*[F.lit(item) for lang, n in sizes.items() for item in (lang, min(1.0, rows / len(sizes) / n))])
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6
    sample = known.where(chance < shares[F.col("lang")])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = pd.concat([pd.DataFrame({"text": [], "lang": []}), *frames]).sort_values(["lang", "text"])
        if len(whole):
            yield pd.DataFrame({"model": [pickle.dumps(fit(whole["text"].tolist(), whole["lang"].tolist(), idf))]})

    found = sample.select("text", "lang").repartition(1).mapInPandas(run, "model binary").head()
    return pickle.loads(found.model) if found else None


def identify(docs: DataFrame, model: dict | None) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred and score (0 to 1).

    A null text, a text without a letter, or any text where nothing could be
    learned is ``und`` with score 0. One row comes back per input row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in small_batches(batches):
            texts = batch.column("text").to_pylist()
            languages, scores = [], []
            for text, counts in zip(texts, ngram_counts(texts), strict=True):
                if model is None or not text or not any(map(str.isalpha, text)):
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                features, weights = tf_idf(counts, model["idf"])
                chances = _softmax(weights @ model["weights"][features] / model["temperature"])
                languages.append(model["names"][int(chances.argmax())])
                scores.append(float(chances.max()))
            columns = [batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = corpus_table(spark, base_dir, "documents")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
