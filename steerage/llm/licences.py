"""Find licence notices in whole texts with a positional rare-token index.

Every known notice is a template of words, indexed by the words of its key
phrase and by the rarest others, with their places. Where indexed words stand
in a text at the same distance from their places in a template, the notice is
likely there, and its mandatory phrase is then checked at that place alone. A
whole notice whose other words were changed is found that way too. Everything
is DataFrame expressions.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.llm.notices import SHORT as TEMPLATES
from steerage.llm.notices import WHOLE
from steerage.llm.tables import corpus_table

#: Phrases that name a licence by themselves, each with its label and rarest word.
PHRASES = {
    "under the mit license": ("mit", "mit"),
    "apache license version 2": ("apache-2", "apache"),
    "cc by nc": ("cc-by-nc", "nc"),
}

#: Words too common outside notices to be indexed.
COMMON = {"0", "1", "2", "3", "4", "a", "all", "an", "and", "any", "are", "as", "at", "be", "but", "by", "can", "do", "for", "free", "from", "if", "in", "into", "is", "it", "no", "not", "of", "on", "one", "or", "our", "see", "so", "such", "that", "the", "this", "to", "use", "v", "was", "we", "will", "with", "you"}
#: Indexed words of a short notice (its key phrase has no more) and of a whole one.
RAREST, RAREST_WHOLE = 6, 12
#: Indexed words that must stand in place: a key phrase names a licence by
#: itself, but a phrase that licences share needs half of the notice around it.
ALIGNED, ALIGNED_WHOLE = 2, 6
#: Words by which insertions and deletions may shift the parts of a notice.
SHIFT = 4


class Template(NamedTuple):
    """An indexed notice: its words' places, and the phrase that confirms it."""

    label: str
    places: dict[str, int]
    least: int
    phrase: list[str]
    phrase_at: int


_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; ASCII other than letters and digits parts them."""
    small = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = F.split(F.concat(F.lit(" "), small, F.lit(" ")), _BREAKS)
    return F.slice(parts, F.lit(2), F.size(parts) - 2)


def _places(words: str, phrase: str, rare: str) -> Column:
    """Where the phrase's words stand consecutively (from 0). Texts without its
    rarest word are settled by one search."""
    parts = phrase.split()
    same = " AND ".join(f"get({words}, i + {at}) = '{part}'" for at, part in enumerate(parts))
    found = f"filter(sequence(0, size({words}) - 1), i -> {same})"
    return F.expr(f"CASE WHEN array_contains({words}, '{rare}') THEN {found} ELSE cast(array() AS array<int>) END")


def index_notices(holders: dict[str, int]) -> list[Template]:
    """The index, given how many texts hold each word. Words that stand in few
    notices come first, then those in few texts; words in no text are no help."""
    texts = [(label, text.replace(".", " ").split(), phrase.split()) for label, text, phrase in TEMPLATES + WHOLE]
    shared = Counter(word for _, words, _ in texts for word in set(words))
    index = []
    for number, (label, words, phrase) in enumerate(texts):
        short = number < len(TEMPLATES)
        known = [word for word in dict.fromkeys(words) if word not in COMMON and words.count(word) == 1 and holders.get(word)]
        # The key phrase is always indexed, so that it is found whatever stands around it.
        known.sort(key=lambda word: (not (short and word in phrase), shared[word], holders[word], word))
        phrase_at = next(at for at in range(len(words)) if words[at : at + len(phrase)] == phrase)
        places = {word: words.index(word) for word in known[: RAREST if short else RAREST_WHOLE]}
        index.append(Template(label, places, ALIGNED if short else ALIGNED_WHOLE, phrase, phrase_at))
    return index


def _quoted(words: list[str]) -> str:
    return ", ".join(f"'{word}'" for word in words)


def _notices(index: list[Template]) -> tuple[str, str]:
    """Expressions over ``words``: the places (template, start) that its indexed
    words point to, in order, and over these ``hits`` the confirmed notices."""
    postings: dict[str, list[str]] = {}
    for number, template in enumerate(index):
        for word, place in template.places.items():
            postings.setdefault(word, []).append(f"named_struct('template', {number}, 'start', i - {place})")
    if not postings:
        return "cast(array() AS array<struct<template: int, start: int>>)", "cast(array() AS array<struct<label: string, share: double>>)"
    pointed = " ".join(f"WHEN '{word}' THEN array({', '.join(places)})" for word, places in postings.items())
    listed = _quoted(sorted(postings))
    # One indexed word alone can't confirm anything, and most texts have none.
    hits = f"""CASE WHEN size(array_intersect(words, array({listed}))) >= {ALIGNED} THEN
        sort_array(flatten(filter(transform(words, (w, i) -> CASE WHEN w IN ({listed}) THEN CASE w {pointed} END END), x -> x IS NOT NULL)))
        ELSE array() END"""
    near = f"filter(slice(hits, i + 1, {RAREST_WHOLE}), g -> g.template = h.template AND g.start <= h.start + {SHIFT})"
    counted = f"transform(hits, (h, i) -> named_struct('template', h.template, 'start', h.start, 'aligned', size({near})))"
    branches = []
    for number, template in enumerate(index):
        same = " AND ".join(f"get(words, c.start + d + {template.phrase_at + at}) = '{word}'" for at, word in enumerate(template.phrase))
        branches.append(f"WHEN {number} THEN c.aligned >= {template.least} AND exists(sequence(-{SHIFT}, {SHIFT}), d -> coalesce({same}, false))")
    sure = f"filter({counted}, c -> c.aligned >= {ALIGNED} AND CASE c.template {' '.join(branches)} END)"
    labels = f"array({_quoted([template.label for template in index])})"
    sizes = f"array({', '.join(str(max(len(template.places), 1)) for template in index)})"
    return hits, f"transform({sure}, c -> named_struct('label', get({labels}, c.template), 'share', least(1D, c.aligned / get({sizes}, c.template))))"


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence notices of every whole text.

    Returns doc_id, n_words, n_base (places of the base phrases), first_word and
    last_word (the smallest and largest of their starts, or null), base_labels
    and labels (distinct, sorted, comma-joined; labels adds those of the notice
    templates) and score (the best share of a notice's indexed words found in
    place; 1 where a base phrase stands). A null text is an empty one. One row
    comes back per input row, also where rows share a doc_id or have none; other
    columns play no part."""
    split = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _words(F.col("text")).alias("words"))
    # At most one row per word of the templates, whatever the corpus.
    vocabulary = sorted({word for _, text, _ in TEMPLATES + WHOLE for word in text.replace(".", " ").split()} - COMMON)
    held = split.select(F.explode(F.expr(f"array_intersect(words, array({_quoted(vocabulary)}))")).alias("word"))
    hits, sure = _notices(index_notices({row["word"]: row["count"] for row in held.groupBy("word").count().collect()}))

    phrases = [_places("words", phrase, rare).alias(f"base{at}") for at, (phrase, (_, rare)) in enumerate(PHRASES.items())]
    verified = split.withColumn("hits", F.expr(hits)).select("doc_id", F.size("words").cast("long").alias("n_words"), *phrases, F.expr(sure).alias("sure"))
    starts = F.concat(*[F.col(f"base{at}") for at in range(len(PHRASES))])
    base = F.array_compact(F.array(*[F.when(F.size(f"base{at}") > 0, F.lit(label)) for at, (label, _) in enumerate(PHRASES.values())]))
    joined_labels = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return verified.select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        joined_labels(base).alias("base_labels"), joined_labels(F.concat(base, F.col("sure.label"))).alias("labels"),
        F.when(F.size(starts) > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max("sure.share"), F.lit(0.0))).alias("score"),
    )


def licence_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licences(corpus_table(spark, base_dir, "documents"))
