import re

import pytest
from pyspark.sql import functions as F

from steerage.llm import near_copies
from steerage.llm.near_copies import least_matches
from tests.llm.corpus import ODD_TEXTS, documents, invented_texts


def shingle_set(text):
    # Non-ASCII characters count as letters here, as in the operator.
    words = re.findall(r"[0-9a-z\x80-\U0010FFFF]+", (text or "").lower())
    return {tuple(words[at : at + 5]) for at in range(max(len(words) - 4, 1))} if words else set()


def joined_by_hand(texts):
    """Every pair compared; classes by following links."""
    sets = [shingle_set(text) for text in texts]
    links = [[b for b in range(len(sets)) if b != a and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])] for a in range(len(sets))]
    label = list(range(len(sets)))
    for _ in sets:
        label = [min([label[a], *(label[b] for b in links[a])]) for a in range(len(sets))]
    return [(a, label[a], len(links[a])) for a in range(len(sets))]


@pytest.mark.parametrize("block", [256, 8])
def test_equals_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    texts = invented_texts(3, 120, 90) + ODD_TEXTS
    base = texts[1].split()
    # A tight group: one text with a different word changed in each copy.
    texts += [" ".join([*(base * 2)[:at], "other", *(base * 2)[at + 1 :]]) for at in range(0, 60, 2)] + texts[:5]
    got = near_copies.near_copies(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(row) for row in got] == joined_by_hand(texts)


def test_empty_repeated_and_nameless_rows(spark):
    docs = documents(spark, invented_texts(4, 3))
    assert near_copies.near_copies(docs.where("false")).count() == 0
    assert near_copies.near_copies(docs.unionAll(docs)).where("n_links = 1").count() == 6
    assert near_copies.near_copies(docs.withColumn("doc_id", F.lit(None).cast("long"))).count() == 0


def test_pruning_bound_keeps_pairs_that_may_still_reach_the_threshold():
    assert least_matches(12, 0.8, 1e-6) < 12 * 0.8
    assert least_matches(120, 0.8, 1e-6) > least_matches(60, 0.8, 1e-6)
    assert least_matches(120, 0.8, 1e-6) < 96
