import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from steerage.llm import byte_repeats
from steerage.llm.byte_repeats import equal_strings, remove_repeated_bytes
from tests.llm.corpus import ODD_TEXTS, documents, invented_texts


def removed_by_hand(texts, length):
    """The rule spelled out over a set of strings seen so far."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        drop = bytearray(len(data))
        for at in range(len(data) - length + 1):
            window = data[at : at + length]
            if window in seen:
                drop[at : at + length] = b"\1" * length
            seen.add(window)
        spans = sum(gone and not (at and drop[at - 1]) for at, gone in enumerate(drop))
        out.append((len(data), sum(drop), spans, bytes(byte for byte, gone in zip(data, drop) if not gone)))
    return out


def test_equal_strings_equals_sorting():
    draw = random.Random(4)
    pieces = ["".join(draw.choice("ab") for _ in range(draw.randint(9, 17))).encode() for _ in range(300)]
    data, borders = np.frombuffer(b"".join(pieces), dtype=np.uint8), np.concatenate([[0], np.cumsum([len(piece) for piece in pieces])])
    starts, differs = equal_strings(data, borders, 9)
    found = [data[start : start + 9].tobytes() for start in starts]
    assert found == sorted(piece[at : at + 9] for piece in pieces for at in range(len(piece) - 8))
    assert [a != b for a, b in zip(found, found[1:])] == differs[1:].tolist()


@pytest.mark.parametrize("length, crowd", [(100, 20_000), (30, 20_000), (30, 1)])
def test_equals_a_set_of_seen_strings(spark, monkeypatch, length, crowd):
    # With a crowd of one, every shared anchor is dealt out again up to whole windows.
    monkeypatch.setattr(byte_repeats, "CROWD", crowd)
    looped = ["la " * 90, "xy" * 130, "la " * 50, "é" * 200]
    texts = invented_texts(1, 60) + ODD_TEXTS + looped + invented_texts(1, 12)
    got = [tuple(row)[1:] for row in remove_repeated_bytes(documents(spark, texts), length).orderBy("doc_id").collect()]
    assert [(*row[:3], bytes(row[3])) for row in got] == removed_by_hand(texts, length)


def test_empty_table_and_repeated_ids(spark):
    docs = documents(spark, invented_texts(2, 4))
    assert remove_repeated_bytes(docs.where("false")).count() == 0
    assert tuple(remove_repeated_bytes(docs.unionAll(docs)).agg(F.count("*"), F.sum("n_removed")).head()) == (8, 0)
    # Different texts under one id: what they share stays in one of them.
    shared = "shared words " * 3 + "and a longer passage that both of these texts hold, word for word, to its very end."
    same_id = documents(spark, [shared + " First.", shared + " Second."]).withColumn("doc_id", F.lit(None).cast("long"))
    assert sorted(row["n_removed"] > 0 for row in remove_repeated_bytes(same_id).collect()) == [False, True]
