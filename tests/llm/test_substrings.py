import re

from pyspark.sql import functions as F

from steerage.llm.substrings import remove_repeats
from tests.llm.corpus import ODD_TEXTS, documents, invented_texts


def removed_by_hand(texts, length):
    """The rule spelled out over a set of windows seen so far."""
    seen, out = set(), []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        drop = set()
        for at in range(len(words) - length + 1):
            window = tuple(words[at : at + length])
            if window in seen:
                drop.update(range(at, at + length))
            seen.add(window)
        out.append((len(words), len(drop), " ".join(word for at, word in enumerate(words) if at not in drop)))
    return out


def test_equals_a_set_of_seen_windows(spark):
    looped = ["la la la " * 15, "x y " * 30, "la la la " * 9]
    texts = invented_texts(1, 150) + ODD_TEXTS + looped + invented_texts(1, 20) + [" ".join(["tick"] * 300)]
    for length in (20, 7):
        got = [tuple(row)[1:] for row in remove_repeats(documents(spark, texts), length).orderBy("doc_id").collect()]
        assert got == removed_by_hand(texts, length)


def test_what_is_left_keeps_its_white_space(spark):
    passage = " ".join(f"w{at}" for at in range(25))
    texts = [passage, f"def f(x):\n    return x\n\n{passage}\n\n\tlast  é line \n", f"  {passage}\n", f"{passage} end", None, "", " a\n b "]
    rows = remove_repeats(documents(spark, texts), spacing=True).orderBy("doc_id").collect()
    assert [row.kept for row in rows] == [passage, "def f(x):\n    return x\n\n\tlast  é line \n", "\n", " end", "", "", " a\n b "]


def test_empty_table_and_repeated_ids(spark):
    docs = documents(spark, invented_texts(2, 4))
    assert remove_repeats(docs.where("false")).count() == 0
    twice = remove_repeats(docs.unionAll(docs)).agg(F.count("*"), F.sum("n_removed")).head()
    assert tuple(twice) == (8, 0)
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert remove_repeats(nameless).where("doc_id IS NULL").count() == 4


