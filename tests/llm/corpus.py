"""Small corpora, invented for the tests, with the rows that real ones hide."""

import random

ODD_TEXTS = [None, "", " ", "\n\t\n", "one", "three short words", "!!! ... !!!", "Straße ÉCOLE 日本語 テキスト", "a" * 5000, "   x\x1cy　z  \n\n\n", "emoji 👩‍👩‍👧 é́", "nul\x00byte"]


def invented_texts(seed: int, count: int, words: int = 60) -> list[str]:
    """Texts of invented words; a quarter repeat or vary an earlier text."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choice("aeioutnrsl") for _ in range(draw.randint(2, 7))) for _ in range(400)]
    texts: list[str] = []
    for at in range(count):
        new = [draw.choice(vocabulary) for _ in range(draw.randint(words // 3, words * 2))]
        if texts and at % 4 == 0:
            old = draw.choice(texts).split()
            kind = draw.randrange(4)
            if kind == 1:
                old[draw.randrange(len(old))] = "changed"
            elif kind == 2:
                old = new[:20] + old[5:45] + new[20:]
            elif kind == 3:
                old = old + old[:30]
            new = old
        texts.append(" ".join(new))
    return texts


def documents(spark, texts, start=0):
    """A documents table whose extra columns clash with names used inside."""
    rows = [(start + at, text, "en", "src0", len(text or ""), at, at) for at, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, key long, hash long").repartition(5)
