import random

from pyspark.sql import functions as F

from steerage.llm import language, toxicity
from tests.llm.corpus import ODD_TEXTS, documents, invented_texts

# Invented words with the letters that tell the two made-up languages apart.
SOUNDS = {"aa": ["ska", "tro", "vik", "lund", "berg"], "bb": ["ola", "mare", "cielo", "punto", "zia"]}


def spoken(seed, lang, count):
    draw = random.Random(seed)
    return [" ".join(draw.choice(SOUNDS[lang]) + draw.choice(SOUNDS[lang]) for _ in range(draw.randint(3, 40))) for _ in range(count)]


def test_languages_of_unseen_texts(spark):
    known = [(text, lang) for lang in SOUNDS for text in spoken(1, lang, 80)] + [(None, "aa"), ("ska", None)]
    model = language.train(spark.createDataFrame(known, "text string, lang string"))
    for lang in SOUNDS:
        found = language.identify(documents(spark, spoken(2, lang, 50)), model)
        assert found.where((F.col("lang_pred") == lang) & (F.col("score") > 0.5) & (F.col("score") <= 1)).count() >= 48
    odd = {row.doc_id: row for row in language.identify(documents(spark, ODD_TEXTS), model).collect()}
    assert [odd[at].lang_pred for at in (0, 1, 2, 6)] == ["und"] * 4 and len(odd) == len(ODD_TEXTS)


def test_nothing_to_learn_languages_from(spark):
    docs = documents(spark, ["some text"])
    assert language.train(docs.where("false")) is None
    assert language.identify(docs, None).head().lang_pred == "und"


def test_toxic_words_count_and_group_names_do_not(spark):
    # The insult is made up. Toxic texts mention one group far more often.
    draw, texts = random.Random(3), invented_texts(6, 600, 30)
    toxic = [at % 5 == 0 for at in range(len(texts))]
    said = [text + (" grobnik" if bad else "") + (" women" if bad and draw.random() < 0.8 or draw.random() < 0.1 else "") for text, bad in zip(texts, toxic, strict=True)]
    labels = spark.createDataFrame([(at, int(bad)) for at, bad in enumerate(toxic)], "doc_id long, toxic int")
    model = toxicity.train(documents(spark, said), labels)
    plain = invented_texts(7, 40, 30)
    scores = [row.score for row in toxicity.score(documents(spark, [*plain, *(f"{text} grobnik" for text in plain), *(f"{text} women" for text in plain)]), model).orderBy("doc_id").collect()]
    assert sum(score < 0.7 for score in scores[:40]) == 40
    assert sum(score >= 0.7 for score in scores[40:80]) >= 38
    assert sum(score < 0.7 for score in scores[80:]) == 40


def test_toxicity_of_odd_rows_and_without_labels(spark):
    docs = documents(spark, ODD_TEXTS)
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [row.score for row in toxicity.score(docs, model).collect()] == [0.5] * len(ODD_TEXTS)
    assert toxicity.score(docs.where("false"), model).count() == 0
