from pyspark.sql import functions as F

from steerage.operators import encode
from steerage.operators.codes import value_codes, with_codes
from steerage.plans.passengers import prepared


def test_codes_equal_those_of_a_small_vocabulary(spark, tiny_dir):
    features = prepared(spark, tiny_dir)
    vocab = encode.Vocabulary.fit(encode.training_rows(features))
    codes = value_codes(encode.training_rows(features))
    assert sorted((row["feature"], row["code"], row["value"]) for row in codes.collect()) == sorted((name, at, str(value)) for name, values in vocab.values.items() for at, value in enumerate(values))
    expected = encode.ordinal_encode(features, vocab)
    for frequent in (1, 100):
        got = with_codes(features, codes, frequent=frequent).select(expected.columns)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_two_million_values(spark):
    count = 2_000_000
    # Value 7 holds a third of all rows.
    rows = spark.range(3 * count // 2).select(F.when(F.col("id") < count, F.col("id")).otherwise(7).alias("number"))
    rows = rows.withColumn("text", F.lpad(F.col("number").cast("string"), 9, "0"))
    codes = value_codes(rows, ("number", "text"))
    encoded = with_codes(rows.withColumn("id", F.col("number")), codes, ("number", "text"), frequent=1000)
    wrong = encoded.where("number <> id OR text <> id")
    assert tuple(encoded.agg(F.count("*"), F.count_distinct("text")).head()) == (3 * count // 2, count) and wrong.count() == 0
    unseen = spark.createDataFrame([("x",), (None,), ("000000003",)], "text string")
    assert sorted(row["text"] for row in with_codes(unseen, codes, ("text",)).collect()) == [-1, -1, 3]
