import os

import corpus_pipeline
from tests.llm.corpus import ODD_TEXTS, documents, invented_texts


def test_stages_keep_clean_documents_and_columns(spark, scratch_dir):
    passage = " ".join(f"w{letter}{other}" for letter in "abcdef" for other in "ghijkl")
    question = "On Monday the baker Tom sold 12 loaves to Anna and 12 rolls to Ben, then Tom walked 3 km home."
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    own = [f"{text} end{at}" for at, text in enumerate(invented_texts(seed, 1)[0] for seed in range(4))]
    # Enough lines of its own that the shared passage alone makes it no near copy.
    start = "def f(x):\n    y = x + 1\n    z = y * y\n    return z if z > x else y"
    code = f"{start}\n\n{passage}\n\n    # last line"
    texts = [passage, own[0], own[0], code, passage + " " + passage, f"{own[1]}. {question}", *own[2:], *ODD_TEXTS]
    docs = documents(spark, texts)

    left = corpus_pipeline.keep_one_of_each(spark, docs, scratch_dir)
    assert left.columns == docs.columns
    ids = {row.doc_id for row in left.collect()}
    assert 1 in ids and 2 not in ids and {3, 5, 6, 7} <= ids

    cut = corpus_pipeline.cut_repeats(spark, docs, scratch_dir)
    assert cut.columns == docs.columns
    kept = {row.doc_id: (row.text, row.n_chars) for row in cut.collect()}
    code_left = f"{start}\n\n    # last line"
    assert kept[3] == (code_left, len(code_left)) and 2 not in kept and 4 not in kept
    assert all(kept[at][0] == texts[at] for at in range(len(texts)) if at not in (2, 3, 4))

    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch_dir)
    assert clean.columns == docs.columns
    assert {row.doc_id for row in clean.collect()} == set(range(len(texts))) - {5}

    for stage in (corpus_pipeline.keep_one_of_each, corpus_pipeline.cut_repeats, corpus_pipeline.drop_benchmark_leaks):
        assert stage(spark, docs.where("false"), scratch_dir).count() == 0
    assert corpus_pipeline.encode(spark, docs, scratch_dir).count() == len(texts)
