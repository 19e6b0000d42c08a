import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from steerage.llm import decontaminate, licences, neighbours, url_trust
from tests.llm.corpus import ODD_TEXTS, documents, invented_texts


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((30, 24))
    vectors = (centres[draw.integers(0, 30, 1500)] + 0.4 * draw.standard_normal((1500, 24))) * draw.uniform(0.5, 1.5, (1500, 1))
    vectors[200:230] = vectors[100]
    rows = [(at, vector.tolist(), 0) for at, vector in enumerate(vectors)]
    odd = [(2000, None, 0), (2020, [0.0] * 24, 0), (2040, [float("nan")] * 24, 0), (2060, [None] + [1.0] * 23, 0), (2080, [1.0], 0), (2100, [], 0)]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>, query int")
    found = {}
    for row in neighbours.nearest(table).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert sorted(found) == list(range(0, 1500, 20))
    hits = 0
    for query, got in found.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:20]
        assert len(got) == 20 and query not in dict(got)
        assert got == sorted(got, key=lambda one: (-one[1], one[0]))
        assert np.allclose([score for _, score in got], scores[[vec for vec, _ in got]])
        hits += len({vec for vec, _ in got} & set(best.tolist()))
    assert hits >= 0.9 * 20 * len(found)
    assert neighbours.nearest(table.where("vec_id IN (0, 1, 2)")).count() == 2
    assert neighbours.nearest(table.where("vec_id > 1999 AND vec_id < 2080")).count() == 0


def test_curves_bring_neighbours_together():
    draw = np.random.default_rng(2)
    groups = np.repeat(np.arange(200), 25)
    vectors = draw.standard_normal((200, 32))[groups] + 0.05 * draw.standard_normal((5000, 32))
    lengths = np.linalg.norm(vectors, axis=1)
    rest = np.sqrt(lengths.max() ** 2 - lengths**2)

    def within_reach(keys):
        """Share of pairs of one group that lie within 50 places on any curve."""
        near = np.zeros((5000, 24), dtype=bool)
        for key in keys:
            place = np.argsort(np.argsort(key, kind="stable"))
            others = np.array([[at for at in range(25 * group, 25 * group + 25)] for group in range(200)])[groups]
            others = others[others != np.arange(5000)[:, None]].reshape(5000, 24)
            near |= np.abs(place[others] - place[:, None]) <= 50
        return near.mean()

    assert within_reach([neighbours._curve_keys(vectors, rest, lengths.max(), curve) for curve in range(neighbours.CURVES)]) > 0.9
    assert within_reach([draw.permutation(5000) for _ in range(neighbours.CURVES)]) < 0.3


def test_clustered_vectors_are_found_on_short_stretches(spark):
    draw = np.random.default_rng(3)
    vectors = np.repeat(draw.standard_normal((400, 16)), 25, axis=0) + 0.02 * draw.standard_normal((10_000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(at, vector.tolist()) for at, vector in enumerate(vectors)], "vec_id long, embedding array<double>")
    distinct = table.selectExpr("vec_id first", "embedding vector", "int(vec_id % 20 = 0) asks", "1D length")
    reach = neighbours._reach(distinct, neighbours._on_curves(distinct, 1.0), 20)
    assert 2 * reach * neighbours.CURVES < 10_000
    found = {}
    for row in neighbours.nearest(table).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    scores = vectors[::20] @ vectors.T
    scores[np.arange(500), np.arange(0, 10_000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert sum(len(found[20 * at] & set(row.tolist())) for at, row in enumerate(best)) >= 0.9 * best.size


def test_hilbert_keys_visit_neighbouring_cells():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    walk = cells[np.argsort(neighbours.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_licences(spark):
    texts = ODD_TEXTS + [
        "Released UNDER the MIT-License. Mit under the mit license", "Apache License, Version 2.0", "CC BY-NC 4.0 cc by nc",
        "This work is licensed under the GNU General Public License, version 3.", "licensed under general public talk about gnu version 3",
        "x " * 5000 + "under the MIT license " + "y " * 10, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ]
    rows = licences.scan_licences(documents(spark, texts)).orderBy("doc_id").collect()
    base = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for text, row in zip(texts, rows, strict=True):
        small = "".join(chr(ord(letter) + 32) if "A" <= letter <= "Z" else letter for letter in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
        found = [(at, label) for phrase, label in base.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in found]
        assert tuple(row)[1:6] == (len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found})))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert [row.labels for row in rows[len(ODD_TEXTS) :]] == ["mit", "apache-2", "cc-by-nc", "gpl-3", "", "mit", "mit"]
    assert licences.scan_licences(documents(spark, texts).where("false")).count() == 0


def test_every_licence_of_a_file_is_found(spark):
    notices = {label: text for label, text, _ in licences.TEMPLATES}
    gpl = "this is " + notices["gpl-3"]
    texts = [f"{notices['bsd']} the following. {gpl}", " and so on. ".join(notices.values()), *[gpl] * 5]
    rows = licences.scan_licences(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.labels for row in rows] == ["bsd,gpl-3", ",".join(sorted(notices)), *["gpl-3"] * 5]


def test_a_notice_needs_only_its_key_phrase(spark):
    texts = ["Distributed under the GNU General Public License version 3", *[f"so {key} so" for _, _, key in licences.TEMPLATES]]
    rows = licences.scan_licences(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.labels for row in rows] == ["gpl-3", *[label for label, _, _ in licences.TEMPLATES]]


def test_changed_notices_equal_looking_at_every_place(spark):
    draw = np.random.default_rng(8)
    notices = [text.replace(".", " ").split() for _, text, _ in licences.TEMPLATES + licences.WHOLE]
    texts = [" ".join(words) for words in notices]
    for at in range(120):
        # Notices with words replaced, left out and added, made up for the test.
        words = list(notices[at % len(notices)])
        for _ in range(draw.integers(1, 12)):
            place = draw.integers(0, len(words))
            words[place : place + draw.integers(0, 2)] = ["changed"] * draw.integers(0, 2)
            words = words or ["x"]
        texts.append(" ".join(["so"] * draw.integers(0, 6) + words + notices[draw.integers(0, len(notices))][: draw.integers(0, 30)]))
    index = licences.index_notices(Counter(word for text in texts for word in set(text.split())))

    def stands(words, template):
        pairs = [(start, sum(start <= at - place <= start + licences.SHIFT for word, place in template.places.items() for at in np.flatnonzero(words == word)))
                 for start in range(-len(notices[-2]), len(words))]
        near = [start + shift + template.phrase_at for start, aligned in pairs if aligned >= template.least for shift in range(-licences.SHIFT, licences.SHIFT + 1)]
        return any(at >= 0 and words[at : at + len(template.phrase)].tolist() == template.phrase for at in near)

    rows = licences.scan_licences(documents(spark, texts)).orderBy("doc_id").collect()
    by_key = 0
    for text, row in zip(texts, rows, strict=True):
        expected = {template.label for template in index if stands(np.array(text.split()), template)} | set(filter(None, row.base_labels.split(",")))
        assert set(filter(None, row.labels.split(","))) == expected
        by_key += expected <= {label for label, _, key in licences.TEMPLATES if f" {key} " in f" {text} "}
    # Some notices are recognised although their key phrase was changed.
    assert by_key < len(texts) - 10


def test_whole_notices_are_told_apart(spark):
    changed = [(label, text.replace("hereby", "herewith").replace("source and binary", "source or binary").replace("unencumbered", "unburdened").replace("for any purpose", "for all purposes")) for label, text, _ in licences.WHOLE]
    docs = documents(spark, [text for _, text in changed] + [phrase for _, _, phrase in licences.WHOLE if phrase.startswith("the software")])
    rows = licences.scan_licences(docs.unionAll(docs)).orderBy("doc_id").collect()
    assert [row.labels for row in rows[::2]] == [label for label, _ in changed] + ["", ""]
    assert rows[::2] == rows[1::2]


def test_url_rules_and_spread_of_distrust(spark):
    link = '<a href="https://{}/x">'.format
    pages = [
        ("http://A.example.NET/en/1?q", None, "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://a.example.net/fr/1", "", "a.example.net", "/fr/1", "net/", "block"),
        ("https://notexample.com/de/1", "", "notexample.com", "/de/1", None, "allow"),
        ("https://x.example.com/de/1#t", "", "x.example.com", "/de/1", "example.com/de/", "block"),
        ("https://w.org/fr/", link("friend.com") * 2, "w.org", "/fr/", "org/fr/", "allow"),
        ("https://bad.net/", "", "bad.net", "/", "net/", "block"),
        ("https://farm.com/a", link("bad.net"), "farm.com", "/a", None, "block"),
        ("https://friend.com/a", "<p>", "friend.com", "/a", None, "allow"),
        ("mailto:x", link("bad.net"), "", "", None, "allow"),
        (None, None, "", "", None, "allow"),
    ]
    table = spark.createDataFrame([(at, url, html, "x") for at, (url, html, *_) in enumerate(pages)], "page_id long, url string, html string, host string")
    got = [tuple(row)[1:] for row in url_trust.judge_urls(table).orderBy("page_id").collect()]
    assert got == [page[2:] for page in pages]
    assert url_trust.judge_urls(table.where("false")).count() == 0


def test_distrust_reaches_hosts_whatever_the_number_of_blocked_ones(spark):
    blocked = spark.range(20_000).selectExpr("id page_id", "concat('http://h', id, '.net/') url", "'' html")
    link = '<a href="http://h0.net/">'
    linking = spark.createDataFrame([(-1, "http://one.com/", link), (-2, "http://many.com/", link * 10_000)], blocked.schema)
    rows = url_trust.judge_urls(blocked.unionAll(linking)).where("page_id < 0").collect()
    assert [row.verdict for row in rows] == ["block", "block"]


def test_trust_and_distrust_equal_solved_equations(spark):
    draw = np.random.default_rng(4)
    counts = draw.integers(1, 9, (40, 40)) * (draw.random((40, 40)) < 0.08)
    np.fill_diagonal(counts, 0)
    trusted, blocked = np.arange(40) % 9 == 1, np.arange(40) % 9 == 2
    links = spark.createDataFrame([(f"h{at}", f"h{to}", int(counts[at, to])) for at, to in np.argwhere(counts)], "origin string, target string, links long")
    seeds = spark.createDataFrame([(f"h{at}", 1 if trusted[at] else -1) for at in np.flatnonzero(trusted | blocked)], "host string, kind int")
    shares = 0.85 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    rank = lambda sources: np.linalg.solve(np.eye(40) - shares.T, sources.astype(float))
    trust = rank(trusted) / rank(np.ones(40))
    distrust = np.linalg.solve(np.eye(40) - shares * ~blocked[:, None], blocked.astype(float))
    rows = url_trust.spread(links, seeds).collect()
    assert {row.host for row in rows} >= {f"h{at}" for at in np.flatnonzero(counts.sum(axis=0) + counts.sum(axis=1) + trusted + blocked)}
    for row in rows:
        assert abs(row.trust - trust[int(row.host[1:])]) < 2e-3 and abs(row.distrust - distrust[int(row.host[1:])]) < 2e-3


def test_one_bad_link_among_many_blocks_no_host(spark):
    link = '<a href="http://{}/">'.format
    good = "".join(link(f"good{at}.com") for at in range(999))
    mostly_bad = link("bad.net") * 7 + link("good1.com") * 3
    chain = [(f"http://c{at}.com/", link(f"c{at - 1}.com" if at else "bad.net")) for at in range(12)]
    pages = [("http://bad.net/", ""), ("http://portal.com/", good + link("bad.net")), ("http://farm.com/", mostly_bad), *chain, ("http://loop.com/", link("c11.com")), ("http://farm.com/", None)]
    table = spark.createDataFrame([(at, *page) for at, page in enumerate(pages)], "page_id long, url string, html string")
    verdicts = [row.verdict for row in url_trust.judge_urls(table).orderBy("page_id").collect()]
    # The chance to end up at the blocked host falls by 0.85 a link: 0.52 after four, 0.44 after five.
    assert verdicts == ["block", "allow", "block", *["block"] * 4, *["allow"] * 8, "allow", "block"]


def test_leaks_as_they_are_and_with_other_names_and_numbers(spark):
    question = "On Monday the baker Tom sold 12 loaves to Anna and 12 rolls to Ben, then Tom walked 3 km home. How many loaves did Anna buy?"
    changed = question.replace("Tom", "Karl").replace("12", "3,500").replace("Anna", "Eva").replace("km", "miles")
    mixed = changed.replace("Karl walked", "Otto walked")
    noise = invented_texts(8, 6, 60)
    texts = [f"{noise[0]}. {question} {noise[1]}", f"{noise[2]}. {changed} {noise[3]}", mixed, noise[4], question[:40], *ODD_TEXTS]
    items = spark.createDataFrame([(3, question), (7, question), (8, "too short"), (9, None), (10, noise[5])], "item_id long, text string")
    rows = decontaminate.find_leaks(documents(spark, texts), items).orderBy("doc_id").collect()
    assert [(row.leaked, row.item_id, row.changed) for row in rows[:2]] == [(True, 3, False), (True, 3, True)]
    assert not any(row.leaked for row in rows[2:]) and len(rows) == len(texts)
    assert decontaminate.find_leaks(documents(spark, texts), items.where("false")).where("leaked").count() == 0
    assert decontaminate.find_leaks(documents(spark, texts).where(F.lit(False)), items).count() == 0


def test_added_and_dropped_words_hide_no_leak(spark):
    words = [f"w{letter}{other}" for letter in "abcdef" for other in "ghijkl"]
    half = len(words) // 2
    texts = [[*words[:half], "new", *words[half:]], words[: half - 1] + words[half:], words[:half] + ["new"] * 100 + words[half:], words[half:] + words[:half]]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    rows = decontaminate.find_leaks(documents(spark, [" ".join(text) for text in texts]), items).orderBy("doc_id").collect()
    assert [(row.leaked, row.matched_words) for row in rows] == [(True, 36), (True, 35), (False, 0), (False, 0)]


def test_one_other_number_hides_no_leak(spark):
    question = "On Monday the baker Tom sold 3 loaves to Anna and 4 rolls to Ben, then Tom walked 12 km home in 12 minutes. How many loaves did Anna buy?"
    slip = question.replace("12 minutes", "13 minutes")
    merged = question.replace("3 loaves", "5 loaves").replace("4 rolls", "5 rolls")
    renamed = slip.replace("Tom", "Karl").replace("Anna", "Eva")
    one_name = question.replace("Tom", "Karl").replace("Anna", "Karl").replace("Ben", "Karl")
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    rows = decontaminate.find_leaks(documents(spark, [question, slip, merged, renamed, one_name]), items).orderBy("doc_id").collect()
    assert [(row.leaked, row.changed) for row in rows] == [(True, False), (True, False), (True, True), (True, True), (False, False)]


def test_short_items_and_items_of_names_and_numbers_leak(spark):
    questions = ["What is the capital of France?", "12 + 30 + 7 + 18 - 5 + 44 - 9 + 61 = 158", "among them Anna Ben Carla David Emil Frida Georg Hanna Ivan Judith", "Who won?"]
    texts = [f"they asked, {question} and went on" for question in questions]
    others = ["they asked, What is the size of it and went on", "12 + 30 + 7 + 18 - 5 + 44 - 8 + 61 = 159", "Who has won?"]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    rows = decontaminate.find_leaks(documents(spark, texts + others), items).orderBy("doc_id").collect()
    assert [(row.item_id, row.changed) for row in rows] == [(at, False) for at in range(4)] + [(None, False)] * 3


def test_short_items_of_common_words_are_no_leak(spark):
    questions = ["Yes", "It is", "What is the capital of France?"]
    texts = ["She said yes and left the room.", "It is late, and it is dark. " * 20, "Quiz: what is the capital of France? Paris.", "yes"]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    docs = documents(spark, texts)
    rows = decontaminate.find_leaks(docs.unionAll(docs), items).orderBy("doc_id").collect()
    assert [row.item_id for row in rows] == [None] * 4 + [2, 2, None, None]
    assert not decontaminate.find_leaks(docs, items.where("item_id = 0")).where("leaked").count()


def test_a_shared_instruction_multiplies_no_rows(spark, monkeypatch):
    told = "read each of these lines with care and then choose the right answer"
    own = invented_texts(12, 30, 18)
    questions = [f"{told} {text}" for text in own] + [told, f"{told} {own[0][:20]}"]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    docs = documents(spark, [told] * 40 + [f"so {text} so" for text in questions[:6]] + [f"{text} so" for text in own[:6]])
    joined = []

    def counted(matches, known, join=decontaminate.matching_windows):
        found = join(matches, known)
        joined.append({row.item_id for row in found.where("id < 40").select("item_id").distinct().collect()})
        return found

    monkeypatch.setattr(decontaminate, "matching_windows", counted)
    rows = sorted(map(tuple, decontaminate.find_leaks(docs, items).collect()))
    monkeypatch.setattr(decontaminate, "SHARED_ITEMS", 1000)
    assert rows == sorted(map(tuple, decontaminate.find_leaks(docs, items).collect()))
    assert sum(row[1] for row in rows) >= 46
    # Documents with nothing but the instruction meet only the items that it mostly makes up.
    different = {questions.index(text) for text in questions}
    assert joined == [{at for at in different if len(told.split()) >= 0.6 * len(questions[at].split())}, different]
    assert len(joined[0]) < len(joined[1]) / 2


def test_random_texts_hold_no_leak(spark):
    draw = random.Random(9)
    items = spark.createDataFrame([(at, text) for at, text in enumerate(invented_texts(10, 20))], "item_id long, text string")
    others = [" ".join(draw.choice("the of and to in that is for".split()) + str(draw.randrange(90)) for _ in range(80)) for _ in range(50)]
    assert decontaminate.find_leaks(documents(spark, others), items).where("leaked").count() == 0
