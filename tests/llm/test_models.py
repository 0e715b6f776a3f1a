"""The trained operators: held-out accuracy on stored documents, and odd rows."""

from __future__ import annotations

from marquee.llm import language, quality, toxicity
from tests.llm.made_up import documents, odd_rows, prose


def labelled(spark, root, column):
    return {r.doc_id: r[column] for r in spark.read.parquet(f"{root}/labels.parquet").collect() if r[column] is not None}


def auc(pairs: list[tuple[float, int]]) -> float:
    good, bad = [s for s, y in pairs if y], [s for s, y in pairs if not y]
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


def test_languages_of_held_out_documents(spark, medium_root):
    rows = {r.doc_id: r for r in language.identify_languages(spark, medium_root).collect()}
    docs = spark.read.parquet(f"{medium_root}/documents.parquet").where("lang is not null").collect()
    asked = [(r.lang, rows[r.doc_id].lang_pred) for r in docs if rows[r.doc_id].held_out and rows[r.doc_id].lang_pred != "und"]
    assert len(asked) > 100 and sum(a == b for a, b in asked) / len(asked) > 0.97


def test_languages_of_odd_rows(spark):
    train = documents(spark, [(i, prose(i, 50)) for i in range(9)])
    model = language.LanguageModel.fit(train)
    docs = documents(spark, odd_rows())
    found = docs.select("text", model.predict(spark, "text").alias("found")).collect()
    assert len(found) == len(odd_rows())
    for r in found:
        lettered = any(c.isalpha() for c in r.text or "")
        assert (r.found.lang != "und") == lettered and 0 <= r.found.score <= 1
    kept = language.keep_languages(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(any(c.isalpha() for c in t or "") for _, t in odd_rows())
    assert kept.where("lang is null").count() == 0
    empty = documents(spark, [])
    nothing = language.LanguageModel.fit(empty)
    assert {r[0].lang for r in docs.select(nothing.predict(spark, "text")).collect()} == {"und"}
    assert language.keep_languages(empty, model).count() == 0
    assert language.keep_languages(docs, nothing).count() == kept.count()


def test_unwanted_languages_go(spark):
    """Two invented languages with letters of their own; the unlabelled texts are told apart by the model."""
    other = lambda i: prose(i, 40).translate(str.maketrans("aeiourl", "oouuapb"))
    rows = [(i, (other if i % 2 else lambda n: prose(n, 40))(i), [None, "xa", "xb"][(i > 9) * (1 + i % 2)]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = language.keep_languages(docs, language.LanguageModel.fit(docs), ["xa"]).collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 40, 2)) and {r.lang for r in kept} == {"xa"}


def test_toxicity_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = labelled(spark, root, "toxic")
    asked = [(r, labels[r.doc_id]) for r in toxicity.score_toxicity(spark, root).collect() if r.held_out and r.doc_id in labels]
    caught = [r.predicted for r, y in asked if y]
    wrong = [r.predicted for r, y in asked if not y]
    assert auc([(r.score, y) for r, y in asked]) > 0.9
    # About a fifth of the texts marked toxic have no abusive word, so nothing in them tells.
    assert sum(caught) / len(caught) > 0.75 and sum(wrong) / len(wrong) < 0.02


def test_toxicity_of_odd_rows(spark):
    """The abusive word is invented for this test."""
    rows = [(f"{prose(i, 40)} {'grumblewort ' * (i % 2)}", i % 2) for i in range(200)]
    train = spark.createDataFrame(rows, "text string, toxic int")
    docs = documents(spark, [*odd_rows(), (70, f"you {'grumblewort'} {prose(900, 30)}")])
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.toxicity(docs, train).alias("score")).collect()}
    assert scores[70] > 0.6 and scores[7] < 0.4 and all(0 <= s <= 1 for s in scores.values())
    none = documents(spark, [])
    assert none.select(toxicity.toxicity(none, train.limit(0)).alias("score")).count() == 0
    assert {r[0] for r in docs.select(toxicity.toxicity(docs, train.limit(0))).collect()} == {0.5}


def test_abuse_in_ordinary_words(spark):
    """An insult invented for this test is made of words that ordinary texts have too, only never in a row."""
    insult = "your stone lamp sings".split()
    scattered = lambda i: " ".join(f"{insult[(i + k) % 4]} {prose(7 * i + k, 8)}" for k in range(4))
    rows = [(f"{prose(i, 20)} {' '.join(insult) if i % 4 == 0 else scattered(i)} {prose(-i, 20)}", int(i % 4 == 0)) for i in range(400)]
    train = spark.createDataFrame(rows, "text string, toxic int")
    docs = documents(spark, [(1, f"{prose(901, 30)} {' '.join(insult)} {prose(902, 9)}"), (2, scattered(903)), (3, f"{' '.join(insult)}"), (4, prose(904, 60))])
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.toxicity(docs, train).alias("score")).collect()}
    assert min(scores[1], scores[3]) > 0.6 and max(scores[2], scores[4]) < 0.2


def test_quality_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = labelled(spark, root, "quality")
    found = quality.score_quality(spark, root).collect()
    assert len(found) == spark.read.parquet(f"{root}/documents.parquet").count()
    asked = [(r, labels[r.doc_id]) for r in found if r.held_out and r.doc_id in labels]
    assert auc([(r.score, y) for r, y in asked]) > 0.85


def test_quality_of_odd_rows(spark):
    docs = documents(spark, odd_rows())
    for labels in ([], [(7, 1)], [(7, 1), (8, 1), (13, 0), (3, 0), (None, 1)]):
        found = quality.score(docs, spark.createDataFrame(labels, "doc_id bigint, quality int"), "source", "lang").collect()
        assert len(found) == len(odd_rows()) and all(0 <= r.score <= 1 for r in found)
    assert quality.score(documents(spark, []), spark.createDataFrame([], "doc_id bigint, quality int"), "source", "lang").count() == 0


def test_sparse_sites_are_drawn_to_the_whole(spark):
    """One good document says little about a site; many say much."""
    rows = [("large", "a", 0.95)] * 60 + [("poor", "a", 0.05)] * 60 + [("small", "a", 0.95)] * 2 + [("large", "a", 0.5), ("poor", "a", 0.5), ("small", "a", 0.5)]
    found = quality.combine(spark.createDataFrame(rows, "site string, path string, chance double")).where("chance = 0.5").collect()
    score = {r.site: r.score for r in found}
    assert score["large"] > score["small"] > 0.5 > score["poor"]
