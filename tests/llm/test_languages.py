"""Languages of texts: Viterbi against all sequences, held-out accuracy, and texts in two languages."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.languages import SWITCH, best_languages, document_languages, label_languages, learn_languages


def test_best_languages_equal_a_search_of_all_sequences():
    rng = np.random.default_rng(3)
    sizes = np.array([5, 0, 1, 6, 3])
    scores = rng.normal(0, 12, (sizes.sum(), 3))
    want = []
    for rows in np.split(scores, np.cumsum(sizes)[:-1]):
        value = lambda path: sum(r[k] for r, k in zip(rows, path)) - SWITCH * sum(a != b for a, b in zip(path, path[1:]))
        want += max(itertools.product(range(3), repeat=len(rows)), key=value)
    assert best_languages(scores, sizes).tolist() == want


def test_held_out_documents(spark, sf01):
    true = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang", (F.length("text") > 200).alias("long"))
    rows = document_languages(spark, sf01).join(true, "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 100 and np.mean([r.lang_pred == r.lang for r in rows if r.long]) > 0.98
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.95


@pytest.fixture(scope="module")
def model(spark):
    # Made-up examples.
    known = [("the cat and the dog are in the house with the other ones", "en"), ("der hund und die katze sind nicht in dem haus", "de"),
             ("кошка и собака живут в этом доме", "ru"), (None, "en"), ("x", None), ("", "fr")]
    return learn_languages(spark.createDataFrame(known * 50, "text string, lang string"))


def test_mixed_and_odd_texts(spark, model):
    english, german = "The dog and the cat are with the others in the house. ", "Die Katze und der Hund sind nicht in dem Haus. "
    texts = [english + german * 2, "The dog и кошка", None, "", "12 !", "日本語", "the", english * 3000]
    rows = label_languages(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, spans int"), model).collect()
    got = {r.doc_id: r for r in rows}
    assert [got[i].lang for i in range(8)] == ["de", "en", "und", "und", "und", model.languages[model.usual], "en", "en"]
    spans = [(s.lang, texts[0][s.start : s.end]) for s in got[0].spans]
    assert spans == [("en", english[:-2]), ("de", (german * 2)[:-2])]
    assert [s.lang for s in got[1].spans] == ["en", "ru"] and 0.5 < got[0].share < 0.7
    assert all(0 <= r.share <= 1 for r in rows) and got[5].share == 0


def test_without_known_texts(spark, docs, no_docs, model):
    assert learn_languages(no_docs) is None and label_languages(no_docs, model).count() == 0
    assert {(r.lang, r.share, len(r.spans)) for r in label_languages(docs, None).collect()} == {("und", 0.0, 0)}
