import random

import numpy as np
import pytest

from postmask.llm.common import read_table
from postmask.llm.toxicity import FEATURES, Rows, fit_chain, predict, score, train, word_features


def test_word_features():
    f = lambda t: set(word_features(np.frombuffer(t.encode(), np.uint8)).tolist())
    assert f("") == set() and f(" ,. \n") == set()
    assert f("Stone river") == f("river, STONE!") != f("stone")
    assert len(f("nasty") & f("nastiest")) == 1 and len(f("nastier") & f("nastiest")) == 2
    assert len(f("one two three")) <= 9 and max(f("one two three")) < FEATURES


def test_later_categories_use_earlier_ones():
    rng = np.random.default_rng(1)
    n = 600
    first = rng.random(n) < 0.4
    lists = [np.unique(np.r_[rng.integers(100, 900, 30), [7] * a]).astype(np.int32) for a in first.astype(int)]
    labels = np.c_[first, first].astype(int)
    rows = Rows.of(lists)
    chain = fit_chain(rows, labels)
    assert chain[1].earlier[0] > 0
    assert ((predict(chain, rows) > 0.5) == labels).mean() > 0.98


def test_one_class_only():
    rows = Rows.of([np.array([1, 2], np.int32), np.array([], np.int32)])
    assert (predict(fit_chain(rows, np.zeros((2, 1))), rows) < 0.5).all()


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels").dropna()
    held = labels.where("doc_id % 4 = 0")
    categories = ["quality", "toxic"]
    chain = train(docs, labels.where("doc_id % 4 != 0"), categories)
    rows = score(docs, chain, categories).join(held, "doc_id").collect()
    toxic = [r for r in rows if r.toxic]
    clean = [r for r in rows if not r.toxic]
    assert toxic and clean
    # Some documents of this table are labelled toxic without any telling word.
    assert sum(r.p_toxic > 0.5 for r in toxic) / len(toxic) > 0.7
    assert sum(r.p_toxic > 0.5 for r in clean) / len(clean) < 0.005


def test_odd_rows(spark):
    rng = random.Random(1)
    text = lambda bad: " ".join(rng.choice(["ash", "elm", "oak"]) for _ in range(20)) + (" nasty" if bad else "")
    docs = [(i, text(i % 2), 0.5) for i in range(200)] + [(200, None, 0.0), (201, "", None), (202, "x" * 400_000, 0.0)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, p_toxic double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (3000, None)], "doc_id long, toxic int")
    chain = train(docs, labels, ["toxic"])
    found = {r.doc_id: r.p_toxic for r in score(docs, chain, ["toxic"]).collect()}
    assert len(found) == 203
    assert all((found[i] > 0.5) == bool(i % 2) for i in range(200))
    assert score(docs.limit(0), chain, ["toxic"]).collect() == []
    assert len(train(docs.limit(0), labels, ["toxic"])) == 1


@pytest.mark.parametrize("most_rows", [50])
def test_training_rows_are_bounded(spark, most_rows):
    docs = spark.createDataFrame([(i, f"w{i % 2}") for i in range(300)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")
    found = score(docs, train(docs, labels, ["toxic"], most_rows), ["toxic"]).collect()
    assert all((r.p_toxic > 0.5) == bool(r.doc_id % 2) for r in found)
