"""Toxicity grades and language-model scores on texts made up for the tests."""

import random

import numpy as np

from keyloom.llm import pseudo_likelihood, toxicity

random.seed(5)
WORDS = [f"{a}{b}" for a in ("ba", "ce", "di", "fo", "gu") for b in ("la", "me", "ni", "po", "ru", "st")]


def sentence(n=40):
    return " ".join(random.choices(WORDS, k=n))


def text_scorer(model):
    """A function from a text to its summed log-probability, with all of the model's counts in memory."""
    rows = model.counts.select("keys", "totals").collect()
    known, totals = (np.frombuffer(b"".join(r[c] for r in rows), t) for c, t in (
        ("keys", np.uint64), ("totals", np.int64)))
    order = np.argsort(known)

    def score(text):
        block = pseudo_likelihood.Block()
        block.add(text)
        sequence, hashes, endings = block.arrays()
        keys, _, pair_at = pseudo_likelihood.keys_of(sequence, hashes)
        found = pseudo_likelihood.look_up(keys, known[order], totals[order])
        return float(model.predictor.score(np.array(block.sizes), sequence, hashes, endings, pair_at, found)[0])

    return score


def test_toxicity_on_held_out_texts(spark, documents):
    texts = [sentence() + (" grumblefoo" * random.randint(1, 5) if i % 4 == 0 else "") for i in range(600)]
    docs = documents([*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(1, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert list(model.thresholds) == sorted(model.thresholds)
    found = {r.doc_id: r.severity for r in toxicity.score(docs, model).collect()}
    right = sum((found[i] >= toxicity.TOXIC_SEVERITY) == (i % 4 == 0) for i in range(400, 600))
    assert right >= 196 and found[600] < 0.5 and found[601] < 0.5
    severity = model.scorer()
    assert severity("grumblefoo " * 9) > severity("grumblefoo") > severity("bala")


def test_training_rows_are_cut_before_they_meet(spark):
    labels = spark.range(3000).selectExpr("id doc_id", "cast(id % 3 as int) toxic")
    chosen = toxicity.training_rows(labels, 600)
    assert {r.toxic: r["count"] for r in chosen.groupBy("toxic").count().collect()} == {0: 600, 1: 600}
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert plan.count("TakeOrderedAndProject") >= 2 and "Window" not in plan


def test_without_toxic_labels_nothing_is_toxic(spark, documents):
    docs = documents(["some text", None])
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.severity < 0.01 for r in toxicity.score(docs, model).collect())


def test_word_order_of_the_corpus_scores_higher(documents):
    cycle = WORDS * 2
    texts = [" ".join(cycle[k:k + 12]) for k in range(30)] * 10
    docs = documents([*texts, None, ""])
    model = pseudo_likelihood.train(docs)
    rows = {r.doc_id: r for r in pseudo_likelihood.score(docs, model).collect()}
    score = text_scorer(model)
    for i, text in enumerate(texts[:30]):
        words = text.split()
        random.shuffle(words)
        assert score(text) > score(" ".join(words))
        assert abs(rows[i].log_likelihood - score(text)) < 1e-6 and rows[i].n_words == 12
    assert (rows[300].n_words, rows[300].log_likelihood, rows[300].mean_log_likelihood) == (0, 0.0, None)


def test_rare_words_are_predicted_from_their_neighbours(spark, documents, tmp_path):
    frequent = " ".join(f"the{i}" for i in range(120))
    texts = [frequent] * 20 + ["the1 oldest castlezz stands", "the2 fresh pretzelzz tastes"] * 10
    docs = documents(texts)
    model = pseudo_likelihood.train(docs)
    score = text_scorer(model)
    # Both words are as frequent and end alike: only their neighbours tell them apart.
    assert score("the1 oldest castlezz stands") > score("the1 oldest pretzelzz stands")
    assert score("the2 fresh pretzelzz tastes") > score("the2 fresh castlezz tastes")
    for row in pseudo_likelihood.score(docs, model).collect():
        assert abs(row.log_likelihood - score(texts[row.doc_id])) < 1e-6
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for row in pseudo_likelihood.run_pseudo_likelihood(spark, str(tmp_path)).collect():
        assert abs(row.log_likelihood - score(texts[row.doc_id])) < 1e-6
