"""Drawing documents that resemble a target, against a plain version of the same rules."""

import hashlib
import math
import re
import zlib

import numpy as np

from keyloom.llm import resampling
from keyloom.llm.resampling import Settings

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def features(text, longest=2):
    words = WORD.findall((text or "").translate(LOWER))
    return [zlib.crc32(" ".join(words[i:i + n]).encode())
            for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def test_run_crcs_equal_those_of_the_runs_themselves():
    texts = ["Hello,  World foo-BAR é9 _x\x7fÉ", None, "", ".. ,", "a", "the cat " * 50, "é" * 5000 + " z " + "b" * 64]
    n_words, places, crcs = resampling.run_crcs(texts, 3)
    assert n_words.tolist() == [features(t)[1] for t in texts]
    for i, text in enumerate(texts):
        assert sorted(crcs[places == i].tolist()) == sorted(features(text, 3)[0])


def test_draw_equals_plain_version(spark):
    random = np.random.default_rng(4)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(random.choice(words[:40] if i % 2 else words[20:], random.integers(1, 60))) for i in range(120)]
    texts += [None, "", "!?", "é" * 30_000, texts[5], "one two " * 20_000]
    target = [" ".join(random.choice(words[:40], 30)) for _ in range(10)] + [None, ""]
    # Columns named like the result's are ignored.
    docs = spark.createDataFrame([(t, i, "x", "y") for i, t in enumerate(texts)],
                                 "text string, doc_id long, rank string, score string")
    got = {r.doc_id: r for r in resampling.resample(
        docs, spark.createDataFrame([(t,) for t in target], "text string"), Settings(buckets=100)).collect()}

    def counts(texts):
        return np.bincount([f % 100 for t in texts for f in features(t)[0]], minlength=100).tolist()

    corpus, wanted = counts(texts), counts(target)
    s, t = sum(corpus), sum(wanted)
    gains = [math.floor(1000 * math.log((b + 1) * (s + 100) / ((a + 1) * (t + 100)))) for a, b in zip(corpus, wanted)]
    scores = {}
    for i, text in enumerate(texts):
        found, _ = features(text)
        weight = sum(gains[f % 100] for f in found) // len(found) if found else 0
        drawn = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        assert (got[i].n_features, got[i].weight, got[i].score) == (len(found), weight, scores[i])
    order = sorted((i for i, t in enumerate(texts) if features(t)[1] >= 20), key=lambda i: (-scores[i], i))
    ranks = {i: place for place, i in enumerate(order[:len(order) // 4], start=1)}
    assert {i: r.rank for i, r in got.items() if r.rank is not None} == ranks
    # Documents made of the target's words weigh more than the others.
    assert sum(got[i].weight for i in range(1, 120, 2)) > sum(got[i].weight for i in range(0, 120, 2))


def test_empty_tables_and_rows_without_an_id(spark, documents):
    none = spark.createDataFrame([], "text string")
    assert resampling.resample(documents([]), none).count() == 0
    rows = spark.createDataFrame([(None, "a " * 30), (None, "a " * 30), (1, "b " * 30), (1, "b " * 30)],
                                 "doc_id long, text string")
    got = resampling.resample(rows, none, Settings(percent=100)).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4]
