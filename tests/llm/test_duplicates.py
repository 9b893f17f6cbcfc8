"""Repeated lines, near-duplicates and repeated passages against brute force."""

import random
from collections import Counter

import numpy as np

from keyloom.llm import lines, minhash, repeats

ODD = [None, "", " \n ", "one", "é" * 150, "a" * 500]


def smallest_reachable(n, links):
    group = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != group[b]
            group[a] = group[b] = low
    return group


def lines_without_copies(texts, min_words=3):
    """Brute force over all runs of all lengths: what is left of each text's lines with words."""
    docs = [[" ".join(line.split()) for line in (t or "").split("\n") if line.strip()] for t in texts]
    earlier, left = set(), []
    for doc in docs:
        gone = set()
        for end in range(1, len(doc) + 1):  # all runs that start further up are known
            for start in range(end):
                run = tuple(doc[start:end])
                if run in earlier and sum(len(line.split()) for line in run) >= min_words:
                    gone.update(range(start, end))
            earlier.update({tuple(doc[start:end]) for start in range(end)})
        left.append([line for i, line in enumerate(doc) if i not in gone])
    return left


def test_line_runs_equal_brute_force_over_all_lengths(documents):
    random.seed(3)
    pool = ["Yes.", "No.", "two words", "three words here", "a b c d", "x"] + [f"line number {i}" for i in range(30)]
    texts = [*ODD]
    for _ in range(60):
        picked = random.choices(pool, k=random.randint(0, 12))
        if random.random() < 0.5 and len(texts) > 8:  # a stretch of an earlier text, of any length
            source = (random.choice(texts) or "").split("\n")
            start = random.randrange(len(source))
            picked[3:3] = source[start:start + random.randint(1, 10)]
        texts.append("\n".join(random.choice([line, line, line + "\n", line + " \n\t"]) for line in picked))
    long = "\n".join(f"long {i % 5000} text" for i in range(10_000))
    texts += [long, "Home\n\nAbout\nNews", "first of all\nHome\nAbout\n\nNews\nlast of all"]
    got = {r.doc_id: r for r in lines.drop_repeated_lines(documents(texts)).collect()}
    few = [t for t in texts if t is not long]
    want = dict(zip([i for i, t in enumerate(texts) if t is not long], lines_without_copies(few)))
    for i, left in want.items():
        assert [" ".join(line.split()) for line in (got[i].text or "").split("\n") if line.strip()] == left
        if got[i].n_deleted == 0:
            assert got[i].text == texts[i]
    assert got[len(texts) - 3].n_deleted == 5000
    assert got[len(texts) - 1].text == "first of all\nlast of all"


def test_exact_copies_keep_no_line(documents):
    text = "alpha beta gamma\nYes.\n\nNo.\n"
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(documents([text, None, text, "Yes.\nNo."])).collect()}
    assert got == {0: text, 1: None, 2: "", 3: "Yes.\nNo."}
    assert lines.drop_repeated_lines(documents([])).count() == 0


def test_near_duplicates_equal_brute_force(documents):
    random.seed(2)
    words = [f"w{i}" for i in range(500)]
    texts = list(ODD)
    for _ in range(12):
        base = random.choices(words, k=random.choice([3, 20, 120]))
        for edits in (0, 0, 1, 2, 3, 6):
            copy = list(base)
            for _ in range(edits):
                copy[random.randrange(len(copy))] = random.choice(words)
            texts.append(" ".join(copy))
    got = {r.doc_id: r for r in minhash.near_duplicates(documents(texts)).collect()}
    shingler = minhash.Shingler()
    sets = [set(shingler.shingles(t)[0].tolist()) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a)
             if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    want = smallest_reachable(len(texts), links)
    assert [got[i].group_id for i in range(len(texts))] == want
    assert all(got[i].kept == (want[i] == i) for i in range(len(texts)))
    assert minhash.near_duplicates(documents([])).count() == 0


def test_large_buckets_are_compared_in_bounded_blocks(spark):
    # 60 texts in one bucket, ten of each kind; texts of a kind share 18 of their 19 shingles.
    sets = [(i, np.array([*range(i % 6 * 100, i % 6 * 100 + 18), 1000 + i], np.uint64).tobytes()) for i in range(60)]
    members = spark.createDataFrame([(7, 60, i, i) for i in range(60)], "bucket long, size long, doc long, part long")
    strays = members.where("doc > 0").selectExpr("bucket", "size", "doc stray", "part stray_part")
    found = minhash.similar_in_blocks(
        strays, members, spark.createDataFrame(sets, "doc long, shingles binary"), 0.8, block_texts=20)
    links = [(r.a, r.b) for r in found.collect()]
    assert smallest_reachable(60, links) == [i % 6 for i in range(60)]
    # Nine tasks, none of which returns more links than connect its texts; all similar pairs are 270.
    assert len(links) < 270


def test_registers_agree_as_often_as_the_texts_are_similar():
    shingles = minhash.mix(np.arange(300, dtype=np.uint64))
    one = np.ones(200, np.int64)
    found = minhash.signatures([(shingles[:200], one), (shingles[100:], one)], 4000)
    assert abs((found[0] == found[1]).mean() - 100 / 300) < 0.04


def test_repeated_passages_equal_brute_force(documents):
    random.seed(3)
    passages = ["".join(random.choices("abcdé ", k=random.randint(150, 600))) for _ in range(6)]
    texts = list(ODD)
    for _ in range(40):
        parts = [random.choice(passages)[random.randint(0, 90):] for _ in range(random.randint(0, 3))]
        texts.append("".join(p + "".join(random.choices("xyz", k=random.randint(0, 250))) for p in parts))
    got = {r.doc_id: r for r in repeats.remove_repeats(documents(texts)).collect()}
    # With so low a bound, the larger anchors are counted and the others merged.
    counted = repeats.remove_repeats(documents(texts), anchor_bytes=1000).collect()
    assert {r.doc_id: r for r in counted} == got
    data = [(t or "").encode() for t in texts]
    size = repeats.LENGTH
    counts = Counter(t[i:i + size] for t in data for i in range(len(t) - size + 1))
    for i, text in enumerate(data):
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - size + 1):
            if counts[text[at:at + size]] > 1:
                gone[at:at + size] = True
        assert bytes(got[i].kept) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert got[i].n_bytes == len(text)
    assert repeats.remove_repeats(documents([])).count() == 0


def test_rows_without_an_id_hide_no_copies(spark):
    random.seed(4)
    text = " ".join(str(random.random()) for _ in range(30))
    docs = spark.createDataFrame([(None, text), (5, text), (6, text), (None, "alone here")], "doc_id long, text string")
    cut = {(r.doc_id, r.text_is): bytes(r.kept) for r in repeats.remove_repeats(
        docs.selectExpr("doc_id", "text", "left(text, 5) text_is")).collect()}
    assert cut == {(None, text[:5]): b"", (5, text[:5]): b"", (6, text[:5]): b"", (None, "alone"): b"alone here"}
    groups = [(r.doc_id, r.group_id, r.kept) for r in minhash.near_duplicates(docs).collect()]
    assert sorted(groups, key=str) == [(5, 5, True), (6, 5, False), (None, 5, False), (None, None, True)]


def test_texts_keep_no_half_characters(documents):
    # The last byte of ã and ţ is the same, and belongs to the repeated string.
    texts = ["\ufffdã" + "é" * 150 + "\ufffd", "üţ" + "é" * 150]
    got = {r.doc_id: r.kept for r in repeats.remove_repeats(documents(texts), as_text=True).collect()}
    assert got == {0: "\ufffd\ufffd", 1: "ü"}


def test_texts_are_not_shuffled_to_find_the_few_that_share_a_band(spark, documents, monkeypatch):
    # Made-up texts: half of them are alike in pairs.
    words = [[f"w{i}x{j}" for j in range(40)] for i in range(400)]
    docs = documents([" ".join(w) for w in words] + [" ".join(w[:-1]) for w in words])
    chosen = []
    shingle_sets = minhash.shingle_sets
    monkeypatch.setattr(minhash, "shingle_sets", lambda texts: chosen.append(texts) or shingle_sets(texts))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "40k")
    try:
        found = minhash.near_duplicates(docs)
        assert found.where("not kept").count() == 400
        # Read again: the lists that the plan was made from are gone by now.
        plan = chosen[0]._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
