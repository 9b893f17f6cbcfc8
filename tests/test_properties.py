"""Property tests: column functions and operators against plain-Python statements
of the same rules, on generated values (made up by the generator)."""

import re

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyloom.functions import is_blank, pad_partial_date, terms, tokenize
from keyloom.operators import latest_per_key

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# Java's white space: the separators below plus \t \n \x0b \f \r and \x1c-\x1f.
WHITE = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
            "\u2008\u2009\u200a\u2028\u2029\u205f\u3000")
# Letters, digits, marks, punctuation and white space, no-break spaces included.
ALPHABET = st.sampled_from(list("019-aZ\u00e9 \u00f1\t\n\r\x0b\x0c\u00a0\u2007\u202f\u2003\u3000:)(!'\u0301"))
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=12)), min_size=1, max_size=60)


def _values(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "c STRING")
    return [r[0] for r in df.select(expr).collect()]


@SETTINGS
@given(TEXTS)
def test_blank_rule(spark, values):
    want = [v is None or all(ch in WHITE for ch in v) for v in values]
    assert _values(spark, values, is_blank("c")) == want


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.from_regex(r"\A[0-9]{4}(-[0-9]{1,2}){0,2}\n?\Z"),
                          st.text(ALPHABET, max_size=10)), min_size=1, max_size=60))
def test_padding_rule_and_idempotence(spark, values):
    def pad(v):
        if v is None:
            return None
        if re.fullmatch(r"[0-9]{4}", v):
            return v + "-01-01"
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}", v):
            return v + "-01"
        return v
    once = _values(spark, values, pad_partial_date("c"))
    assert once == [pad(v) for v in values]
    assert _values(spark, once, pad_partial_date("c")) == once


@SETTINGS
@given(TEXTS)
def test_tokens_rule(spark, values):
    def toks(v):
        if v is None:
            return None
        return [t for t in re.split(r"[ \t\n\r\f\x0b]+", v.lower()) if t]
    assert _values(spark, values, tokenize("c")) == [toks(v) for v in values]


@SETTINGS
@given(TEXTS)
def test_terms_rule(spark, values):
    want = [None if v is None else regex.findall(r"[\p{L}\p{M}\p{Nd}]+", v) for v in values]
    assert _values(spark, values, terms("c")) == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("abcde"), st.integers(0, 30)), min_size=1, max_size=80))
def test_latest_line_per_key(spark, pairs):
    # copies of one (key, line) carry the same value, as deliveries promise
    rows = [(k, n, f"{k}{n}") for k, n in pairs]
    df = spark.createDataFrame(rows, "k STRING, line_no BIGINT, v STRING").repartition(3)
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"]).collect())
    best = {}
    for k, n, v in rows:
        if k not in best or n > best[k][0]:
            best[k] = (n, v)
    assert got == sorted((k, v) for k, (n, v) in best.items())


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 9999)), st.integers(1, 12)),
                min_size=1, max_size=60))
def test_decade_and_month_labels(spark, pairs):
    from keyloom.functions import decade_label, year_month_label

    df = spark.createDataFrame(pairs, "y INT, m INT")
    got = [tuple(r) for r in df.select(decade_label("y"), year_month_label("y", "m")).collect()]
    want = [(None, None) if y is None else (f"{y - y % 10}-{y - y % 10 + 10}", f"{y}-{m:02d}")
            for y, m in pairs]
    assert got == want
