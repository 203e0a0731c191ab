"""Properties of the text functions over generated values, checked against
plain Python references.  Each property evaluates one generated batch in a
single Spark job."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions import text

# Letters whose case maps one to one and alike in Python and Java (no context
# rules, no expansion such as the sharp s, whose upper case is two letters).
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZéèÉÈçÇüÜöÖ0123456789-_"
WHITESPACE = text.WHITESPACE_CHARS
words = st.text(alphabet=LETTERS + " ", min_size=0, max_size=12)
pads = st.text(alphabet=WHITESPACE, min_size=0, max_size=3)
NUMBER = re.compile(text.DECIMAL_NUMBER)

slow = settings(max_examples=10, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


@slow
@given(st.lists(st.tuples(pads, words, pads, st.booleans()), min_size=1, max_size=60))
def test_normalize_ignores_case_and_outer_white_space(spark, rows):
    plain = [w for _, w, _, _ in rows]
    varied = [left + (w.upper() if up else w) + right for left, w, right, up in rows]
    df = spark.createDataFrame(list(zip(plain, varied)), "plain string, varied string")
    got = df.select(text.normalize_text(F.col("plain")).alias("a"),
                    text.normalize_text(F.col("varied")).alias("b")).collect()
    for (p, _), r in zip(zip(plain, varied), got):
        assert r.a == r.b == p.strip(WHITESPACE).lower()


numbers = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False, width=64).map(repr),
    st.integers(-10**12, 10**12).map(str),
    st.from_regex(r"\A[+-]?[0-9]{1,6}(\.[0-9]{0,4})?([eE][+-]?[0-9]{1,2})?\Z"),
    st.sampled_from(["oops", "$12.5", "1,5", "--", "two", "1d", "NaN", "Infinity", ".", "", "0x1p3"]),
)


@slow
@given(st.lists(st.tuples(pads, numbers, pads), min_size=1, max_size=80))
def test_number_parsing_matches_python(spark, rows):
    values = [left + n + right for left, n, right in rows]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.x for r in df.select(text.parse_decimal_number(F.col("v")).alias("x")).collect()]
    for value, parsed in zip(values, got):
        core = value.strip(WHITESPACE)
        want = float(core) if NUMBER.match(core) else None
        assert parsed == want, value


@slow
@given(st.lists(st.tuples(st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)),
                min_size=1, max_size=60))
def test_date_parsing_matches_python(spark, rows):
    import datetime

    values = [f"{y:04d}-{m:02d}-{d:02d}" for y, m, d in rows]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.x for r in df.select(text.parse_iso_date(F.col("v")).alias("x")).collect()]
    for (y, m, d), parsed in zip(rows, got):
        try:
            want = datetime.date(y, m, d)
        except ValueError:
            want = None
        assert parsed == want, (y, m, d)
