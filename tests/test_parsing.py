import math

from hypothesis import given, settings
from hypothesis import strategies as st

from mortwx.functions import parsing as P


def evaluate(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def reference_decimal(text):
    """Python statement of the decimal rule: optional sign, digits with an
    optional fraction, optional exponent; surrounding spaces ignored."""
    import re

    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    value = float(t)
    return value if math.isfinite(value) else None


def reference_int(text):
    d = reference_decimal(text)
    if d is None:
        return None
    i = int(d)
    return i if -(2**31) <= i < 2**31 else None


ODD = ["12.0", " 7", "1e1", ":", "", "n.a.", None, "12.7", "-3.9", "NaN", "Infinity", "1e20", "3,5",
       "0x1p3", "1.5d", "5.", ".5", "+4", "1e", "+-1", "e5", "  8  "]


def test_lenient_int_on_odd_values(spark):
    assert evaluate(spark, P.lenient_int, ODD) == [reference_int(v) for v in ODD]


def test_lenient_double_on_odd_values(spark):
    assert evaluate(spark, P.lenient_double, ODD) == [reference_decimal(v) for v in ODD]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.eE+- xW", max_size=8), min_size=1, max_size=40))
def test_lenient_int_agrees_with_reference(spark, values):
    assert evaluate(spark, P.lenient_int, values) == [reference_int(v) for v in values]


PERIODS = ["2015-07", "2015-W07", "2017-13-1", "2019-5", "2016", None, "-3", "2015-", " 2015 - 07 ", "Y10-19", "2015-+7"]


def reference_period(text):
    if text is None or "-" not in text:
        return None, None
    head, tail = text.split("-", 1)
    if head.startswith("Y"):
        head = head[1:]

    def as_int(t):
        import re

        t = t.strip(" ")
        return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None

    return as_int(head), as_int(tail)


def test_period_parts(spark):
    years = evaluate(spark, P.period_year, PERIODS)
    weeks = evaluate(spark, P.period_week, PERIODS)
    assert list(zip(years, weeks)) == [reference_period(p) for p in PERIODS]


def test_w_weeks_only_when_asked(spark):
    assert evaluate(spark, P.period_week_lenient, ["2015-W07", "2015-07", "2015-Wx"]) == [7, 7, None]


def test_dash_sides(spark):
    values = ["2015-07", "Y10-19", "Y_LT10", "a-b-c", None]
    assert evaluate(spark, P.left_of_dash, values) == ["2015", "10", None, "a", None]
    assert evaluate(spark, P.right_of_dash, values) == ["07", "19", None, "b-c", None]


def test_code_prefix_and_level(spark):
    assert evaluate(spark, lambda c: P.code_prefix(c, 3), ["NL111", "NL", None]) == ["NL1", "NL", None]
    assert evaluate(spark, P.code_level, ["NL111", "NL", ""]) == [5, 2, 0]
