"""Properties: the number rule against a plain-Python statement of it, and
results that do not depend on how the input is partitioned."""

from __future__ import annotations

import math
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from screenstat.functions.numbers import with_numbers
from screenstat.operators import market as mk
from screenstat.plans import market as pm

_RULE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
_WS = " \t\n  　"


def reference(text, kind):
    if text is None:
        return None
    t = text.strip(_WS)
    if not _RULE.fullmatch(t):
        return None
    if not math.isfinite(float(t)):
        return None
    if kind == "double":
        return float(t)
    exact, most = Decimal(t), 2**31 if kind == "int" else 2**63
    return int(exact) if -most <= exact < most and exact == int(exact) else None


pieces = st.sampled_from(["", "+", "-", "0", "7", "12", "1,0", ".", "5", "e", "E", "e-", "3", "x", "nan", "inf",
                          "999999999999", "9223372036854775807", "9223372036854775808", "9007199254740993", " ", "\t", " ", "　", "90m", "1e3", "٣", "00"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=6).map("".join))


@settings(max_examples=4, deadline=None)
@given(st.lists(texts, min_size=50, max_size=300))
def test_number_rule_matches_reference(spark, values):
    schema = StructType([StructField("v", StringType())])
    df = spark.createDataFrame([(v,) for v in values], schema)
    typed = with_numbers(
        df.select("v", df.v.alias("i"), df.v.alias("l"), df.v.alias("d")),
        {"i": IntegerType(), "l": LongType(), "d": DoubleType()},
    ).collect()
    for row in typed:
        assert row.i == reference(row.v, "int"), row
        assert row.l == reference(row.v, "long"), row
        assert row.d == reference(row.v, "double"), row


def test_results_do_not_depend_on_partitioning(spark, sf001):
    titles = pm.titles_from(spark, sf001)
    for build in (mk.genre_summary, mk.decade_top_genre_by_count, mk.robustness_summary):
        a = build(titles).collect()
        b = build(titles.repartition(13, "genres")).collect()
        assert _close(a, b), build.__name__


def _close(a, b):
    def norm(rows):
        return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows)
    return norm(a) == norm(b)
