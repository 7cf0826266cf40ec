"""Text rules on random strings, against a direct Python statement of each rule."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from orderwell.functions import text

# Characters that stress the rules: digits, signs, points, exponents, every
# kind of white space, braces, line breaks and a few letters.
ALPHABET = "0123456789+-.eE{}\n\r\tx@ \xa0 　\x1c\x0b"

WS = "".join(sorted(set(text.WHITE_SPACE_CHARS)))
NUMBER = re.compile(rf"[{re.escape(WS)}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[{re.escape(WS)}]*")


def python_number(s: str):
    if not NUMBER.fullmatch(s):
        return None
    value = float(s.strip(WS))
    return value if math.isfinite(value) else None


strings = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=60)


@settings(max_examples=25, deadline=None)
@given(strings)
def test_rules_agree_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(
        "s",
        text.is_blank("s").alias("blank"),
        text.has_placeholder("s").alias("placeholder"),
        text.to_number("s").alias("number"),
        text.unsigned_number("s").alias("unsigned"),
    ).collect()
    for row in got:
        s = row["s"]
        assert row["blank"] == (s.strip() == ""), repr(s)
        assert row["placeholder"] == bool(re.search(r"\{[^\n]*\}", s)), repr(s)
        assert row["number"] == python_number(s), repr(s)
        expected_unsigned = float(s) if re.fullmatch(r"[0-9]+\.?[0-9]*", s) else None
        assert row["unsigned"] == expected_unsigned, repr(s)
