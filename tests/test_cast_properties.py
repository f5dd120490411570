"""The lenient whole-number cast agrees with a plain statement of its rule on random text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.functions.casts import lenient_int, lenient_long

# ASCII digits; white space is U+0000..U+0020 and U+007F, as the casts define it.
_SPACE = "[\x00-\x20\x7f]"
_RULE = re.compile(rf"^{_SPACE}*([+-]?)([0-9]*)(\.[0-9]*)?{_SPACE}*\Z")


def expected_whole(text: str | None, bits: int) -> int | None:
    """Optional sign, digits, optional fraction truncated toward zero, spaces around; else None."""
    if text is None:
        return None
    m = _RULE.match(text)
    if not m or not (m.group(2) or m.group(3)):
        return None
    value = int(m.group(2) or "0")
    value = -value if m.group(1) == "-" else value
    low, high = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    return value if low <= value <= high else None


texts = st.one_of(
    st.none(),
    st.text(alphabet=" \t+-.0123456789xe", max_size=14),
    st.from_regex(r"\A\s?[+-]?\d{0,20}(\.\d{0,3})?\s?\Z", fullmatch=True),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_lenient_whole_numbers_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(lenient_long("t").alias("l"), lenient_int("t").alias("i")).collect()
    assert [r.l for r in got] == [expected_whole(v, 64) for v in values]
    assert [r.i for r in got] == [expected_whole(v, 32) for v in values]
