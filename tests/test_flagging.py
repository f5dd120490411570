"""Typing and flagging of raw text."""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import functions as F

from ledgerlake.functions.casts import lenient_double, lenient_int, lenient_long
from ledgerlake.operators.flagging import flag_transactions, raw_flag_counts, select_raw_fields
from ledgerlake.schema import FLAGGED_SCHEMA
from rows import EDGE_ROWS, raw_frame


def test_flags_follow_the_exact_sentinels(spark):
    choices = list(product(("none", "None", "7.5"), ("0", "00", "Asia"), ("none", "12")))
    rows = [dict(timestamp=str(i), amount=a, location_region=g, risk_score=r) for i, (a, g, r) in enumerate(choices)]
    for out in flag_transactions(raw_frame(spark, rows)).collect():
        amount, region, risk = choices[out.timestamp_unix]
        flags = (out.dq_flag_amount, out.dq_flag_region, out.dq_flag_risk_score)
        assert flags == (amount == "none", region == "0", risk == "none")
        assert out.amount == (7.5 if amount == "7.5" else None)
        assert out.timestamp == dt.datetime(1970, 1, 1) + dt.timedelta(seconds=out.timestamp_unix)


def test_schema_is_the_seventeen_typed_columns(spark):
    df = flag_transactions(raw_frame(spark, EDGE_ROWS))
    assert [(f.name, f.dataType) for f in df.schema.fields] == [
        (f.name, f.dataType) for f in FLAGGED_SCHEMA.fields
    ]


def test_null_text_gives_null_flag_and_junk_gives_false_flag(spark):
    out = {r.sending_address + r.receiving_address + str(r.timestamp_unix): r
           for r in flag_transactions(raw_frame(spark, EDGE_ROWS)).collect()}
    s3 = out["s3r3100"]
    assert s3.dq_flag_amount is None and s3.dq_flag_risk_score is None and s3.amount is None
    s1 = out["s1r1200"]
    assert s1.amount is None and s1.dq_flag_amount is False
    s6 = out["s6r6300"]
    assert s6.timestamp_unix == 300 and s6.dq_flag_region is True


def test_lenient_casts(spark):
    texts = [" 12 ", "1704067200.75", "-3.7", ".", "+", "1e3", "NaN", "1,234.50", "45,25", "None",
             "", None, "99999999999999999999", "4.2e+03", " 172.10", "3000000000", "2024-01-01 00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(lenient_long("t").alias("l"), lenient_int("t").alias("i"),
                    lenient_double("t").alias("d")).collect()
    longs = [r.l for r in got]
    assert longs == [12, 1704067200, -3, 0, None, None, None, None, None, None, None, None, None,
                     None, 172, 3000000000, None]
    ints = [r.i for r in got]
    assert ints[15] is None and ints[2] == -3 and ints[0] == 12
    doubles = [r.d for r in got]
    assert doubles[5] == 1000.0 and doubles[13] == 4200.0 and doubles[14] == 172.1
    assert doubles[6] != doubles[6]  # NaN
    assert doubles[7] is None and doubles[8] is None and doubles[9] is None


def test_epoch_milliseconds_give_null_timestamp_but_keep_seconds(spark):
    raw = raw_frame(spark, [dict(timestamp="1704067200000", sending_address="a", receiving_address="b")])
    row = flag_transactions(raw).first()
    assert row.timestamp is None and row.timestamp_unix == 1704067200000


def test_fields_bind_by_name_and_extras_are_dropped(spark):
    raw = raw_frame(spark, EDGE_ROWS)
    shuffled = raw.select(*reversed(raw.columns), F.lit("x").alias("channel"))
    a = flag_transactions(select_raw_fields(raw)).collect()
    b = flag_transactions(select_raw_fields(shuffled)).collect()
    assert sorted(a, key=str) == sorted(b, key=str)


def test_raw_flag_counts_ignore_case_and_space_variants(spark):
    rows = [dict(amount="none"), dict(amount="None"), dict(amount=" none"), dict(amount=None),
            dict(risk_score="none", location_region="0"), dict(location_region="0 ")]
    r = raw_flag_counts(raw_frame(spark, rows)).first()
    assert (r.raw_rows, r.flagged_amount, r.flagged_risk_score, r.flagged_region) == (6, 1, 1, 1)


def test_counts_are_zero_not_null_on_empty_input(spark):
    r = raw_flag_counts(raw_frame(spark, [])).first()
    assert (r.raw_rows, r.flagged_amount, r.flagged_risk_score, r.flagged_region) == (0, 0, 0, 0)


def test_java_number_notation_is_not_a_number(spark):
    texts = ["12d", "12.5F ", "0x1p3", "1e3", "-.5", "NaN", "Infinity", "inf", "12"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [str(r[0]) for r in frame.select(lenient_double("t")).collect()]
    assert got == ["None", "None", "None", "1000.0", "-0.5", "nan", "inf", "inf", "12.0"]
