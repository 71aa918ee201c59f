"""Parsers and validators against plain-Python statements of the same rules."""

import datetime as dt
import json
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.functions.contacts import is_valid_email, is_valid_phone
from basketry.functions.keys import row_hash
from basketry.functions.parsing import is_json_document, parse_amount, parse_order_date


def strict_json(text):
    """Brute-force reference: one RFC 8259 document, no duplicate keys, no NaN."""
    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    def no_constants(name):
        raise ValueError(name)

    try:
        json.loads(text, object_pairs_hook=no_dupes, parse_constant=no_constants)
        return True
    except (ValueError, RecursionError):
        return False


TRICKY_JSON = [
    "[1]", " [1] ", "[1] x", '{"a":1} {"b":2}', "[1], [2]", '[1], "a": 2', "1, 2", "", "  ", "null", "nul",
    '{"a":1,"a":2}', "NaN", "{'a':1}", "[1,]", "01", '"abc"', "[1]//c", "[1]/*c*/", '{"a":1,}', "[-]", "1e5",
    '[{"product_id": "A", "quantity": 2}]', '[{"product_id": "A", "quantity": 2}', "[[]]", "{}", '{"":""}',
]


def test_json_validity_matches_python_on_tricky_texts(spark):
    df = spark.createDataFrame([(t,) for t in TRICKY_JSON], "t string")
    got = {r.t: r.ok for r in df.select("t", is_json_document("t").alias("ok")).collect()}
    assert got == {t: strict_json(t) for t in TRICKY_JSON}


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.text(max_size=5),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=3), inner, max_size=3),
    max_leaves=8,
)


@settings(max_examples=40, deadline=None)
@given(json_values, st.integers(0, 30), st.sampled_from(["", " ", "x", "]", ",1", "}"]))
def test_json_validity_matches_python_on_cut_and_padded_documents(spark, value, cut, tail):
    text = json.dumps(value)
    candidates = [text, text[:cut], text + tail]
    df = spark.createDataFrame([(t,) for t in candidates], "t string")
    got = [r.ok for r in df.select(is_json_document("t").alias("ok")).collect()]
    assert got == [strict_json(t) for t in candidates]


def test_dates_parse_only_real_calendar_days(spark):
    cases = {
        "2024-3-4": dt.date(2024, 3, 4), " 2024-03-04 ": dt.date(2024, 3, 4), "04/03/2024": None,
        "2024-02-30": None, "2024-03-04 10:00": None, "not-a-date": None, "": None, "2024-001-01": None,
        "20240-01-01": None, "\t2024-03-04": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.d for r in df.select("t", parse_order_date("t").alias("d")).collect()}
    assert got == cases


def test_amounts_round_half_away_from_zero(spark):
    cases = {
        "123": Decimal("123.00"), "1.005": Decimal("1.01"), "-1.005": Decimal("-1.01"), " 12.5 ": Decimal("12.50"),
        "1,234.50": None, "N/A": None, "": None, "1e3": None, "12345678901": None, "9999999999.994": Decimal("9999999999.99"),
        "9999999999.995": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", parse_amount("t").alias("v")).collect()}
    assert got == cases


def test_contact_rules_match_whole_strings(spark):
    phones = {"+44-1234567": True, "+44-1234567\n": False, "123456": False, "+1234-123456": False, "00-123456": False}
    emails = {"ida@mail.org": True, "n/a": False, "a@localhost": False, "a@b.co\n": False, "ü@mail.org": False}
    ph = spark.createDataFrame([(k,) for k in phones], "t string").select("t", is_valid_phone("t").alias("ok"))
    em = spark.createDataFrame([(k,) for k in emails], "t string").select("t", is_valid_email("t").alias("ok"))
    assert {r.t: r.ok for r in ph.collect()} == phones
    assert {r.t: r.ok for r in em.collect()} == emails


def test_row_hash_is_sha256_of_unit_separated_values(spark):
    import hashlib

    df = spark.createDataFrame([("a", "", "c")], "x string, y string, z string")
    got = df.select(row_hash("x", "y", "z").alias("h")).first().h
    assert got == hashlib.sha256("a\x1f\x1fc".encode()).hexdigest()
    edited = spark.createDataFrame([("a", "", "d")], "x string, y string, z string")
    assert edited.select(row_hash("x", "y", "z").alias("h")).first().h != got
