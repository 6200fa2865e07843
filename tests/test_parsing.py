"""Payloads that are almost, but not quite, transactions. All are made up for the tests."""

import json

import pytest

from cardsentry.sources.messages import BAD_AMOUNT, NULL_CARD, TRANSACTION_FIELDS, parse_transactions, parsed_records

GOOD = {"card_id": 1, "member_id": 2, "amount": 3.5, "pos_id": 4, "postcode": "00501", "transaction_dt": "01-02-2018 03:04:05"}
FIELDS = list(GOOD.values())
NOTHING = [None] * 6


def changed(**fields):
    return json.dumps(GOOD | fields)


def expected(**fields):
    return [(GOOD | fields)[c] for c in TRANSACTION_FIELDS]


@pytest.fixture(scope="module")
def parsed(spark):
    def run(payloads):
        rows = [(0, i, None if p is None else p.encode()) for i, p in enumerate(payloads)]
        table = spark.createDataFrame(rows, "partition int, offset bigint, value binary")
        found = {r.offset: [r[c] for c in TRANSACTION_FIELDS] for r in parse_transactions(table).collect()}
        return [found[i] for i in range(len(payloads))]

    return run


def test_only_one_json_object_counts(parsed):
    text = json.dumps(GOOD)
    refused = [None, "", "null", "junk", f"[{text}]", text + text, f"{text},{text}", text + " x", text[:-3], text.replace('"', "'"),
               "1", '"text"', "{" + text, text + "]", "[" + text,
               text + '] {"x":2}', text + "] }"]
    assert parsed(refused) == [NOTHING] * len(refused)
    assert parsed([f" \n{text}\t ", text.replace(",", " ,\n")]) == [FIELDS] * 2


def test_bare_numbers_keep_their_digits(parsed):
    for digits in ("1.50", "1e5", "-0.0", "12E-3", "501"):
        assert parsed([json.dumps(GOOD).replace('"00501"', digits)]) == [expected(postcode=digits)]
    assert parsed([changed(postcode="1.50")]) == [expected(postcode="1.50")]


def test_a_field_of_another_type_is_null_alone(parsed):
    cases = {
        changed(card_id="1"): expected(card_id=None), changed(card_id=1.5): expected(card_id=None),
        changed(card_id=2**63): expected(card_id=None), changed(amount="3.5"): expected(amount=None),
        changed(amount="NaN"): expected(amount=None), changed(amount=None): expected(amount=None),
        changed(postcode=501): expected(postcode="501"), changed(postcode=True): expected(postcode=None),
        changed(postcode="true"): expected(postcode="true"), changed(postcode={"a": 1}): expected(postcode=None),
        changed(postcode=[1]): expected(postcode=None), changed(postcode=" 501 "): expected(postcode=" 501 "),
        changed(transaction_dt=7): expected(transaction_dt="7"), changed(transaction_dt=False): expected(transaction_dt=None),
        changed(note="{[" * 20, channel=None): FIELDS,
    }
    assert parsed(list(cases)) == list(cases.values())
    (amount,) = parsed([changed(amount=float("nan"))])
    assert amount[2] != amount[2] and amount[:2] == [1, 2]


def test_only_refused_records_keep_their_payload(spark):
    payloads = [json.dumps(GOOD), "junk", changed(amount=None)]
    table = spark.createDataFrame([(0, i, p.encode()) for i, p in enumerate(payloads)], "partition int, offset bigint, value binary")
    rows = parsed_records(table, keep_raw=True).orderBy("offset").collect()
    assert [(r.reject_reason, r.raw_value) for r in rows] == [(None, None), (NULL_CARD, "junk"), (BAD_AMOUNT, payloads[2])]
    assert "raw_value" not in parsed_records(table).columns
