"""Tests for parsing and validating raw pulls. All records and corrupt files are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from ledgerwatch import schemas
from ledgerwatch.operators import normalize
from tests.support import ABSENT, NOW, make_pull, record, settings


def call(**call_params) -> dict:
    return record(trigger_info={"parameter": call_params})


def make_record_with_decimals(decimals, amount="15") -> dict:
    return record(amount=amount, tokenInfo={"tokenDecimal": decimals})


VALUE_CASES = [
    (record(), "timestamp_utc", NOW),
    (record(timestamp=1), "timestamp_utc", datetime(1970, 1, 1, microsecond=1000)),
    (
        record(timestamp=253402300799999),
        "timestamp_utc",
        datetime.max.replace(microsecond=999000),
    ),
    (record(hash="", transaction_id="other"), "transaction_id", "other"),
    (record(hash=12, transaction_id=" padded "), "transaction_id", " padded "),
    (record(ownerAddress=""), "from_address", ""),
    (record(toAddress="", contractData={"to_address": "C"}), "to_address", "C"),
    (record(toAddress=5, contractData={"receiver_address": "D"}), "to_address", "D"),
    (record(toAddress=None, contractData=[]), "to_address", None),
    (record(tokenInfo={"tokenAbbr": "", "tokenName": "name"}), "token", "name"),
    (record(tokenInfo="text", toAddressTag="青苔"), "token", "青苔"),
    (record(tokenInfo=None), "token", None),
]

AMOUNT_CASES = [
    (record(), "1.5"),
    (record(amount="0", contractData={"amount": 5}), "0"),
    (record(amount=0, contractData={"amount": 5}), "0.000005"),
    (record(amount=0.0, contractData={"amount": "5"}), "0.000005"),
    (record(amount=False, contractData={"amount": 5}), "0"),
    (record(amount=ABSENT), "0"),
    (record(amount="12,500"), "0"),
    (record(amount="١٢"), "0"),
    (record(amount="NaN"), "0"),
    (record(amount="-2.5e7"), "-25"),
    (record(amount=2.5), "0.0000025"),
    (record(contractData=None), "1.5"),
    (call(_value="7000000"), "7"),
    (call(_value=None), "0"),
    (call(value="7000000"), "1.5"),
    (make_record_with_decimals("0"), "15"),
    (make_record_with_decimals(-2), "1500"),
    (make_record_with_decimals(30), "15E-30"),
    (make_record_with_decimals(60, amount=2**256 - 1), f"{2**256 - 1}E-60"),
    (make_record_with_decimals(10**12), "15E-1000000000"),
]

REJECT_CASES = [
    (None, "not_object"),
    ("text", "not_object"),
    ("null", "not_object"),
    (json.dumps(record()), "not_object"),
    ([record()], "not_object"),
    (17, "not_object"),
    ({}, "missing_id"),
    (record(hash=ABSENT, HASH="t1", timestamp=0), "missing_id"),
    (record(timestamp=0), "bad_timestamp"),
    (record(timestamp="1743444000000"), "bad_timestamp"),
    (record(timestamp=1000.0), "bad_timestamp"),
    (record(timestamp=253402300800000, ownerAddress=None), "bad_timestamp"),
    (record(timestamp=2**70), "bad_timestamp"),
    (record(ownerAddress=7), "missing_sender"),
    (make_record_with_decimals(None), "bad_decimals"),
    (make_record_with_decimals("-2"), "bad_decimals"),
    (make_record_with_decimals(6.0), "bad_decimals"),
    (make_record_with_decimals(True), "bad_decimals"),
    (record(contractData=None, toAddress=""), "null_contract_data"),
    (record(contractData=None, amount=""), "null_contract_data"),
    (call(_value=str(2**256 - 1)), "amount_overflow"),
    (record(amount="1e999999999999"), "amount_overflow"),
    (make_record_with_decimals(9, amount="9" * 39), "amount_overflow"),
]

GOOD_NAME, GOOD_BODY = make_pull(record())

UNREADABLE_FILE_CASES = [
    *(
        (GOOD_NAME, body)
        for body in ["", " ", "null", "{}", '"[]"', "[1,]", "[NaN]", "[{'a': 1}]"]
    ),
    *(
        (GOOD_NAME, GOOD_BODY + suffix)
        for suffix in ["x", "]", ",", "[]", ",[]", ',["0"]]']
    ),
    (GOOD_NAME, GOOD_BODY[:-1]),
    *(
        (GOOD_NAME, "[" * 2000 + fragment + "]" * 2000)
        for fragment in ["1 2", "{]", '"', "1,"]
    ),
    (f"{GOOD_NAME}.tmp", GOOD_BODY),
    (f"{GOOD_NAME}\n", GOOD_BODY),
    ("_20250331T180000Z.json", GOOD_BODY),
    ("A_20250229T180000Z.json", GOOD_BODY),
    ("A_20250331T240000Z.json", GOOD_BODY),
    ("A_20250331T180060Z.json", GOOD_BODY),
]


def parse(spark, *files):
    return normalize.parse_pulls(spark.createDataFrame(files, schemas.RAW_PULLS))


def collect_structured_rows(spark, cases):
    parsed_df = parse(spark, make_pull(*(case[0] for case in cases)))
    return normalize.structured_records(parsed_df).orderBy("record_pos").collect()


def test_values_come_from_first_populated_field(spark):
    for (raw, column, expected), row in zip(
        VALUE_CASES, collect_structured_rows(spark, VALUE_CASES), strict=True
    ):
        assert row[column] == expected, raw


def test_amounts_are_exact_and_raw_records_are_preserved(spark):
    for (raw, expected), row in zip(
        AMOUNT_CASES, collect_structured_rows(spark, AMOUNT_CASES), strict=True
    ):
        assert Decimal(row.amount) == Decimal(expected), raw
        assert json.loads(row.raw) == raw


def test_high_precision_amount_is_not_parsed_as_double(spark):
    body = GOOD_BODY.replace('"1500000"', "1234567.12345678901234567")
    (row,) = normalize.structured_records(parse(spark, (GOOD_NAME, body))).collect()
    assert Decimal(row.amount) == Decimal("1.23456712345678901234567")


def test_amount_outside_double_range_is_rejected_as_overflow(spark):
    parsed_df = parse(spark, (GOOD_NAME, GOOD_BODY.replace('"1500000"', "1e400")))
    assert normalize.get_rejected_records(parsed_df).first().reason == "amount_overflow"


def test_rejected_records_report_first_error_and_valid_records_load(spark):
    parsed_df = parse(spark, make_pull(*(raw for raw, _ in REJECT_CASES), record()))
    rejected_rows = (
        normalize.get_rejected_records(parsed_df).orderBy("record_pos").collect()
    )
    assert [
        (json.loads(row.raw_text), row.reason) for row in rejected_rows
    ] == REJECT_CASES
    assert all(
        (row.stage == "load") == (row.reason == "amount_overflow")
        for row in rejected_rows
    )
    assert normalize.get_valid_records(parsed_df).select("record_pos").collect() == [
        (len(REJECT_CASES),)
    ]


def test_file_requires_valid_name_and_single_json_array(spark):
    rejected_rows = normalize.get_rejected_records(
        parse(spark, *UNREADABLE_FILE_CASES, (GOOD_NAME, " [ ]\n"))
    ).collect()
    expected = [
        (name, -1, "file", "unreadable_file", body)
        for name, body in UNREADABLE_FILE_CASES
    ]
    assert sorted(rejected_rows) == sorted(expected)


@pytest.mark.parametrize("allowed", ["true", "false"])
def test_duplicate_json_key_does_not_affect_other_records(spark, allowed):
    duplicate_key_json = json.dumps(record(hash="first"))[:-1] + ', "hash": "last"}'
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": allowed}):
        parsed_df = parse(
            spark, (GOOD_NAME, f"[{duplicate_key_json}, {json.dumps(record())}]")
        )
        valid_rows = (
            normalize.get_valid_records(parsed_df).select("transaction_id").collect()
        )
        assert (
            valid_rows == [("last",), ("t1",)]
            and normalize.get_rejected_records(parsed_df).isEmpty()
        )


def make_record_json(**fields: str) -> str:
    """Serialize a valid record with raw JSON overrides for values that Python cannot round-trip."""
    base_json = json.dumps(record(**dict.fromkeys(fields, ABSENT)))
    return (
        base_json[:-1]
        + "".join(f', "{name}": {value}' for name, value in fields.items())
        + "}"
    )


def test_extreme_values_are_preserved_in_raw_json_and_do_not_affect_other_records(
    spark,
):
    valid_cases = {
        make_record_json(
            amount="1234567.12345678901234567"
        ): "1.23456712345678901234567",
        make_record_json(
            amount="1.2345678901234567890123e22"
        ): "12345678901234567.890123",
        make_record_json(data="1e400"): "1.5",
        make_record_json(data="9" * 5000): "1.5",
        make_record_json(data='[{"a]": ' * 20_000 + "0" + "}]" * 20_000): "1.5",
        make_record_json(
            data='{"a": 1, "a": 2}', contractData='{"amount": [[[[[[[[[1]]]]]]]]]}'
        ): "1.5",
    }
    invalid_cases = {
        make_record_json(amount="9" * 1001): "amount_overflow",
        make_record_json(timestamp="1e3"): "bad_timestamp",
        json.dumps(make_record_json(data="1e400")): "not_object",
        "1e400": "not_object",
    }
    payloads = [*valid_cases, *invalid_cases]
    files = [
        (make_pull(wallet=f"W{i}")[0], f"[ {payload} ,\nnull]")
        for i, payload in enumerate(payloads)
    ]
    parsed_df = parse(spark, *files)
    amounts = {
        row.raw: Decimal(row.amount)
        for row in normalize.get_valid_records(parsed_df).collect()
    }
    assert amounts == {
        payload: Decimal(amount) for payload, amount in valid_cases.items()
    }
    rejected_rows = (
        normalize.get_rejected_records(parsed_df).select("raw_text", "reason").collect()
    )
    assert sorted(rejected_rows) == sorted(
        [*invalid_cases.items(), *[("null", "not_object")] * len(payloads)]
    )
