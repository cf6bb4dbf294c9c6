"""Validate raw records and flatten them into transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from ledgerwatch.functions import amounts
from ledgerwatch.functions.json_values import evaluate_once
from ledgerwatch.functions.times import from_epoch_millis
from ledgerwatch.operators.pulls import field, is_record, split_pulls

# Decimal places of the native coin, used when a record doesn't specify any.
DEFAULT_DECIMALS = 6

# The last millisecond of the year 9999.
MAX_EPOCH_MILLIS = 253_402_300_799_999

# Candidate source fields for each value, in order of precedence.
ID_FIELDS = ("hash", "transaction_id")
RECIPIENT_FIELDS = (
    "toAddress",
    "contractData.to_address",
    "contractData.receiver_address",
)
TOKEN_FIELDS = ("tokenInfo.tokenAbbr", "tokenInfo.tokenName", "toAddressTag")

REJECT_KEY = ("file_name", "record_pos")


def first_non_empty(*paths: str) -> Column:
    """Return the first field in ``paths`` that is a non-empty JSON string."""
    return coalesce(*(field(path).filled_string for path in paths))


def parse_pulls(pulls: DataFrame) -> DataFrame:
    """Parse the output of ``split_pulls`` into transaction values or a rejection reason.

    ``amount`` is an exact decimal string, so it is rounded only once, on write. ``stage`` and
    ``reason`` are null for valid records. The functions below filter this output, so a job that
    needs several of them only parses once.
    """
    decimals = field("tokenInfo.tokenDecimal")
    extracted = split_pulls(pulls).withColumns(
        {
            "transaction_id": first_non_empty(*ID_FIELDS),
            "epoch_ms": field("timestamp").integer,
            "from_address": field("ownerAddress").string,
            "to_address": first_non_empty(*RECIPIENT_FIELDS),
            "token": first_non_empty(*TOKEN_FIELDS),
            "decimals": when(~decimals.exists, str(DEFAULT_DECIMALS))
            .when(decimals.text.rlike(r"^[0-9]+\z"), decimals.text)
            .when(
                decimals.text.rlike(r"^-[0-9]+\z") & ~decimals.is_string, decimals.text
            ),
            "uses_contract_amount": _uses_contract_amount(),
        }
    )
    epoch_ms = when(col("epoch_ms").between(1, MAX_EPOCH_MILLIS), col("epoch_ms"))
    reason = col("reason")
    stage = (
        when(reason == "unreadable_file", "file")
        .when(reason == "amount_overflow", "load")
        .when(reason.isNotNull(), "parse")
    )
    return (
        _with_amount(extracted)
        .withColumn("timestamp_utc", from_epoch_millis(epoch_ms))
        .withColumn("reason", evaluate_once(_rejection_reason()))
        .withColumn("stage", stage)
        .drop("epoch_ms", "decimals", "uses_contract_amount")
    )


def _uses_contract_amount() -> Column:
    """Check for fallback to ``contractData.amount``. Numeric 0 triggers it; string "0" doesn't."""
    amount = field("amount")
    is_blank = coalesce(amount.text, lit("")) == ""
    is_numeric_zero = amounts.is_zero_text(amount.text) & ~amount.is_string
    return ~field("trigger_info.parameter._value").exists & (is_blank | is_numeric_zero)


def _with_amount(records: DataFrame) -> DataFrame:
    """Add ``amount``, scaled from token base units. Contract calls store it in a parameter."""
    call_value = field("trigger_info.parameter._value")
    raw_amount = (
        when(col("uses_contract_amount"), field("contractData.amount").text)
        .when(call_value.exists, call_value.text)
        .otherwise(field("amount").text)
    )
    units = col("units")
    return (
        records.withColumn("units", raw_amount)
        .withColumn(
            "units", when(units.rlike(amounts.DECIMAL_PATTERN), units).otherwise("0")
        )
        .withColumn(
            "amount", evaluate_once(amounts.shift_decimal_point("units", "decimals"))
        )
        .drop("units")
    )


def _rejection_reason() -> Column:
    needs_contract_data = first_non_empty("toAddress").isNull() | col(
        "uses_contract_amount"
    )
    return (
        when(~col("readable"), "unreadable_file")
        .when(~is_record(), None)
        .when(col("record_fields").isNull(), "not_object")
        .when(col("transaction_id").isNull(), "missing_id")
        .when(col("timestamp_utc").isNull(), "bad_timestamp")
        .when(col("from_address").isNull(), "missing_sender")
        .when(col("decimals").isNull(), "bad_decimals")
        .when(field("contractData").is_null & needs_contract_data, "null_contract_data")
        .when(amounts.parse_decimal(col("amount")).isNull(), "amount_overflow")
    )


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return records that passed validation and are ready to merge."""
    valid_records = parsed.filter(is_record() & col("reason").isNull())
    return valid_records.withColumnRenamed("record_json", "raw")


def structured_records(parsed: DataFrame) -> DataFrame:
    """Return successfully parsed records with their raw JSON. Amounts may overflow on load."""
    is_parsed = is_record() & ~col("stage").eqNullSafe("parse")
    return parsed.filter(is_parsed).select(
        "transaction_id",
        "timestamp_utc",
        "from_address",
        "to_address",
        "token",
        amounts.to_plain_decimal_string(col("amount")).alias("amount"),
        "observed_wallet",
        "pulled_at",
        "record_pos",
        "file_name",
        col("record_json").alias("raw"),
    )


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return rejected records and unreadable files (``record_pos`` -1) with their raw text."""
    return parsed.filter(col("reason").isNotNull()).select(
        "file_name",
        coalesce("record_pos", lit(-1)).alias("record_pos"),
        "stage",
        "reason",
        when(is_record(), col("record_json"))
        .otherwise(col("unreadable_body"))
        .alias("raw_text"),
    )
