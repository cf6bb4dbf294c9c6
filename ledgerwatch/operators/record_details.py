"""Extract raw record fields that are not columns of the transactions table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    regexp_substr,
    when,
    zeroifnull,
)

from ledgerwatch.operators.merge import WRITE_ORDER_COLUMNS, get_latest_records
from ledgerwatch.operators.normalize import first_non_empty, get_valid_records
from ledgerwatch.operators.pulls import field, reopen_records

SUCCESS = "SUCCESS"
BASE_UNITS_TYPE = "decimal(38,0)"


def with_raw_fields(transactions: DataFrame) -> DataFrame:
    """Return transactions with selected fields parsed from their stored raw record.

    Raw records are stored as strings because the variant type is lossy: Spark rounds integers
    beyond 38 digits, and Parquet converts an integer to a decimal when stored alongside decimals.
    """
    return reopen_records(transactions, "raw").select(
        "tx_id",
        "observed_wallet",
        "timestamp_utc",
        "amount",
        field("contractType").integer.alias("contract_type"),
        field("block").integer.alias("block_number"),
        field("confirmed").boolean.alias("confirmed"),
        field("contractRet").string.alias("contract_result"),
    )


def extract_token_transfers(parsed: DataFrame) -> DataFrame:
    """Extract the actual sender, recipient and value of successful token transfers.

    A token transfer is a call to the token's contract, so the raw record lists the contract as the
    recipient. Only the latest record per transaction is used, even if an earlier one succeeded.
    """
    call_value = field("trigger_info.parameter._value")
    raw_units = when(call_value.exists, call_value.string).otherwise(
        field("trigger_info.parameter.value").string
    )
    is_transfer = field("trigger_info.methodName").text == "transfer"
    transfer_columns = [
        first_non_empty("ownerAddress").alias("sender"),
        first_non_empty(
            "trigger_info.parameter._to", "trigger_info.parameter.to"
        ).alias("recipient"),
        first_non_empty("trigger_info.contract_address").alias("token_contract"),
        first_non_empty("toAddressTag").alias("token_tag"),
        regexp_substr(raw_units, lit(r"^[0-9]{1,38}\z"))
        .cast(BASE_UNITS_TYPE)
        .alias("base_units"),
        (is_transfer & (field("contractRet").text == SUCCESS)).alias("succeeded"),
    ]
    latest = get_latest_records(get_valid_records(parsed), transfer_columns)
    return latest.filter("succeeded").drop("succeeded", *WRITE_ORDER_COLUMNS)


def wallet_fees(parsed: DataFrame) -> DataFrame:
    """Aggregate fees, energy usage and failed calls per sending wallet and contract type."""
    cost_columns = [
        (col("from_address") == col("observed_wallet")).alias("pays"),
        field("contractType").integer.alias("contract_type"),
        (field("contractRet").string != SUCCESS).alias("failed"),
        field("cost.fee").integer.alias("fee"),
        field("cost.energy_usage_total").integer.alias("energy"),
    ]
    return (
        get_latest_records(get_valid_records(parsed), cost_columns)
        .filter("pays")
        .groupBy("observed_wallet", "contract_type")
        .agg(
            count("*").alias("tx_count"),
            count_if("failed").alias("failed_count"),
            F.sum(zeroifnull("fee").cast(BASE_UNITS_TYPE)).alias("total_fee"),
            F.sum(zeroifnull("energy").cast(BASE_UNITS_TYPE)).alias("total_energy"),
        )
    )
