"""Schemas for the input and warehouse tables. All timestamps are timezone-naive UTC."""

AMOUNT_TYPE = "decimal(38,8)"
PRECISE_AMOUNT_TYPE = "decimal(38,18)"

RAW_PULLS = "file_name string, body string"

STRUCTURED_RECORDS = """
    transaction_id string, timestamp_utc timestamp_ntz, from_address string, to_address string,
    token string, amount string, observed_wallet string, pulled_at timestamp_ntz, record_pos int
"""

STRUCTURED_FILES = f"{STRUCTURED_RECORDS}, file_name string, raw string"

TRANSACTIONS = f"""
    tx_id string, timestamp_utc timestamp_ntz, from_address string, to_address string,
    token string, amount {AMOUNT_TYPE}, observed_wallet string
"""

MERGE_LOG = (
    "tx_id string, observed_wallet string, pulled_at timestamp_ntz, record_pos int"
)

QUARANTINE = (
    "file_name string, record_pos int, stage string, reason string, raw_text string"
)

WATCHED_WALLETS = "wallet string, wallet_label string, wallet_kind string"

ALERT_THRESHOLDS = "rule_name string, period_days int, threshold double"

ALERT_LOG = """
    alert_id bigint, rule_name string, wallet string, rule_period string, metric_value double,
    threshold double, status string, alert_time timestamp_ntz
"""

ALERT_EXPORT = "WALLET string, RULE string, VALUE double, THRESHOLD double, TIMESTAMP timestamp_ntz"

ANOMALIES = """
    wallet string, transaction_id string, anomaly_type string, amount double, reason string
"""

WALLET_METRICS = f"""
    observed_wallet string, total_tx bigint, unique_tokens bigint, last_tx timestamp_ntz,
    total_amount {AMOUNT_TYPE}
"""

TOKEN_TOTALS = f"""
    observed_wallet string, token string, total_tx bigint, last_tx timestamp_ntz,
    total_amount {AMOUNT_TYPE}
"""

WALLET_METRICS_HISTORY = f"{WALLET_METRICS}, snapshot_ts timestamp_ntz"

RISK_LABELS = "tx_id string, is_risky boolean"

TASK_RUNS = """
    task_name string, task_schema string, run_state string, scheduled_time timestamp_ntz,
    completed_time timestamp_ntz, return_value string, query_id string, error_code string,
    error_message string
"""

OLDER_TASK_RUNS = """
    task_name string, task_schema string, run_state string, scheduled_time timestamp_ntz,
    completed_time timestamp_ntz
"""

TASK_SCHEDULES = """
    task_name string, task_schema string, valid_from timestamp_ntz, interval_minutes int,
    task_state string
"""

QUERY_LOG = """
    query_id string, user_name string, warehouse_name string, start_time timestamp_ntz,
    end_time timestamp_ntz, execution_status string, error_code string, error_message string,
    query_text string
"""

FAILURE_LOG = """
    log_timestamp timestamp_ntz, task_name string, run_state string, error_code string,
    error_message string
"""
