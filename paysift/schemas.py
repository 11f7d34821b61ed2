"""Declared schemas of the landed feeds (streams need them up front)."""

PAYMENTS = ("payment_id STRING, src_account_id STRING, dest_account_id STRING, "
            "payment_reference STRING, amount DOUBLE, timestamp TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ")
ACCOUNT_SNAPSHOTS = "account_id STRING, opening_date TIMESTAMP_NTZ, snapshot_date DATE, line_no BIGINT"
RISK_FLAGS = ("account_id STRING, risk_flag STRING, effective_at TIMESTAMP_NTZ, "
              "delivery_file STRING, line_no BIGINT")
FRAUD_REPORTS = ("payment_id STRING, fraud_type STRING, fraud_reported_date TIMESTAMP_NTZ, "
                 "received_at TIMESTAMP_NTZ")

FEED_SCHEMAS = {
    "payments": PAYMENTS,
    "account_snapshots": ACCOUNT_SNAPSHOTS,
    "risk_flags": RISK_FLAGS,
    "fraud_reports": FRAUD_REPORTS,
}
