"""Declared schemas and column roles of the application tables."""

from __future__ import annotations

from pyspark.sql import types as T

LABEL = "fraud_Cases"
ID = "application_id"
META_COLUMNS = ["application_id", "applied_at", "received_at", "device_id"]

# The 30 application features in table order, with their storage types.
FEATURE_TYPES: list[tuple[str, T.DataType]] = [
    ("income", T.DoubleType()),
    ("name_email_similarity", T.DoubleType()),
    ("prev_address_months_count", T.DoubleType()),
    ("current_address_months_count", T.DoubleType()),
    ("customer_age", T.DoubleType()),
    ("days_since_request", T.LongType()),
    ("intended_balcon_amount", T.DoubleType()),
    ("payment_type", T.StringType()),
    ("velocity_6h", T.DoubleType()),
    ("velocity_24h", T.DoubleType()),
    ("velocity_4w", T.LongType()),
    ("bank_branch_count_8w", T.DoubleType()),
    ("date_of_birth_distinct_emails_4w", T.DoubleType()),
    ("employment_status", T.StringType()),
    ("credit_risk_score", T.DoubleType()),
    ("email_is_free", T.DoubleType()),
    ("housing_status", T.StringType()),
    ("phone_home_valid", T.DoubleType()),
    ("phone_mobile_valid", T.DoubleType()),
    ("bank_months_count", T.LongType()),
    ("has_other_cards", T.LongType()),
    ("proposed_credit_limit", T.LongType()),
    ("foreign_request", T.DoubleType()),
    ("source", T.StringType()),
    ("session_length_in_minutes", T.LongType()),
    ("device_os", T.StringType()),
    ("keep_alive_session", T.LongType()),
    ("device_distinct_emails", T.LongType()),
    ("device_fraud_count", T.DoubleType()),
    ("month", T.LongType()),
]

FEATURES = [name for name, _ in FEATURE_TYPES]
STRING_FEATURES = [n for n, t in FEATURE_TYPES if isinstance(t, T.StringType)]
NUMERIC_FEATURES = [n for n, t in FEATURE_TYPES if not isinstance(t, T.StringType)]

APPLICATION_SCHEMA = T.StructType(
    [
        T.StructField("application_id", T.LongType()),
        T.StructField("applied_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("device_id", T.LongType()),
    ]
    + [T.StructField(n, t) for n, t in FEATURE_TYPES]
    + [T.StructField(LABEL, T.DoubleType())]
)

CASE_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("case_time", T.TimestampType()),
    ]
    + [T.StructField(f"PCA_{i}", T.StringType()) for i in range(6)]
    + [T.StructField(LABEL, T.IntegerType())]
)

# Discretised case columns, in node order.
CASE_COMPONENTS = [f"PCA_{i}" for i in range(6)]
CASE_NODES = CASE_COMPONENTS + [LABEL]

# Bin labels of the three-bin discretisation, lowest bin first.
BIN_LABELS = ["low", "med", "high"]
