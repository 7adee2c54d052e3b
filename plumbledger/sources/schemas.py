"""Explicit schemas for the ERP exports. Readers never use schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_TEXT = StringType()
_DOUBLE = DoubleType()
_DATE = DateType()
_LOCAL_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "cost_entries": _build_schema(
        entry_id=_LONG,
        contract_id=_LONG,
        qty=_TEXT,
        unit_price_raw=_TEXT,
        amount_raw=_TEXT,
        posted_at=_LOCAL_TIME,
    ),
    "cost_corrections": _build_schema(
        correction_id=_LONG, entry_id=_LONG, amount_raw=_TEXT, corrected_at=_LOCAL_TIME
    ),
    "cost_bookings": _build_schema(entry_id=_LONG, record_id=_LONG),
    "cost_audits": _build_schema(entry_id=_LONG, amount_true=_LONG, recoverable=_TEXT),
    "daily_progress": _build_schema(
        report_id=_LONG,
        site_id=_TEXT,
        work_date=_DATE,
        crew_size=_DOUBLE,
        manhours=_DOUBLE,
        received_at=_LOCAL_TIME,
    ),
    "holidays": _build_schema(holiday_date=_DATE, holiday_name=_TEXT),
    "labour_audits": _build_schema(
        report_id=_LONG, manhours_true=_DOUBLE, confirmed=_TEXT
    ),
    "vendor_registry": _build_schema(
        record_id=_LONG,
        vendor_name_raw=_TEXT,
        business_no=_TEXT,
        registered_at=_LOCAL_TIME,
    ),
    "vendor_labels": _build_schema(record_id=_LONG, entity_id_true=_LONG),
    "vendor_aliases": _build_schema(alias_name=_TEXT, official_name=_TEXT),
    "vendor_alias_log": _build_schema(
        alias_id=_LONG, alias_name=_TEXT, official_name=_TEXT, entered_at=_LOCAL_TIME
    ),
    "review_decisions": _build_schema(
        decision_id=_LONG,
        record_a=_LONG,
        record_b=_LONG,
        same_company=_TEXT,
        decided_at=_LOCAL_TIME,
    ),
    "vendor_history": _build_schema(
        revision_id=_LONG,
        vendor_id=_LONG,
        vendor_name=_TEXT,
        grade=_TEXT,
        effective_from=_DATE,
    ),
    "contracts": _build_schema(
        contract_id=_LONG, vendor_id=_LONG, contract_amount=_LONG, signed_date=_DATE
    ),
    "progress_payments": _build_schema(
        payment_id=_LONG,
        contract_id=_LONG,
        period_no=IntegerType(),
        paid_amount=_DOUBLE,
        paid_at=_LOCAL_TIME,
    ),
}

# Metadata columns that manually created CSV exports may omit. They default to null.
OPTIONAL_COLUMNS = (
    "posted_at",
    "received_at",
    "registered_at",
    "paid_at",
    "holiday_name",
)

# This column only records load order, so it can be derived from CSV line order when missing.
LOAD_ORDER_COLUMN = "revision_id"
