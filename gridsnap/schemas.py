"""Explicit schemas for the input tables. Schemas are never inferred from files."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from gridsnap.specs import KIOSK, POS, SYNC, ReportSpec

BOOL = BooleanType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TEXTS = ArrayType(TEXT)
TIME = TimestampNTZType()
DATE = DateType()


def schema(**columns: DataType) -> StructType:
    """Build a schema from column names and types, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def loaded_schema(spec: ReportSpec) -> StructType:
    """Return a report's table schema: its fields plus the portal ID and load timestamp."""
    return StructType([*schema(portal_id=LONG), *spec.fields, *schema(loaded_at=TIME)])


CAPTURES = schema(
    capture_id=LONG,
    portal_id=LONG,
    report=TEXT,
    feed=TEXT,
    cut_off=TIME,
    captured_at=TIME,
    landed_at=TIME,
    html=TEXT,
    alert_text=TEXT,
    fetch_error=TEXT,
)
SYNC_HISTORY = schema(
    portal_id=LONG,
    store_code=TEXT,
    warehouse_code=TEXT,
    feed=TEXT,
    trx_ts=TIME,
    server_ts=TIME,
    lag_minutes=LONG,
    cut_off=TIME,
)
SYNC_STAGING = StructType([*schema(portal_id=LONG), *SYNC.fields])
STAGING_VERSIONS = StructType(
    [
        *SYNC_STAGING,
        *schema(
            capture_id=LONG,
            entry=LONG,
            captured_at=TIME,
            cleared_at=TIME,
            cleared_by=LONG,
        ),
    ]
)
POS_VERSIONS = loaded_schema(POS)
KIOSK_VERSIONS = loaded_schema(KIOSK)
ALL_CLEAR = schema(
    portal_id=LONG, report=TEXT, loaded_at=TIME, check_note=TEXT, check_status=TEXT
)
FEED_STATUS = StructType(
    [*schema(reading_id=LONG), *SYNC_STAGING, *schema(region=TEXT)]
)
ERROR_LINES = schema(portal_id=LONG, line_no=LONG, line=TEXT)
STORES = schema(
    store_code=TEXT,
    portal_id=LONG,
    store_name=TEXT,
    warehouse_code=TEXT,
    region=TEXT,
    company=TEXT,
)
PORTALS = schema(portal_id=LONG, timetable=TEXT)
TIMETABLE_SLOTS = schema(timetable=TEXT, report=TEXT, slot_minute=INT)
ALERT_ROUTES = schema(report=TEXT, kind=TEXT, title=TEXT)

INPUTS = {
    "captures": CAPTURES,
    "sync_history": SYNC_HISTORY,
    "sync_staging": SYNC_STAGING,
    "pos_versions": POS_VERSIONS,
    "kiosk_versions": KIOSK_VERSIONS,
    "all_clear": ALL_CLEAR,
    "feed_status": FEED_STATUS,
    "error_lines": ERROR_LINES,
    "stores": STORES,
    "portals": PORTALS,
    "timetable_slots": TIMETABLE_SLOTS,
    "alert_routes": ALERT_ROUTES,
}
