"""Explicit schemas for all input and warehouse tables. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_BOOLEAN = BooleanType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# Maximum length, in code points, of each string column in the raw tables; `error` has no limit.
COLUMN_WIDTHS = {
    "account_id": 20,
    "job_id": 50,
    "agent_id": 50,
    "job_status": 50,
    "agent_type": 50,
    "job_event_name": 100,
    "source_file": 255,
}

# Valid ID formats: twelve digits for accounts, a GUID for jobs and agents.
ACCOUNT_ID_DIGITS = 12
GUID_FORMAT = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
ID_FORMATS = {
    "account_id": rf"\A[0-9]{{{ACCOUNT_ID_DIGITS}}}\z",
    "job_id": GUID_FORMAT,
    "agent_id": GUID_FORMAT,
}

LANDED_LINES = _build_schema(
    line_id=_LONG,
    source_file=_STRING,
    line_no=_INT,
    arrived_at=_TIMESTAMP,
    line=_STRING,
)

QUARANTINED_LINES = _build_schema(*LANDED_LINES, reject_reason=_STRING)

RAW_EVENTS = _build_schema(
    raw_event_id=_LONG,
    account_id=_STRING,
    job_id=_STRING,
    agent_id=_STRING,
    job_status=_STRING,
    agent_type=_STRING,
    event_timestamp=_TIMESTAMP,
    job_event_name=_STRING,
    error=_STRING,
    ingested_at=_TIMESTAMP,
    source_file=_STRING,
)

RAW_LOC = _build_schema(
    raw_loc_id=_LONG,
    job_id=_STRING,
    agent_id=_STRING,
    agent_type=_STRING,
    metered_amount=_LONG,
    event_timestamp=_TIMESTAMP,
    ingested_at=_TIMESTAMP,
    source_file=_STRING,
)

CLEAN_EVENTS = _build_schema(
    raw_event_id=_LONG,
    account_id=_STRING,
    job_id=_STRING,
    agent_id=_STRING,
    job_status=_STRING,
    agent_type=_STRING,
    event_timestamp=_TIMESTAMP,
    event_date=_DATE,
    job_event_name=_STRING,
    error_message=_STRING,
    date_key=_INT,
    is_job_start=_BOOLEAN,
    is_job_complete=_BOOLEAN,
    is_error=_BOOLEAN,
)

FULL_CLEAN_EVENTS = _build_schema(
    *CLEAN_EVENTS, is_timeout=_BOOLEAN, ingested_at=_TIMESTAMP
)

STORED_CLEAN_EVENTS = _build_schema(*FULL_CLEAN_EVENTS, folder_day=_INT)

AGENT_LOC = _build_schema(
    job_id=_STRING,
    agent_id=_STRING,
    agent_type=_STRING,
    metered_amount=_LONG,
    event_date=_DATE,
    date_key=_INT,
)

# Per-load partial aggregate for a meter: the reading it was first stored from and its latest one.
METERS = _build_schema(
    job_id=_STRING,
    agent_type=_STRING,
    first=_build_schema(raw_loc_id=_LONG, agent_id=_STRING),
    latest=_build_schema(
        event_timestamp=_TIMESTAMP,
        raw_loc_id=_LONG,
        metered_amount=_LONG,
        agent_id=_STRING,
    ),
)

CALENDAR = _build_schema(
    date_key=_INT,
    full_date=_DATE,
    year=_INT,
    month=_INT,
    day=_INT,
    day_name=_STRING,
    weekday=_INT,
    is_weekend=_BOOLEAN,
    week_id=_INT,
    week_start_date=_DATE,
    week_end_date=_DATE,
    last_1_week_id=_INT,
    last_1_week_start_date=_DATE,
    last_1_week_end_date=_DATE,
    last_4_weeks_start_week_id=_INT,
    last_4_weeks_start_date=_DATE,
    last_4_weeks_end_date=_DATE,
    last_month_start_date=_DATE,
    last_month_end_date=_DATE,
    last_year_week_id=_INT,
    last_year_start_date=_DATE,
    last_year_end_date=_DATE,
)

WEEKLY_FACTS = _build_schema(
    week_id=_INT,
    year=_INT,
    week_start=_DATE,
    jobs_started=_LONG,
    jobs_completed=_LONG,
    active_accounts_weekly=_LONG,
    loc_transformed=DecimalType(38, 0),
    success_rate_pct=DecimalType(24, 1),
)

RESTATED_FACTS = _build_schema(
    *WEEKLY_FACTS,
    previous_jobs_started=_LONG,
    previous_jobs_completed=_LONG,
    previous_active_accounts=_LONG,
    previous_loc_transformed=DecimalType(38, 0),
    status=_STRING,
)

DAILY_SKETCHES = _build_schema(full_date=_DATE, accounts=BinaryType())

LOAD_COUNTS = _build_schema(
    feed=_STRING,
    ingest_date=_DATE,
    raw_rows=_LONG,
    without_job=_LONG,
    from_future=_LONG,
    after_week_close=_LONG,
    last_ingested_at=_TIMESTAMP,
)
