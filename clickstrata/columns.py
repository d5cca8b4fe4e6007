"""Column names shared across layers."""

from __future__ import annotations

EVENT_COLUMNS = (
    "event_id",
    "user_id",
    "session_id",
    "product_id",
    "event_type",
    "quantity",
    "unit_price",
    "event_timestamp",
)

# Client payload: a sequence number that restarts in each file, followed by the event columns.
PAYLOAD_COLUMNS = ("id", *EVENT_COLUMNS)

RESCUED_DATA = "_rescued_data"
INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"
LINEAGE_COLUMNS = (RESCUED_DATA, INGESTED_AT, SOURCE_FILE)

# PII columns in the user dimension.
USER_ATTRIBUTES = ("full_name", "email", "credit_card_num", "ip_address")

# Clients share session ids such as 'no-session', so the session key must include user_id to be unique.
SESSION_KEY = ("user_id", "session_id")
