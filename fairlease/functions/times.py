"""Timestamp helpers. Tables store UTC wall-clock time without a time zone (``timestamp_ntz``)."""


def utc_wall_time(timestamp: str) -> str:
    """Return SQL that converts a timestamp to ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    return f"timestampadd(microsecond, unix_micros({timestamp}), timestamp_ntz '1970-01-01 00:00:00')"
