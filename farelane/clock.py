"""Run timestamps and run IDs. Jobs take their timestamp as an argument so that runs are reproducible."""

from __future__ import annotations

from datetime import UTC, datetime


def as_utc(timestamp: datetime | None = None) -> datetime:
    """Convert a timestamp to UTC. Naive timestamps are assumed to be UTC, and ``None`` returns the current time."""
    if timestamp is None:
        return datetime.now(UTC)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def run_id(prefix: str, timestamp: datetime) -> str:
    """Build a run ID such as ``raw_yellow_20251001_000000``."""
    return f"{prefix}_{as_utc(timestamp):%Y%m%d_%H%M%S}"
