"""Job run metadata: command, timestamp, validation mode and run id."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, datetime
from enum import StrEnum
from uuid import uuid4


class Mode(StrEnum):
    """Whether a business rule violation is only reported or blocks downstream steps."""

    WARN = "warn"
    STRICT = "strict"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, the convention used by all tables."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """A single job invocation. Its id and timestamp are recorded in every log row the job writes."""

    command: str
    at: datetime = field(default_factory=utc_now)
    mode: Mode = Mode.WARN
    id: str = field(default_factory=lambda: str(uuid4()))
