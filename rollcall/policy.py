"""Cut-offs and limits shared by the attendance operators.

The school uses three different lateness rules (the grid, the timesheet and the
monthly arrival list each have their own), a check-out cut-off for presence, an
early-leave window and a device online limit.  They live in one frozen object so
that a caller can change a rule in one place.
"""

from __future__ import annotations

from dataclasses import dataclass


def clock_seconds(text: str) -> int:
    """Seconds since midnight of an ``HH:MM:SS`` string."""
    h, m, s = (int(p) for p in text.split(":"))
    return h * 3600 + m * 60 + s


@dataclass(frozen=True)
class Policy:
    # first tap at or after this time makes a grid day LATE
    grid_late_from: str = "07:01:00"
    # timesheet lateness is measured from this time, strictly after it
    timesheet_late_after: str = "07:30:00"
    # the monthly arrival list calls a day LATE at or after this time
    arrivals_late_from: str = "07:31:00"
    # presence: the last tap at or after this time is the check-out
    checkout_from: str = "14:00:00"
    # timesheet: leaving before this time is an early leave ...
    early_leave_before: str = "14:00:00"
    # ... measured up to this time
    early_leave_until: str = "16:00:00"
    # timesheet: leaving after this time is overtime, measured from it
    overtime_after: str = "14:00:00"
    # a reader is online while its last accepted tap is at most this old
    device_ttl_seconds: int = 30
    # size of the live monitor
    latest_n: int = 50

    def micros(self, name: str) -> int:
        """Microseconds since midnight of one of the clock fields."""
        return clock_seconds(getattr(self, name)) * 1_000_000


DEFAULT_POLICY = Policy()
