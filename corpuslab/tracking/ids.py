"""ID generation for runs, entries and changes, with no coordination between jobs."""

from __future__ import annotations

import secrets
import time

_RANDOM_BITS = 20


def new_id() -> int:
    """Generate a positive bigint from a millisecond timestamp followed by random bits."""
    return time.time_ns() // 1_000_000 << _RANDOM_BITS | secrets.randbits(_RANDOM_BITS)
