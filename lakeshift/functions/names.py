"""Identifier rules for table and column names taken from requests."""

import re

# Patterns for Spark's rlike; \z is the very end, so a trailing line break does not pass.
# A letter or '_' followed by letters, digits or '_', any case, no trimming.
IDENTIFIER_PATTERN = r"\A[A-Za-z_][A-Za-z0-9_]*\z"
# Exactly two identifiers joined by one '.'.
TABLE_NAME_PATTERN = r"\A[A-Za-z_][A-Za-z0-9_]*\.[A-Za-z_][A-Za-z0-9_]*\z"

_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def is_identifier(name: str | None) -> bool:
    """True for a plain SQL identifier, checked on the driver."""
    return name is not None and _IDENTIFIER.fullmatch(name) is not None

