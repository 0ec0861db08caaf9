"""Column expressions shared by the jobs: time buckets, path labels, secrets and names.

Every helper returns a ``pyspark.sql.Column`` built from built-in functions, so it stays
inside whole-stage code generation and never leaves the JVM.
"""

from lakeshift.functions.labels import decode_label, escape_label, escape_label_py
from lakeshift.functions.names import IDENTIFIER_PATTERN, TABLE_NAME_PATTERN, is_identifier
from lakeshift.functions.secrets import redact_passwords, redact_passwords_py
from lakeshift.functions.timeparts import utc_date, utc_date_text, utc_hour

__all__ = [
    "IDENTIFIER_PATTERN",
    "TABLE_NAME_PATTERN",
    "decode_label",
    "escape_label",
    "escape_label_py",
    "is_identifier",
    "redact_passwords",
    "redact_passwords_py",
    "utc_date",
    "utc_date_text",
    "utc_hour",
]
