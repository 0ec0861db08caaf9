"""Password redaction for connection strings and error texts.

A JDBC URL carries its password as ``password=<value>``; error messages often quote the URL.
The value runs up to the next ``&``, ``;``, white space, quote or the end of the text.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

PASSWORD_PATTERN = r"(?i)(password=)[^&;\s\"']*"
MASK = "****"

_PASSWORD = re.compile(PASSWORD_PATTERN)


def redact_passwords(text) -> Column:
    """Replace every password value in a string column by ``****``."""
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(column, PASSWORD_PATTERN, "$1" + MASK)


def redact_passwords_py(text: str | None) -> str | None:
    """The same redaction for driver-side strings such as error messages and log lines."""
    if text is None:
        return None
    return _PASSWORD.sub(lambda m: m.group(1) + MASK, text)
