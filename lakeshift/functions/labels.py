"""Day-directory labels: the escaping Spark's ``partitionBy`` applies, and its inverse.

A day unload writes to ``<table dir>/<key>_key=<label>/``. The label is the requested value,
escaped so that no value can change the path (``a/b`` or ``..``) and so that the directory
reads back through partition discovery.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters escaped as %XX in a directory label, besides U+0001 to U+001F and U+007F.
# They are the ones Hive-style partition paths reserve.
ESCAPED_PUNCTUATION = "\"#%'*/:=?\\{[]^"


def _escaped_chars() -> list[str]:
    controls = [chr(code) for code in range(0x01, 0x20)] + [chr(0x7F)]
    # '%' goes first, so that the escapes added afterwards are not escaped again.
    punctuation = ["%"] + [c for c in ESCAPED_PUNCTUATION if c != "%"]
    return punctuation + controls


def escape_label_py(value: str) -> str:
    """Escape one label on the driver, exactly as :func:`escape_label` does in a column."""
    escaped = set(_escaped_chars())
    return "".join(f"%{ord(c):02X}" if c in escaped else c for c in value)


def escape_label(value) -> Column:
    """Escape a string column for use as a directory label."""
    out = F.col(value) if isinstance(value, str) else value
    for char in _escaped_chars():
        out = F.replace(out, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return out


def decode_label(label) -> Column:
    """Replace each ``%`` followed by two hex digits (either case) by the character of that code.

    Any other text, including a ``%`` not followed by two hex digits, stays as it is.
    """
    text = F.col(label) if isinstance(label, str) else label
    pieces = F.split(text, "%")

    def decode_piece(piece):
        code = F.substring(piece, 1, 2)
        is_hex = F.length(piece) >= 2
        is_hex = is_hex & code.rlike("^[0-9A-Fa-f]{2}$")
        return F.when(
            is_hex, F.concat(F.chr(F.conv(code, 16, 10).cast("bigint")), F.substring(piece, 3, 1 << 30))
        ).otherwise(F.concat(F.lit("%"), piece))

    rest = F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), decode_piece)
    decoded = F.concat(F.element_at(pieces, 1), F.array_join(rest, ""))
    return F.when(text.isNull(), F.lit(None).cast("string")).when(
        F.instr(text, "%") == 0, text
    ).otherwise(decoded)
