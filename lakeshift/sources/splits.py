"""Even range splits of a database table, however unevenly its ids lie.

The database counts rows by range, a few dozen ranges at a time. Ranges that hold too many rows are cut
again, so crowded ids end up in narrow ranges and gaps in wide ones. Neighbouring ranges are then joined
until each holds about one task's share. An id that alone holds more than a share is cut by a second column.
Only range bounds and counts travel, never ids or rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

# Parts that a crowded range is cut into, and ranges that one query counts.
FAN_OUT = 16
RANGES_AT_ONCE = 256


@dataclass(frozen=True)
class Range:
    """Rows whose value is at least ``low`` and below ``high``."""

    low: int
    high: int
    rows: int


def _case(column: str, bounds: list[int]) -> str:
    """The number of the range that a value is in; ``bounds`` are the ranges' upper ends, rising.

    Comparisons only: a difference of two far ids may not fit the database's type.
    """
    whens = " ".join(f"WHEN {column} < {bound} THEN {k}" for k, bound in enumerate(bounds))
    return f"CASE {whens} ELSE {len(bounds)} END"


def counted_ranges(query: Callable[[str], list[tuple]], table: str, column: str, share: int, where: str = "1 = 1") -> list[Range]:
    """Ranges of a quoted whole-number ``column``, in order, each of at most ``share`` rows or of one value.

    ``query`` runs SQL in the database and returns the rows. Nulls are in none of the ranges.
    """
    low, high, rows = query(f'SELECT MIN({column}) AS "low", MAX({column}) AS "high", COUNT({column}) AS "n" FROM {table} WHERE {where}')[0]
    if not rows:
        return []
    done, crowded = [], [Range(int(low), int(high) + 1, int(rows))]
    while crowded:
        small = [r for r in crowded if r.rows <= share or r.high - r.low == 1]
        done += small
        crowded = [r for r in crowded if r not in small]
        parts = []
        for at in range(0, len(crowded), RANGES_AT_ONCE // FAN_OUT):
            edges: list[tuple[int, int]] = []
            for r in crowded[at : at + RANGES_AT_ONCE // FAN_OUT]:
                steps = min(FAN_OUT, r.high - r.low)
                cuts = [r.low + (r.high - r.low) * k // steps for k in range(steps + 1)]
                edges += zip(cuts, cuts[1:])
            # Each range's own lower end is a bound too, so that what lies between two ranges is counted apart.
            bounds = sorted({bound for edge in edges for bound in edge})
            inside = f"{column} >= {bounds[0]} AND {column} < {bounds[-1]}"
            counts = query(
                f'SELECT part AS "part", COUNT(*) AS "n" FROM '
                f"(SELECT {_case(column, bounds)} AS part FROM {table} WHERE ({where}) AND {inside}) parts GROUP BY part"
            )
            rows_of = {bounds[int(part)]: int(n) for part, n in counts}
            parts += [Range(a, b, rows_of[b]) for a, b in edges if b in rows_of]
        crowded = parts
    return sorted(done, key=lambda r: r.low)


def _joined(ranges: list[Range], share: int) -> list[Range]:
    """Neighbours joined while they stay within ``share`` rows; the gaps between them close."""
    joined: list[Range] = []
    for r in ranges:
        if joined and joined[-1].rows + r.rows <= share:
            joined[-1] = Range(joined[-1].low, r.high, joined[-1].rows + r.rows)
        else:
            joined.append(r)
    return joined


def _conditions(column: str, ranges: list[Range]) -> list[str]:
    """One condition for each range. Together they take every row once, also rows added since the count."""
    starts = [r.low for r in ranges[1:]]
    if not starts:
        return ["1 = 1"]
    middle = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(starts, starts[1:])]
    return [f"({column} < {starts[0]} OR {column} IS NULL)", *middle, f"{column} >= {starts[-1]}"]


def even_conditions(
    query: Callable[[str], list[tuple]], table: str, column: str, partitions: int, second: str | None = None
) -> list[str]:
    """SQL conditions that cut ``table`` into about ``partitions`` parts of about equal size.

    Every row, also one with a null, meets exactly one of them. ``column`` and ``second`` are quoted names
    of whole-number columns; ``second`` cuts ids that alone hold more than a part.
    """
    total = int(query(f'SELECT COUNT(*) AS "n" FROM {table}')[0][0])
    share = max(1, -(-total // max(1, partitions)))
    ranges = _joined(counted_ranges(query, table, column, max(1, share // 4)), share)
    conditions = []
    for condition, r in zip(_conditions(column, ranges) if ranges else ["1 = 1"], ranges or [Range(0, 1, 0)]):
        if second and r.rows > share:
            inner = _joined(counted_ranges(query, table, second, max(1, share // 4), condition), share)
            conditions += [f"({condition}) AND {cut}" for cut in _conditions(second, inner)]
        else:
            conditions.append(condition)
    return conditions
