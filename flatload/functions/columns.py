"""Column functions: recoding, time-cycle labels and list-to-text.

Each function maps Columns to a Column built from Spark's own expressions, so
it runs inside whole-stage code generation with no Python on executors.
Timestamps are wall-clock values without a zone (``timestamp_ntz``); labels
are cut from the zone-free text form of the value, so the session's time zone
never changes a result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatload.spec import ChildSpec


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode_by_substring(column: str | Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Replace a whole value when it contains a rule's text, ignoring case.

    Rules apply in order and each sees the previous rule's output, so a
    replacement can be replaced again. Match text is literal (no pattern
    syntax); an empty match text matches every non-NULL value; NULL stays
    NULL. A replacement is a constant, so what later rules make of it is known
    beforehand, and the first rule that matches a value decides.
    """
    chosen = None
    for i, (match, value) in enumerate(rules):
        for later, replacement in rules[i + 1 :]:
            if later.lower() in value.lower():
                value = replacement
        found = F.contains(F.lower(_col(column).cast("string")), F.lit(match.lower()))
        chosen = F.when(found, value) if chosen is None else chosen.when(found, value)
    return _col(column) if chosen is None else chosen.otherwise(_col(column).cast("string"))


def load_rules(rules: DataFrame, order: str = "rule_order", match: str = "match_text",
               replacement: str = "replacement") -> list[tuple[str, str]]:
    """Collect an ordered rule table, which is configuration and doesn't grow with the data."""
    rows = rules.select(order, match, replacement).orderBy(F.col(order).asc_nulls_last()).collect()
    return [(r[match], r[replacement]) for r in rows]


def cycle_start(ts: str | Column) -> Column:
    """Start of the trailing 15-minute interval that ends at ``ts``."""
    return _col(ts) - F.expr("INTERVAL 15 MINUTES")


def cycle_number(ts: str | Column) -> Column:
    """Slot of the day, 0 to 95, in which the interval ending at ``ts`` starts.

    The slot counts clock minutes of the start, so an interval ending at
    00:05 starts on the previous day in slot 95, on the first of a month too.
    """
    start = cycle_start(ts)
    return F.floor((F.hour(start) * 60 + F.minute(start)) / 15).cast("int")


def _stamp(ts: Column) -> Column:
    # 'yyyy-MM-dd HH:mm:ss', fractions cut, from the zone-free text form.
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)


def format_day_first(ts: Column) -> Column:
    """``dd-MM-yyyy HH:mm:ss`` with fractions cut."""
    s = _stamp(ts)
    return F.concat(
        F.substring(s, 9, 2), F.lit("-"), F.substring(s, 6, 2), F.lit("-"),
        F.substring(s, 1, 4), F.lit(" "), F.substring(s, 12, 8),
    )


def format_file_stamp(ts: Column) -> Column:
    """``yyyyMMddHHmmss`` with fractions cut."""
    s = _stamp(ts)
    return F.concat(
        F.substring(s, 1, 4), F.substring(s, 6, 2), F.substring(s, 9, 2),
        F.substring(s, 12, 2), F.substring(s, 15, 2), F.substring(s, 18, 2),
    )


def format_day_stamp(ts: Column) -> Column:
    """``yyyyMMdd``."""
    s = _stamp(ts)
    return F.concat(F.substring(s, 1, 4), F.substring(s, 6, 2), F.substring(s, 9, 2))


def cycle_labels(ts: str | Column) -> dict[str, Column]:
    """Bounds, file stamp and day of the trailing 15-minute interval ending at ``ts``."""
    end = _col(ts)
    start = cycle_start(end)
    return {
        "start_date": format_day_first(start),
        "end_date": format_day_first(end),
        "file_date": format_file_stamp(start),
        "date_cycle": format_day_stamp(start),
    }


def hour_pair(ts: str | Column) -> Column:
    """``[h - 1, h]`` for hours 1 to 23 and ``[0, 0]`` for hour 0; NULL for NULL."""
    h = F.hour(_col(ts))
    return (
        F.when(h.between(1, 23), F.array(h - 1, h))
        .when(h.isNotNull(), F.array(F.lit(0), F.lit(0)))
        .cast("array<int>")
    )


def quarter_hour_floor(ts: str | Column) -> Column:
    """The clock quarter hour holding ``ts`` (10:07:30.5 gives 10:00).

    Subtracts the minutes past the quarter and the seconds as an interval, so
    no time zone is involved (a truncation through the session zone could
    shift a wall-clock time inside a daylight-saving gap).
    """
    c = _col(ts)
    return c - F.make_dt_interval(
        F.lit(0), F.lit(0), F.minute(c) % 15, F.date_part(F.lit("SECOND"), c).cast("decimal(18,6)")
    )


def list_to_text(column: str | Column, child: ChildSpec, element_sep: str = ",",
                 field_sep: str = ":") -> Column:
    """A list column as text: elements joined by ``element_sep``, fields by ``field_sep``.

    NULL elements are skipped, a NULL field is written as empty text, an
    empty list gives '' and a NULL list gives NULL. There is no escaping, so
    the text is lossy when values hold a separator.
    """
    col = _col(column)
    if child.scalar_name is not None:
        return F.array_join(col, element_sep)
    names = child.field_names

    def element(e: Column) -> Column:
        parts = [F.coalesce(e.getField(n).cast("string"), F.lit("")) for n in names]
        return F.when(e.isNull(), F.lit(None).cast("string")).otherwise(F.concat_ws(field_sep, *parts))

    return F.array_join(F.transform(col, element), element_sep)
