"""A plain-Python reading of staged lines, used to check the Spark parser.

It follows the read rules one line at a time with no Spark involved: split on
the delimiter outside double quotes, trim, unquote, empty to NULL, strict
timestamp and integer forms.
"""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq

TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
INT = re.compile(r"^[+-]?\d+$")


def load_lines(base_dir: str) -> list[tuple[str, int, str]]:
    t = pq.read_table(os.path.join(base_dir, "staged_files.parquet")).to_pylist()
    return [(r["file_path"], r["line_number"], r["line"]) for r in t]


def split_quoted(line: str, sep: str = "|") -> list[str]:
    fields, cur, inq = [], [], False
    for ch in line:
        if ch == '"':
            inq = not inq
        if ch == sep and not inq:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def clean(raw: str | None) -> str | None:
    if raw is None:
        return None
    v = raw.strip()
    if len(v) >= 2 and v[0] == '"' and v[-1] == '"':
        v = v[1:-1].replace('""', '"')
    return None if v == "" else v


def typed(v: str | None, kind: str):
    if v is None:
        return None
    if kind == "ts":
        if not TS.match(v):
            return None
        try:
            return dt.datetime.fromisoformat(v)
        except ValueError:
            return None
    if kind == "int":
        if not INT.match(v):
            return None
        n = int(v)
        return n if -(2**31) <= n < 2**31 else None
    return v


def parse(lines, folder: str, kinds: list[str], sep: str = "|", keep_position: bool = False):
    out = []
    for path, num, line in lines:
        if not path.startswith(folder + "/") or num == 1 or line == "":
            continue
        parts = split_quoted(line, sep)
        row = tuple(typed(clean(parts[i]) if i < len(parts) else None, k) for i, k in enumerate(kinds))
        out.append(((path, num) + row) if keep_position else row)
    return out


def kinds_of(schema) -> list[str]:
    from pyspark.sql import types as T

    out = []
    for f in schema.fields:
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            out.append("ts")
        elif isinstance(f.dataType, T.IntegerType):
            out.append("int")
        else:
            out.append("str")
    return out
