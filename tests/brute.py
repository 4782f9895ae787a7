"""Plain-Python statements of the parse and projection rules, used as brute-force test oracles."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re

import pyarrow.parquet as pq

UUID_RE = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")


def records(path: str) -> list[dict]:
    """Distinct topic records by (partition, offset)."""
    rows = pq.read_table(path).to_pylist()
    seen = {}
    for r in rows:
        ts = r["timestamp"]
        if ts is not None and ts.tzinfo is not None:
            r["timestamp"] = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        seen.setdefault((r["partition"], r["offset"]), r)
    return list(seen.values())


def elements(value: bytes | None) -> list | None:
    """Profiles of a payload under the parse rules, or None when it yields none."""
    if value is None:
        return None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None
    if text.startswith("﻿"):
        return None
    try:
        o = json.loads(text)
    except ValueError:
        return None
    if not isinstance(o, dict) or not isinstance(o.get("results"), list):
        return None
    res = o["results"]
    if any(e is not None and not isinstance(e, dict) for e in res):
        return None
    return res


def text_leaf(e: dict | None, path: str):
    cur = e
    for part in path.split("."):
        if not isinstance(cur, dict):
            return None
        cur = cur.get(part)
    if cur is None or isinstance(cur, (dict, list)):
        return None if cur is None else json.dumps(cur, separators=(",", ":"))
    if isinstance(cur, bool):
        return "true" if cur else "false"
    return str(cur)


def int_leaf(e: dict | None, path: str):
    cur = e
    for part in path.split("."):
        if not isinstance(cur, dict):
            return None
        cur = cur.get(part)
    return cur if isinstance(cur, int) and not isinstance(cur, bool) else None


def profiles(path: str) -> list[tuple[dict, int, dict | None]]:
    """(record, position, element) for every profile of every distinct record."""
    out = []
    for r in records(path):
        for i, e in enumerate(elements(r["value"]) or []):
            out.append((r, i, e))
    return out


def birth_date(text: str | None):
    if text is None:
        return None
    m = re.match(r"^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:$|[T ])", text)
    if not m:
        return None
    y, mo, d = int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1)
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def is_written_date(text: str | None) -> bool:
    """Whether a text is a valid yyyy, yyyy-mm or yyyy-mm-dd, a full date perhaps with a time and zone."""
    day, rest = (text or "")[:10], (text or "")[10:]
    if not re.fullmatch(r"(?:[T ][0-9:.]+)?(?:Z|[+-][0-9:]+)?", rest):
        return False
    for form, size in (("%Y", 4), ("%Y-%m", 7), ("%Y-%m-%d", 10)):
        try:
            if len(day) == size and dt.datetime.strptime(day, form):
                return True
        except ValueError:
            pass
    return False


def age(text: str | None, as_of: dt.date):
    b = birth_date(text)
    if b is None:
        return None
    x = (as_of - b).days / 365
    return int(math.floor(x + 0.5)) if x >= 0 else -int(math.floor(-x + 0.5))


def sha(text: str | None):
    return None if text is None else hashlib.sha256(text.encode("utf-8")).hexdigest()


def join_ws(sep: str, *parts):
    return sep.join(p for p in parts if p is not None)


def domain(email: str | None):
    if email is None or "@" not in email:
        return None
    return email.split("@")[1]


def canonical(u: str | None):
    return u.lower() if u is not None and UUID_RE.fullmatch(u) else None


def iso_instant(text: str | None):
    if text is None:
        return None
    m = re.fullmatch(
        r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?)?(Z|[+-]\d{2}:\d{2})?",
        text,
    )
    if not m:
        return None
    try:
        d = dt.date.fromisoformat(m.group(1))
        hh, mi, ss = int(m.group(2) or 0), int(m.group(3) or 0), int(m.group(4) or 0)
        if hh > 23 or mi > 59 or ss > 59:
            return None
        us = int((m.group(5) or "0")[:6].ljust(6, "0"))
        z = m.group(6) or "Z"
        off = dt.timedelta(0) if z == "Z" else (1 if z[0] == "+" else -1) * dt.timedelta(hours=int(z[1:3]), minutes=int(z[4:6]))
        if z != "Z" and (int(z[1:3]) > 23 or int(z[4:6]) > 59):
            return None
        return dt.datetime(d.year, d.month, d.day, hh, mi, ss, us) - off
    except ValueError:
        return None
