"""Reading profiles out of payloads with formatting mistakes."""

from __future__ import annotations

import codecs
import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings as a whole, an open one at the end, or brackets.
PARTS = re.compile(r'"(?:[^"\\]|\\.)*+"|"|[][{}]', re.S)
# The end of a text within an escape.
HALF_ESCAPE = re.compile(r"(?<!\\)(?:\\\\)*(\\(?:u[0-9a-fA-F]{0,3})?)\Z")
# What may be missing behind the last character before the open brackets can be closed: the rest of a value or of a member.
RESTS = ("", "0", "null", ":null", '"":null', "rue", "ue", "e", "alse", "lse", "se", "ull", "ll", "l")


class _Members(dict):
    """A JSON object that keeps repeated names."""

    def __init__(self, members):
        super().__init__(members)
        self.members = members


def _refuse(name: str):
    raise ValueError(name)


def _parse(text: str):
    return json.loads(text, object_pairs_hook=_Members, parse_constant=_refuse)


def _complete(text: str) -> tuple[object, int, bool] | None:
    """The value of a text that breaks off, the number of open brackets, and whether the break is within a value."""
    open_at, brackets = None, []
    for part in PARTS.finditer(text):
        if part[0] == '"':
            open_at = part.start()
            break
        if part[0] in "[{":
            brackets.append("]" if part[0] == "[" else "}")
        elif part[0] in "]}" and (not brackets or brackets.pop() != part[0]):
            return None
    if open_at is not None:
        half = HALF_ESCAPE.search(text, open_at + 1)
        text = (text[: half.start(1)] if half else text) + '"'
    for rest in RESTS:
        try:
            return _parse(text + rest + "".join(reversed(brackets))), len(brackets), bool(rest) or open_at is not None
        except ValueError:
            pass
    return None


def mended_profiles(payload: bytes | None) -> list[dict]:
    """(position, text) of each profile in a payload with mistakes; the text is null for a null profile.

    A byte-order mark is skipped. `results` may be written in any case and may be a single object. What is neither an
    object nor null is left out. If the text breaks off, the profiles that are complete before that count.
    """
    try:
        # Unlike `bytes.decode`, this leaves out a last character that is cut in two.
        text = codecs.getincrementaldecoder("utf-8")().decode(payload or b"").removeprefix("﻿")
    except UnicodeDecodeError:
        return []
    brackets, within = 0, False
    try:
        value = _parse(text)
    except ValueError:
        value, brackets, within = _complete(text) or (None, 0, False)
    except RecursionError:
        return []
    if not isinstance(value, _Members):
        return []
    held = [n for n, (name, x) in enumerate(value.members) if name.lower() == "results" and isinstance(x, list | dict)]
    if not held:
        return []
    results = value.members[held[0]][1]
    broken = brackets > 1 and held[0] == len(value.members) - 1
    if isinstance(results, dict):
        results = [] if broken else [results]
    elif broken and (brackets > 2 or within):
        results = results[:-1]
    return [
        {"position": n, "text": None if x is None else json.dumps(x, ensure_ascii=False)} for n, x in enumerate(results) if x is None or isinstance(x, dict)
    ]


def mend(value: Column) -> Column:
    """Array of (position, text) of the profiles in a payload that the plain parser gives up on."""
    run = F.pandas_udf(lambda payloads: pd.Series([mended_profiles(p) for p in payloads]), "array<struct<position int, text string>>")
    return run(value)
