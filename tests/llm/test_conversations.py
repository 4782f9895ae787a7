"""Conversation repair against a search through all edits, on made-up chats."""

import heapq
import random
import re
from collections import Counter, defaultdict

import pytest

from tidemark.llm.conversations import EMPTY, EDIT, cheapest_edits, comes_first, plan_repairs, repaired_turns

WHOLE = re.compile(r"(s?(ua)+)?")


def plain_edits(symbols):
    """Dijkstra's search over (turns done, roles so far as a state), by cost and then by edits."""
    todo, seen = [(0, "", 0, "")], set()
    while todo:
        cost, edits, at, last = heapq.heappop(todo)
        if (at, last) in seen:
            continue
        if at == len(symbols) and last in ("", "a"):
            return cost, edits
        seen.add((at, last))
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        new = follows[-1]
        heapq.heappush(todo, (cost + 2, edits + "I", at, new))
        if at < len(symbols):
            symbol = symbols[at]
            heapq.heappush(todo, (cost + 3, edits + "D", at + 1, last))
            if symbol != "x":
                more = symbol.isupper()
                heapq.heappush(todo, (cost + 2 + more, edits + "R", at + 1, new))
                if symbol.lower() in follows:
                    heapq.heappush(todo, (cost + more, edits + "K", at + 1, symbol.lower()))


def test_cheapest_edits_equal_a_plain_search():
    rng = random.Random(8)
    for n in range(400):
        symbols = "".join(rng.choices("uasoUASOx", weights=[9, 9, 2, 1, 2, 2, 1, 1, 3], k=rng.randint(0, 14)))
        pairs = ("ua", "", "au", "xx", "u", "ax") if n % 2 else ()
        pieces = [symbols[:5], symbols[5:]] if n % 3 else [symbols]
        assert cheapest_edits(iter(pieces), pairs) == plain_edits(symbols), symbols


def test_ropes_compare_like_strings():
    rng = random.Random(9)

    def rope(text):
        if len(text) < 2:
            return EDIT[text] if text else EMPTY
        cut = rng.randrange(1, len(text))
        return rope(text[:cut]) + rope(text[cut:])

    for _ in range(300):
        a = "".join(rng.choices("KD", k=rng.randint(0, 12)))
        b = a[: rng.randint(0, 12)] + "".join(rng.choices("KD", k=rng.randint(0, 3)))
        assert comes_first(rope(a), rope(b)) == (a < b) and "".join(rope(a).leaves()) == a


@pytest.fixture(scope="module")
def chats():
    """Made-up chats: many alike, some damaged, one long one, turns without a number and repeated rows."""
    rng = random.Random(10)
    rows = []
    for conv in range(120):
        turns = 3000 if conv == 7 else rng.randint(1, 9)
        for turn in range(turns):
            role = rng.choice(["user", "assistant", "system", None, "tool"]) if rng.random() < 0.2 else ("user", "assistant")[turn % 2]
            text = rng.choice(["", " \n", None, "no end", "Same again."]) if rng.random() < 0.3 else f"Text {turn} of {conv}{rng.choice('.!?')} "
            rows += [(conv, None if rng.random() < 0.05 else 2 * turn if conv % 5 == 0 else turn, role, text)] * rng.choice([1, 1, 1, 1, 2])
    return rows


def test_repairs_equal_a_plain_pass(spark, chats):
    frame = spark.createDataFrame([(*r, 0, "x") for r in [*chats, (None, 1, "user", "Lost.")]], "conv_id long, turn long, role string, text string, block int, fault string")
    repairs = plan_repairs(frame.repartition(4)).checkpoint()
    mended = defaultdict(list)
    for r in repaired_turns(frame, repairs).collect():
        mended[r.conv_id].append((r.place, r.role, r.text))
    conversations = defaultdict(list)
    for conv, turn, role, text in chats:
        conversations[conv].append((-1 if turn is None else turn, (role or "").encode(), (text or "").encode()))
    got = {r.conv_id: r for r in repairs.collect()}
    assert got.keys() == conversations.keys()
    for conv, turns in conversations.items():
        turns.sort()
        faults, symbols, seen = Counter(), "", set()
        for _, role, text in turns:
            role, text = role.decode(), text.decode()
            end = text.rstrip(" \t\n\v\f\r")[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
            seen.add((role, text))
            faults[fault] += 1
            letter = role[:1] if role[:1] in ("u", "a", "s") else "o"
            symbols += "x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
        numbers = {t for t, _, _ in turns if t >= 0}
        letters = [r.decode()[:1] for _, r, _ in turns]
        r = got[conv]
        assert (r.blank, r.duplicate, r.truncated) == (faults["blank"], faults["duplicate"], faults["truncated"])
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))
        assert (r.cost, r.audit) == plain_edits(symbols)
        assert [p for p, _, _ in mended[conv]] == list(range(len(r.audit) - r.audit.count("D")))
        assert WHOLE.fullmatch("".join(role[0] for _, role, _ in mended[conv]))
        kept = [t for (_, _, t), e in zip(turns, r.audit.replace("I", "")) if e != "D"]
        assert [t for _, _, t in mended[conv] if t] == [t.decode() for t in kept]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    repairs = plan_repairs(empty)
    assert repairs.count() == 0 and repaired_turns(empty, repairs).count() == 0
