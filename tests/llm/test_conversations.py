"""Conversation repair against a search over all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import groupby

from worklens.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, conv string"


def cheapest(turns):
    """(cost, audit, repaired turns) by a search in order of cost and audit."""
    seen, queue = set(), [(0, "", 0, "", ())]
    while queue:
        cost, audit, at, spoken, said = heapq.heappop(queue)
        if (at, spoken[-1:]) in seen:
            continue
        seen.add((at, spoken[-1:]))
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", spoken):
            return cost, audit, said
        following = {"u": "a"}.get(spoken[-1:], "u")
        name = {"u": "user", "a": "assistant"}[following]
        heapq.heappush(queue, (cost + 2, audit + "I", at, spoken + following, (*said, (name, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, spoken, said))
            if fault not in ("blank", "duplicate"):
                more = cost + (fault == "truncated")
                heapq.heappush(queue, (more + 2, audit + "R", at + 1, spoken + following, (*said, (name, text))))
                if role[:1] == following or (role[:1] == "s" and not spoken):
                    heapq.heappush(queue, (more, audit + "K", at + 1, spoken + role[:1], (*said, (role, text))))
    raise AssertionError


def expected(rows):
    out = {}
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    for conv, own in groupby(rows, key=lambda r: r[0]):
        turns, seen, numbers = [], set(), set()
        for _, number, role, text in own:
            role, text = role or "", text or ""
            plain = text.strip(" \t\n\v\f\r")
            fault = "blank" if not plain else "duplicate" if (role, text) in seen else "truncated" if plain[-1] not in ".!?" else None
            seen.add((role, text))
            turns.append((role, text, fault))
            numbers |= {number} - {None}
        count = [sum(t[2] == fault for t in turns) for fault in ("blank", "duplicate", "truncated")]
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit, said = cheapest(turns)
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        out[conv] = (gaps, *count, illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in said).encode()).hexdigest())
    return out


def repaired(spark, rows):
    table, found = conversations.repair_conversations(spark.createDataFrame([(*row, "p", "c") for row in rows], SCHEMA).repartition(4))
    digests = {r.conv: (r.audit, r.repaired_sha256) for r in conversations.repair_digests(table).collect()}
    return {r.conv: (*tuple(r)[1:], *digests[r.conv]) for r in found.collect()}


def made_up(seed, conversations_, longest):
    rng = random.Random(seed)
    rows = []
    for conv in [*range(conversations_), None]:
        for turn in range(rng.randint(1, longest)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None, "User"])
            text = rng.choice(["Yes.", "No! ", "Why?\n", "so", "é…", "a.\u2028", "", " \t", None, "Yes."]) \
                if rng.random() < .9 else None
            rows.append((conv, rng.choice([turn, turn, turn + 2, None]), role, text))
    return rows


def test_repairs_are_the_cheapest_of_all(spark):
    rows = made_up(1, 150, 9)
    assert repaired(spark, rows) == expected(rows)


def test_long_conversations_are_repaired_in_blocks(spark, monkeypatch):
    rows = made_up(2, 12, 60)
    monkeypatch.setattr(conversations, "BLOCK_BITS", 2)
    assert repaired(spark, rows) == expected(rows)


def test_no_turns_give_no_conversations(spark):
    assert repaired(spark, []) == {}
