"""Repair of conversations whose turns are lost, empty, repeated, cut off or given to the wrong speaker.

A sound conversation is an optional system turn, then user and assistant in turn. Every
turn can be kept, given to the other speaker or deleted, and empty turns can be inserted.
The cheapest such edits are found by divide and conquer: costs of four states (nothing yet,
after the system, the user or the assistant) run forward from a part's begin and backward
from its end, and meet in its middle. The best state to cross there splits the part in two
smaller ones, so no table of all turns and states is ever held.

Of equally cheap repairs the one whose letters come first in the alphabet is taken. All
edits of a turn end in a letter that is no insertion, so of two different edit lists for the
same turns none begins with the other, and which comes first shows at the crossing already.
The forward costs carry that order along.

A conversation may be of any length. Its turns are cut into blocks, each block gives its costs
from every state to every state, and only these go to the task that settles where the repair
crosses from block to block. Then blocks are repaired independently.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.llm.rows import content_key
from worklens.sources.tables import stored

DELETE_COST, RETELL_COST, INSERT_COST, CUT_OFF_COST = 3, 2, 2, 1
FAULTS = ("truncated", "duplicate", "blank")
BLOCK_BITS = 12
_SPACE = r"[\x20\x09-\x0D]"
_NEVER = 1 << 40
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_LETTERS = ("s", "u", "a", "")  # begin of a role, by number
_LEGAL = {(0, 1), (1, 2), (2, 1)}
_AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)  # insertions that complete a conversation, by its last state


def _wanted(state: int) -> int:
    """Who speaks next, which is also the state after that turn."""
    return _ASSISTANT if state == _USER else _USER


@lru_cache(maxsize=None)
def _edits(code: int, state: int) -> tuple[tuple[int, str, int], ...]:
    """(cost, letters, next state) of all edits of one turn, with the insertions before it."""
    speaker, fault = divmod(code, 4)
    found = []
    for inserted in range(3):
        cost, letters = inserted * INSERT_COST, "I" * inserted
        found.append((cost + DELETE_COST, letters + "D", state))
        if fault < 2:
            found.append((cost + RETELL_COST + fault * CUT_OFF_COST, letters + "R", _wanted(state)))
            if speaker == 0 and state == _NOTHING:
                found.append((cost + fault * CUT_OFF_COST, letters + "K", _SYSTEM))
            elif speaker and speaker + 1 == _wanted(state):
                found.append((cost + fault * CUT_OFF_COST, letters + "K", _wanted(state)))
        state = _wanted(state)
    return tuple(found)


@lru_cache(maxsize=None)
def _onward(costs: tuple, order: tuple, code: int) -> tuple[int, tuple, tuple]:
    """Costs of the states after one more turn, above the least of them, and the order of their letters."""
    best = [(_NEVER, 4, "")] * 4
    for state in range(4):
        if costs[state] < _NEVER:
            for cost, letters, after in _edits(code, state):
                best[after] = min(best[after], (costs[state] + cost, order[state], letters))
    least = min(best)[0]
    ranked = sorted(range(4), key=lambda state: best[state][1:])
    return least, tuple(b[0] - least if b[0] < _NEVER else _NEVER for b in best), tuple(map(ranked.index, range(4)))


@lru_cache(maxsize=None)
def _back(costs: tuple, code: int) -> tuple:
    """Costs to the end from the states before one more turn, above the least of them."""
    found = [min(cost + costs[after] for cost, _, after in _edits(code, state)) for state in range(4)]
    return tuple(min(cost - min(found), _NEVER) for cost in found)


def _forward(codes: list[int], begin: int, end: int, state: int) -> tuple[int, tuple, tuple]:
    total, costs, order = 0, tuple(0 if s == state else _NEVER for s in range(4)), (0, 1, 2, 3)
    for at in range(begin, end):
        more, costs, order = _onward(costs, order, codes[at])
        total += more
    return total, costs, order


def _crossing(costs: tuple, order: tuple, onward: tuple) -> int:
    """The state of least cost on both sides; of several, the one whose letters come first."""
    return min(range(4), key=lambda state: (min(costs[state] + onward[state], _NEVER), order[state]))


def cheapest_edits(codes: list[int], enter: int, leave: int) -> list[str]:
    """The letters for each turn of a part that begins in state ``enter`` and ends in ``leave``."""
    found: list[str] = []
    parts = [(0, len(codes), enter, leave)]
    while parts:
        begin, end, first, last = parts.pop()
        if end - begin == 1:
            found.append(min(edit[:2] for edit in _edits(codes[begin], first) if edit[2] == last)[1])
        elif end > begin:
            middle = (begin + end) // 2
            onward = tuple(0 if state == last else _NEVER for state in range(4))
            for at in range(end - 1, middle - 1, -1):
                onward = _back(onward, codes[at])
            _, costs, order = _forward(codes, begin, middle, first)
            cross = _crossing(costs, order, onward)
            parts += [(middle, end, cross, last), (begin, middle, first, cross)]
    return found


def _spoken(codes: list[int], letters: list[str], state: int) -> Iterator[list[dict]]:
    """For each turn, those it becomes: their role, None where it stays, and if they have the turn's own text."""
    names = {_USER: "user", _ASSISTANT: "assistant"}
    for code, edits in zip(codes, letters):
        turns = []
        for letter in edits:
            if letter != "D":
                state = _SYSTEM if letter == "K" and code < 4 else _wanted(state)
                turns.append({"role": None if letter == "K" else names[state], "own": letter != "I"})
        yield turns


def _block_costs(codes: list[int]) -> dict:
    """Costs and order of the letters from each state to each, and what the neighbouring blocks and the summary need."""
    ways = [_forward(codes, 0, len(codes), state) for state in range(4)]
    speakers = [code // 4 for code in codes]
    return {"costs": [min(total + cost, _NEVER) for total, costs, _ in ways for cost in costs], "orders": [o for *_, order in ways for o in order],
            "first": speakers[0], "last": speakers[-1], "illegal": sum(pair not in _LEGAL for pair in zip(speakers, speakers[1:])),
            "faults": [sum(code % 4 == fault for code in codes) for fault in (1, 2, 3)]}


def _settled(blocks: list[dict]) -> dict:
    """Where the cheapest repair of a conversation crosses between its blocks, its cost and the faults found."""
    onward = [_AT_END]
    for block in reversed(blocks):
        onward.append(tuple(min(min(block["costs"][4 * state + after] + onward[-1][after] for after in range(4)), _NEVER) for state in range(4)))
    onward.reverse()
    state, crossings = _NOTHING, []
    for block, rest in zip(blocks, onward[1:]):
        after = _crossing(block["costs"][4 * state:4 * state + 4], block["orders"][4 * state:4 * state + 4], rest)
        crossings.append({"lead": block["lead"], "enter": state, "leave": after, "missing": 0})
        state = after
    crossings[-1]["missing"] = _AT_END[state] // INSERT_COST
    between = sum((a["last"], b["first"]) not in _LEGAL for a, b in zip(blocks, blocks[1:]))
    return {"cost": onward[0][_NOTHING], "illegal": between + sum(b["illegal"] for b in blocks),
            **{name: sum(b["faults"][at] for b in blocks) for at, name in enumerate(FAULTS)}, "crossings": crossings}


def _repaired(block: dict) -> list[dict]:
    letters = cheapest_edits(block["codes"], block["enter"], block["leave"])
    letters[-1] += "I" * block["missing"]
    return [{"place": place, "fault": code % 4, "edits": edits, "turns": turns} for place, code, edits, turns in zip(
        block["places"], block["codes"], letters, _spoken(block["codes"], letters, block["enter"]))]


def _mapped(rows: DataFrame, work, schema: str, keep: bool = False) -> DataFrame:
    """``work`` of each row as a dictionary, which gives one or a list of them; ``keep`` passes the first column on as it is."""
    from pyspark.sql.pandas.types import to_arrow_schema

    first = rows.columns[0]
    full = f"`{first}` {rows.schema[0].dataType.simpleString()}, {schema}" if keep else schema
    arrow = to_arrow_schema(rows.sparkSession.createDataFrame([], full).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                made = work(row)
                found += made if isinstance(made, list) else [{first: row[first], **made}]
                if len(found) > 20_000:
                    yield pa.RecordBatch.from_pylist(found, arrow)
                    found = []
            yield pa.RecordBatch.from_pylist(found, arrow)

    return rows.mapInArrow(run, full)


def _codes(turns: DataFrame) -> DataFrame:
    """Who speaks in each turn and its first fault, as one number."""
    key = content_key(F.col("conv"), F.col("role"), F.col("text"))
    keyed = turns.select("conv", "place", key.alias("key"), F.substring("role", 1, 1).alias("letter"), F.when(~F.col("text").rlike(f"[^{_SPACE[1:]}"), 3).when(
        ~F.col("text").rlike(rf"[.!?]{_SPACE}*\z"), 1).otherwise(0).alias("fault"))
    again = keyed.groupBy("key").agg(F.min("place").alias("earliest"), F.max("place").alias("latest")).where("latest > earliest").select("key", "earliest")
    speaker = F.array_position(F.array(*map(F.lit, _LETTERS)), F.col("letter"))
    fault = F.when((F.col("fault") < 3) & (F.col("place") > F.col("earliest")), 2).otherwise(F.col("fault"))
    return keyed.join(again, "key", "left").select("conv", "place", (F.when(speaker > 0, speaker - 1).otherwise(3) * 4 + fault).cast("int").alias("code"))


def repair_conversations(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The repair of each conversation, and what was wrong with it.

    The first table has one row per row of ``rows``: ``conv``, ``place`` (their order), ``turn``, ``role``, ``text``, ``fault``,
    ``edits`` and ``turns``, the array of turns (role, text) that stand in its place. Edits are letters: K keeps a turn,
    R gives it to the other speaker, D deletes it and I inserts an empty one. The second has one row per conversation: ``conv``,
    ``gaps`` (turn numbers missing between the first and the last), the number of ``blank``, ``duplicate``, ``truncated``
    and ``illegal`` turns (those that can't follow the one before), and the ``cost`` of the repair.

    A turn is blank without a character but white space, a duplicate if its role and text came before in the conversation, and
    truncated if it doesn't end in one of ``.!?``; only the first of these counts. Turns are ordered by number, those
    without one first, and then by role and text. Null roles and texts count as empty, rows without a conversation as one
    conversation, and an empty table gives two empty ones.
    """
    order = [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    turns = stored(rows.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), *(
        F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text")))).repartitionByRange(
        *order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "turns")
    # Places count up in each task, so a block holds 2 ** BLOCK_BITS turns at most.
    blocks = stored(_codes(turns).groupBy("conv", F.shiftright("place", BLOCK_BITS).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "code"))).alias("turns")).select(
        "conv", F.col("turns")[0]["place"].alias("lead"), F.col("turns.place").alias("places"), F.col("turns.code").alias("codes")), "turn-blocks")
    costs = _mapped(blocks.select("conv", "lead", "codes"), lambda row: {"lead": row["lead"], **_block_costs(row["codes"])},
                    "lead long, costs array<long>, orders array<int>, first int, last int, illegal long, faults array<long>", keep=True)
    settled = stored(_mapped(costs.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct(*costs.columns[1:]))).alias("blocks")), lambda row: _settled(
        row["blocks"]), f"cost long, illegal long, {', '.join(f'{name} long' for name in FAULTS)}, "
        "crossings array<struct<lead: long, enter: int, leave: int, missing: int>>", keep=True), "repairs")

    edits = _mapped(blocks.join(settled.select(F.explode("crossings").alias("c")).select("c.*"), "lead").select("places", "codes", "enter", "leave", "missing"),
                    _repaired, "place long, fault int, edits string, turns array<struct<role: string, own: boolean>>")
    repaired = turns.join(edits, "place").select(
        "conv", "place", "turn", "role", "text", F.get(F.array(*map(F.lit, FAULTS)), F.col("fault") - 1).alias("fault"), "edits",
        F.transform("turns", lambda t: F.struct(F.coalesce(t["role"], F.col("role")).alias("role"), F.when(t["own"], F.col("text")).otherwise("").alias("text"))).alias("turns"))
    numbers = turns.groupBy("conv").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    found = settled.join(numbers.withColumnRenamed("conv", "same"), F.col("conv").eqNullSafe(F.col("same"))).select(
        "conv", "gaps", *reversed(FAULTS), "illegal", "cost")
    return repaired, found


def repair_digests(repaired: DataFrame) -> DataFrame:
    """Per conversation, all its edits in order (``audit``) and the SHA-256 digest of the repaired turns, written as ``role:text`` lines.

    Turns pass through in order and none but the present batch is held, however long a conversation is.
    """
    kind = repaired.schema["conv"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, audit, digest, empty = None, [], None, True

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current], conv_type), pa.array(["".join(audit)]), pa.array([digest.hexdigest()])],
                                              ["conv", "audit", "repaired_sha256"])

        for batch in batches:
            conv_type = batch.column(0).type
            for conv, edits, lines in zip(*(column.to_pylist() for column in batch.columns)):
                if digest is None or conv != current:
                    if digest is not None:
                        yield done()
                    current, audit, digest, empty = conv, [], hashlib.sha256(), True
                audit.append(edits)
                for line in lines:
                    digest.update(line.encode() if empty else b"\n" + line.encode())
                    empty = False
        if digest is not None:
            yield done()

    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired.select("conv", "place", "edits", lines.alias("lines")).repartition("conv").sortWithinPartitions("conv", "place").select(
        "conv", "edits", "lines").mapInArrow(run, f"conv {kind.simpleString()}, audit string, repaired_sha256 string")
