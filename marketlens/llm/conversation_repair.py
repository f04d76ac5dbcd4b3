"""Repair the turns of conversations with the cheapest edits.

A well-formed conversation is empty, or it alternates between user and
assistant, starts with the user, ends with the assistant, and may have one system
turn in front. Four edits lead there: a turn is kept (K, free), gets the role
that is due (R, 1) or goes (D, 2), and an empty turn of the due role is put
in (I, 5). Blank turns and repeats of an earlier turn must go. A truncated turn
that stays costs 5 more.

The edits of a conversation form a lattice: a node says how many turns are done
and which role came last. The cheapest way through it is found by auction. Every
node has a price, at first zero. A path grows from the start to the neighbour
that is cheapest by arc and price, as long as its last node's price allows it;
otherwise that price rises to what the neighbours ask, and the path gives the
node up. When the path arrives, every arc of every cheapest path is tight: its
cost is the difference of its ends' prices. The alphabetically first run of
edits is then traced along tight arcs.

Long conversations are cut into blocks of turns. From the last block to the first
each one learns what every way to leave it costs from there on, so the
work grows with the number of turns. A conversation's hash covers its whole text
in order, so one task reads it, as a sorted stream of which it holds one batch.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import map_batches

BLOCK_TURNS = 64

WHITE_SPACE = " \t\n\x0b\f\r"

#: Which role came last: none yet, system, user or assistant. Then the role that is due, and its number here.
NONE, SYSTEM, USER, ASSISTANT = range(4)
_DUE = {NONE: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

#: The sign of a turn that must go. Others have their role's initial as sign, a capital if truncated, or ``o`` and ``O``.
MUST_GO = "-"

Arc = tuple[str, int, int]


def _arcs(signs: str, exits: tuple[int, ...] | None) -> list[list[Arc]]:
    """(edit, cost, next node) of each node of a block; the node after the last one is the destination.

    ``exits`` has the cost from the end of the block for each last role, or None
    if the conversation ends there.
    """
    arcs: list[list[Arc]] = []
    end = 4 * (len(signs) + 1)
    for done, sign in enumerate([*signs, None]):
        for last in range(4):
            role, state = _DUE[last]
            here = []
            if sign is None and exits is not None:
                here.append(("", exits[last], end))
            else:
                here.append(("I", INSERT, 4 * done + state))
            if sign is None and exits is None and last in (NONE, ASSISTANT):
                here.append(("", 0, end))
            if sign is not None:
                here.append(("D", DELETE, 4 * (done + 1) + last))
                extra = TRUNCATED if sign.isupper() else 0
                if sign != MUST_GO and sign.lower() == role[0]:
                    here.append(("K", KEEP + extra, 4 * (done + 1) + state))
                elif sign != MUST_GO:
                    here.append(("R", REROLE + extra, 4 * (done + 1) + state))
                if sign.lower() == "s" and last == NONE:
                    here.append(("K", KEEP + extra, 4 * (done + 1) + SYSTEM))
            arcs.append(here)
    return arcs


def _auction(arcs: list[list[Arc]], prices: list[int], start: int) -> None:
    """Raise ``prices`` until a path of tight arcs leads from ``start`` to the destination."""
    path = [start]
    while path[-1] != len(arcs):
        node = path[-1]
        asked, chosen = min((cost + prices[after], after) for _, cost, after in arcs[node])
        if prices[node] == asked:
            path.append(chosen)
        else:
            prices[node] = asked
            if len(path) > 1:
                path.pop()


def _trace(arcs: list[list[Arc]], prices: list[int], start: int) -> tuple[str, int, int]:
    """Edits and cost of the alphabetically first path of tight arcs, and the last node of it before the destination."""
    path: list[tuple[int, str, int]] = []
    node, closed = start, set()
    while node != len(arcs):
        tight = [arc for arc in arcs[node] if prices[node] == arc[1] + prices[arc[2]] and arc[2] not in closed]
        if tight:
            edit, cost, after = min(tight)
            path.append((node, edit, cost if edit else 0))
            node = after
        else:
            closed.add(node)
            node = path.pop()[0]
    return "".join(edit for _, edit, _ in path), sum(cost for *_, cost in path), path[-1][0]


@functools.lru_cache(maxsize=50_000)
def cheapest_edits(signs: str) -> tuple[str, int]:
    """The edits that repair turns with these signs, the alphabetically first of the cheapest, and their cost."""
    blocks = [signs[k : k + BLOCK_TURNS] for k in range(0, len(signs), BLOCK_TURNS)] or [""]
    exits: list[tuple[int, ...] | None] = [None]
    for block in reversed(blocks[1:]):
        arcs = _arcs(block, exits[-1])
        prices = [0] * (len(arcs) + 1)
        for last in range(4):
            _auction(arcs, prices, last)
        # Only differences matter; without what all ways share, prices stay small.
        exits.append(tuple(price - min(prices[:4]) for price in prices[:4]))
    edits, total, last = [], 0, NONE
    for block in blocks:
        arcs = _arcs(block, exits.pop())
        prices = [0] * (len(arcs) + 1)
        _auction(arcs, prices, last)
        found, cost, node = _trace(arcs, prices, last)
        edits.append(found)
        total += cost
        last = node % 4
    return "".join(edits), total


def edited(turns: Iterable[tuple[str, str]], edits: str) -> Iterator[tuple[str, str]]:
    """(role, text) of the turns after the edits."""
    last, rest = NONE, iter(turns)
    for edit in edits:
        role, state = _DUE[last]
        if edit == "I":
            yield role, ""
        else:
            own, text = next(rest)
            if edit == "D":
                continue
            if edit == "K":
                role, state = own, SYSTEM if own.startswith("s") else state
            yield role, text
        last = state
    for _ in rest:
        raise ValueError("edits do not cover all turns")


Rows = Iterator[tuple[str | None, Iterator[dict]]]


def _rows(batches: Iterator[pa.RecordBatch]) -> Rows:
    """The rows of one conversation after another, as they arrive; the leading row of each is its first."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return groupby(rows, key=lambda row: row["conv"])


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_PLAN = pa.schema([("conv", pa.string()), *[(name, pa.int64()) for name in _COUNTS], ("audit", pa.string())])
_TURN = pa.schema([("conv", pa.string()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
_REPORT = _PLAN.append(pa.field("repaired_sha256", pa.string()))


def _mapped(rows: DataFrame, function: Callable[..., Iterator[tuple]], result: pa.Schema) -> DataFrame:
    """Apply a function of sorted rows that yields the values of one result row after another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for values in function(_rows(batches)):
            held.append(dict(zip(result.names, values, strict=True)))
            size += len(values[-1])
            if len(held) == 1000 or size > 1 << 20:
                yield pa.RecordBatch.from_pylist(held, result)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, result)

    columns = ", ".join(f"{field.name} {'long' if field.type == pa.int64() else 'string'}" for field in result)
    return rows.transform(map_batches, run, columns)


_LEGAL = {"su", "ua", "au"}


def _plan(conversations: Rows) -> Iterator[tuple]:
    for conv, rows in conversations:
        next(rows)
        signs, faults, illegal, before = [], {"blank": 0, "duplicate": 0, "truncated": 0}, 0, None
        first = latest = None
        numbers = 0
        for row in rows:
            signs.append(row["sign"])
            if row["fault"]:
                faults[row["fault"]] += 1
            illegal += before is not None and before + row["initial"] not in _LEGAL
            before = row["initial"]
            if row["turn"] is not None and row["turn"] != latest:
                first = row["turn"] if first is None else first
                latest = row["turn"]
                numbers += 1
        audit, cost = cheapest_edits("".join(signs))
        gaps = 0 if first is None else latest - first + 1 - numbers
        yield conv, gaps, *faults.values(), illegal, cost, audit


def _repaired(conversations: Rows) -> Iterator[tuple]:
    for conv, rows in conversations:
        audit = next(rows)["audit"]
        for place, (role, text) in enumerate(edited(((row["role"], row["text"]) for row in rows), audit)):
            yield conv, place, role, text


def _digest(conversations: Rows) -> Iterator[tuple]:
    for _, rows in conversations:
        lead = next(rows)
        digest, parted = hashlib.sha256(), b""
        for role, text in edited(((row["role"], row["text"]) for row in rows), lead["audit"]):
            digest.update(parted + f"{role}:{text}".encode())
            parted = b"\n"
        yield *[lead[name] for name in _PLAN.names], digest.hexdigest()


class ConversationRepair:
    """The repair of ``turns`` (conv_id, turn, role, text), of every conversation that ``conversations`` names.

    A null role or text is one space, so such a text is blank. Turns are read in
    the order of ``turn``, null first; those that share a number, in the order of
    role and text. Only a role's initial counts: s, u, a, or any other. Rows with a
    null conv_id are one conversation. A conversation without turns
    needs no edits, and an empty table gives empty results. Other columns are
    left out.
    """

    def __init__(self, turns: DataFrame, conversations: DataFrame | None = None):
        self._key = turns.schema["conv_id"].dataType
        space = F.lit(" ")
        self._turns = turns.select(
            F.col("conv_id").cast("string").alias("conv"),
            F.lit(1).alias("kind"),
            F.col("turn").cast("long").alias("turn"),
            F.coalesce(F.col("role").cast("string"), space).alias("role"),
            F.coalesce(F.col("text").cast("string"), space).alias("text"),
        )
        named = (turns if conversations is None else conversations).select(F.col("conv_id").cast("string").alias("conv")).distinct()
        self._lead = named.withColumn("kind", F.lit(0))

    @staticmethod
    def _in_order(rows: DataFrame, lead: DataFrame) -> DataFrame:
        together = rows.unionByName(lead, allowMissingColumns=True).repartition("conv")
        return together.sortWithinPartitions("conv", "kind", "turn", "role", "text")

    def _signed(self) -> DataFrame:
        """The sorted turns with their fault and sign, without their texts."""
        text = F.rtrim("text", F.lit(WHITE_SPACE))
        seen = F.row_number().over(Window.partitionBy("conv", "kind", "role", "text").orderBy("turn")) > 1
        initial = F.left("role", F.lit(1))
        fault = F.when(text == "", "blank").when(F.col("seen"), "duplicate").when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated")
        role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
        sign = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
        rows = self._turns.unionByName(self._lead, allowMissingColumns=True).repartition("conv").withColumn("seen", seen)
        ordered = rows.sortWithinPartitions("conv", "kind", "turn", "role", "text")
        return ordered.withColumn("fault", fault).select("conv", "turn", initial.alias("initial"), "fault", sign.alias("sign"))

    def plan(self) -> DataFrame:
        """For each conversation: its faults, the cheapest edits (``audit``) and their cost.

        ``gaps`` counts turn numbers that are missing between the first and the last,
        ``illegal`` neighbours whose roles cannot follow each other. ``blank``,
        ``duplicate`` and ``truncated`` count turns by their first fault.
        """
        return _mapped(self._signed(), _plan, _PLAN)

    def _with_plan(self) -> DataFrame:
        return self._in_order(self._turns, self.plan().withColumn("kind", F.lit(0)))

    def turns(self) -> DataFrame:
        """The repaired conversations: conv_id, place (from 0), role and text."""
        repaired = _mapped(self._with_plan(), _repaired, _TURN)
        return repaired.select(F.col("conv").cast(self._key).alias("conv_id"), "place", "role", "text")

    def report(self) -> DataFrame:
        """:meth:`plan` with ``repaired_sha256``, the hash of the repaired lines ``role:text``."""
        found = _mapped(self._with_plan(), _digest, _REPORT)
        return found.withColumn("conv", F.col("conv").cast(self._key)).withColumnRenamed("conv", "conv_id")
