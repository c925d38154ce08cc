"""Repairs the structure of conversations with the fewest and mildest edits.

A repaired conversation holds at most one opening system turn and then pairs of a user and an assistant
turn. A turn can be kept, given the role that is due, or deleted, and an empty turn can be inserted. Turns
without text and repeats of an earlier turn (same role and text) must go; a turn that doesn't end in '.',
'!' or '?' costs extra if it stays.

The edits are a shortest path through a lattice of places between turns and what the repaired part ends
with. An auction finds it: a path grows from its start along the arc of least cost plus price, and where
no arc is worth the price of its last place, that price rises and the path shrinks by one step. Prices
never exceed the true cost to the end and equal it along a finished path. Arcs without slack are then
followed by their letters, smallest first; the auction goes on from each place tried, so that only truly
cheapest edits remain. Long conversations are solved in chunks from the end, each with the prices that
the next one left.

Conversations are sorted streams, never held as a whole: what is kept of a turn is one byte for the plan.
Null roles and texts count as one space, null turns come first, and turns with one number are ordered by
role and text digest. A role that is neither system, user nor assistant by its first letter, or is empty,
can't be kept. An empty table gives no conversations.
"""

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

BLANKS = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
# What the repaired part ends with, and the state after the turn that is due next.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
# Edits that remain after the last turn, and their costs.
CLOSING = ("", "II", "I", "")
CLOSING_COSTS = tuple(INSERT * len(x) for x in CLOSING)
# A turn as one number: its fault, plus four times the state that its role leads to (0: none).
SOUND, BLANK, DUPLICATE, CUT = range(4)
LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
CHUNK = 64


class Lattice:
    """The edits of some neighbouring turns, given what each state costs after them."""

    def __init__(self, turns: bytes, after: tuple[int, ...]):
        self.turns, self.end = turns, 4 * len(turns)
        self.price = [0] * self.end + list(after)

    def arcs(self, node: int) -> list[tuple[str, int, int]]:
        """(letter, cost, next node), letters ascending."""
        state, due = node % 4, DUE[node % 4]
        role, fault = divmod(self.turns[node // 4], 4)
        out = [("D", DELETE, node + 4), ("I", INSERT, node - state + due)]
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED if fault == CUT else 0
            if role == due or role == SYSTEM and state == START:
                out.append(("K", KEEP + extra, node - state + 4 + role))
            out.append(("R", REROLE + extra, node - state + 4 + due))
        return out

    def cost_from(self, start: int) -> int:
        """The least cost from a node to the end, by auction from the prices reached so far."""
        path, price = [start], self.price
        while path[-1] < self.end:
            node = path[-1]
            least, following = min((cost + price[to], to) for _, cost, to in self.arcs(node))
            if price[node] < least:
                price[node] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(following)
        return price[start]

    def trace(self, state: int) -> tuple[str, int]:
        """The letters of the cheapest edits from a state, least in ASCII, and the state that they end in."""
        node, letters = state, []
        left = self.cost_from(node)
        while node < self.end:
            for letter, cost, to in self.arcs(node):
                if cost + self.price[to] == left and cost + self.cost_from(to) == left:
                    letters.append(letter)
                    node, left = to, left - cost
                    break
        return "".join(letters), node % 4


@lru_cache(maxsize=1 << 16)
def _costs_before(turns: bytes, after: tuple[int, ...]) -> tuple[int, ...]:
    lattice = Lattice(turns, after)
    return tuple(lattice.cost_from(state) for state in range(4))


@lru_cache(maxsize=1 << 16)
def _traced(turns: bytes, after: tuple[int, ...], state: int) -> tuple[str, int]:
    return Lattice(turns, after).trace(state)


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The cost of repairing a conversation, and its edits as letters: keep, rerole, delete, insert."""
    chunks = [turns[i:i + CHUNK] for i in range(0, len(turns), CHUNK)]
    # Only differences between prices matter to a chunk, so that like chunks are solved once.
    base, prices = 0, [CLOSING_COSTS]
    for chunk in reversed(chunks):
        before = _costs_before(chunk, prices[-1])
        base += min(before)
        prices.append(tuple(x - min(before) for x in before))
    cost, state, letters = base + prices[-1][START], START, []
    for chunk, after in zip(chunks, reversed(prices[:-1])):
        part, state = _traced(chunk, after, state)
        letters.append(part)
    return cost, "".join(letters) + CLOSING[state]


def _named(turns: DataFrame) -> DataFrame:
    """Turns with their order within a conversation: turn, role, digest of the text."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"), F.unhex(F.md5(text)).alias("digest"))


PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation of `turns` (conv_id, turn, role, text): its faults, the cost and the edits.

    `gaps` counts missing turn numbers, `illegal` neighbouring roles that may not follow each other.
    """
    end = F.rtrim("text", F.lit(BLANKS))
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn"))
    fault = F.when(end == "", BLANK).when(F.col("nth") > 1, DUPLICATE).when(~F.right(end, F.lit(1)).isin(".", "!", "?"), CUT).otherwise(SOUND)
    first = F.substring("role", 1, 1)
    role = F.when(first == "s", SYSTEM).when(first == "u", USER).when(first == "a", ASSISTANT).otherwise(0)
    # Only the last character of a text is needed to judge it.
    told = _named(turns).withColumn("text", F.right(end, F.lit(1))).withColumn("nth", nth)
    coded = told.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "digest", "nth", (fault + 4 * role).alias("code"))

    def plan(batches):
        done, current, codes, numbers, last = [], None, None, None, None

        def row():
            faults = [code % 4 for code in codes]
            roles = [code // 4 for code in codes]
            cost, audit = cheapest_edits(bytes(codes))
            gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
            return (current, gaps, *map(faults.count, (BLANK, DUPLICATE, CUT)), sum(x not in LEGAL for x in zip(roles, roles[1:])), cost, audit)

        def table():
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i < 7 else pa.string()) for i, c in enumerate(zip(*done))],
                                              names=[x.split()[0] for x in PLAN.split(", ")])

        for batch in batches:
            for conv_id, turn, code in zip(*(c.to_pylist() for c in batch.columns)):
                if codes is None or conv_id != current:
                    if codes is not None:
                        done.append(row())
                    current, codes, numbers = conv_id, bytearray(), None
                codes.append(code)
                if turn is not None:
                    # Smallest, greatest and number of different turns; they come in order.
                    numbers = (numbers[0], turn, numbers[2] + (turn != numbers[1])) if numbers else (turn, turn, 1)
            if done:
                yield table()
                done.clear()
        if codes is not None:
            done.append(row())
            yield table()

    ordered = coded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", "nth")
    return ordered.select("conv_id", "turn", "code").mapInArrow(plan, PLAN)


def _edited(turns: DataFrame, plans: DataFrame, work, schema: str) -> DataFrame:
    """Runs `work` on the sorted stream (conv_id, audit, role, text) in which each plan comes before its turns."""
    none = lambda kind: F.lit(None).cast(kind)
    heads = plans.select("conv_id", none("long").alias("turn"), none("string").alias("role"), none("string").alias("text"), none("binary").alias("digest"), "audit")
    stream = _named(turns).withColumn("turn", F.col("turn").cast("long")).withColumn("audit", none("string")).unionByName(heads)
    ordered = stream.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest")
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(work, schema)


def _repaired(batches):
    """Yields (conv_id, None, None) before each conversation and (conv_id, role, text) for its repaired turns."""
    current, letters, state = None, None, START

    def inserted():
        nonlocal state
        state = DUE[state]
        return current, ROLE[state], ""

    for batch in batches:
        for conv_id, audit, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if audit is not None:
                if letters is not None:
                    yield from (inserted() for _ in letters)
                current, letters, state = conv_id, iter(audit), START
                yield conv_id, None, None
                continue
            while (letter := next(letters)) == "I":
                yield inserted()
            if letter == "K":
                state = SYSTEM if role[0] == "s" else DUE[state]
                yield conv_id, role, text
            elif letter == "R":
                state = DUE[state]
                yield conv_id, ROLE[state], text
    if letters is not None:
        yield from (inserted() for _ in letters)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations as rows (conv_id, turn, role, text), turns numbered from 0."""
    def work(batches):
        rows, turn = [], 0
        table = lambda: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string()))], names=["conv_id", "turn", "role", "text"])
        for conv_id, role, text in _repaired(batches):
            if role is None:
                turn = 0
                continue
            rows.append((conv_id, turn, role, text))
            turn += 1
            if len(rows) == 1024:
                yield table()
                rows.clear()
        if rows:
            yield table()

    return _edited(turns, plans, work, "conv_id long, turn long, role string, text string")


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each repaired conversation, written as lines of `role:text`."""
    def work(batches):
        rows, current, held = [], None, None
        table = lambda: pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], names=["conv_id", "sha256"])
        for conv_id, role, text in _repaired(batches):
            if role is None:
                if held is not None:
                    rows.append((current, held.hexdigest()))
                if len(rows) >= 1024:
                    yield table()
                    rows = []
                current, held, gap = conv_id, hashlib.sha256(), ""
                continue
            held.update(f"{gap}{role}:{text}".encode("utf-8", "replace"))
            gap = "\n"
        if held is not None:
            rows.append((current, held.hexdigest()))
            yield table()

    return _edited(turns, plans, work, "conv_id long, sha256 string")
