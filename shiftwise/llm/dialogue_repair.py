"""Repair the turn structure of conversations at the least cost.

A repaired conversation may open with a system turn, and then has user and
assistant turns in pairs, or it is empty. Each turn is kept, given another role
or deleted, and empty turns can be inserted. A shortest-path search over the
turns finds the cheapest edits; of equally cheap ones it takes those whose
letters sort first.

The search holds one list of edits for each state of the repaired text. The
lists share their beginnings as nodes of a tree. Two lists are compared by
looking for the place where they part, by leaps to ancestors and hashes of
what leads there. What all lists agree on becomes a plain string. Each list has
a running digest of the text that it gives, so no text is kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits, whose initials are D, I, K and R; a truncated turn that stays adds to its edit.
DELETE, INSERT, KEEP, CHANGE_ROLE, TRUNCATED = 2, 5, 0, 1, 5

#: States of the repaired text: nothing yet, or the last turn's role.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {EMPTY: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}

WHITE_SPACE = " \t\n\v\f\r"
#: Turns after which the search looks for edits that are settled.
SETTLE_EVERY = 64
COUNTS = [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
STRINGS = [("audit", pa.string()), ("repaired_sha256", pa.string())]
_BASE, _MODULUS = 1_000_003, (1 << 61) - 1


class Node:
    """The last of a string of edits; it shares those before it with other strings."""

    __slots__ = ("before", "leap", "depth", "hash", "edit")

    def __init__(self, before: Node | None, edit: str):
        self.before, self.edit = before or self, edit
        if before is None:
            self.leap, self.depth, self.hash = self, 0, 0
            return
        self.depth, self.hash = before.depth + 1, (before.hash * _BASE + ord(edit)) % _MODULUS
        # Leaps double in length whenever two of the same length meet, so any ancestor is a few leaps away.
        leap = before.leap
        self.leap = leap.leap if before.depth - leap.depth == leap.depth - leap.leap.depth else before

    def up_to(self, depth: int) -> Node:
        node = self
        while node.depth > depth:
            node = node.leap if node.leap.depth >= depth else node.before
        return node

    def edits(self, after: int = 0) -> str:
        """The string's edits from the depth `after` on."""
        out, node = [], self
        while node.depth > after:
            out.append(node.edit)
            node = node.before
        return "".join(reversed(out))


def comes_first(a: Node, b: Node) -> bool:
    """Whether the string of `a` sorts before that of `b`."""
    shared = min(a.depth, b.depth)
    x, y = a.up_to(shared), b.up_to(shared)
    if x.hash == y.hash:
        above = x, y
    else:
        while x.before.hash != y.before.hash:
            x, y = (x.leap, y.leap) if x.leap.hash != y.leap.hash else (x.before, y.before)
        above = x.before, y.before
    if above[0] is not above[1] and above[0].edits() != above[1].edits():  # strings may differ though their hashes don't
        return above[0].edits() < above[1].edits()
    return x.edit < y.edit if x.hash != y.hash else a.depth < b.depth


def meeting(nodes: list[Node]) -> Node:
    """The last node that all of these strings share."""
    nodes = [n.up_to(min(n.depth for n in nodes)) for n in nodes]
    while any(n is not nodes[0] for n in nodes):
        leaps = [n.leap for n in nodes]
        nodes = leaps if any(n is not leaps[0] for n in leaps) else [n.before for n in nodes]
    return nodes[0]


class Way(NamedTuple):
    """The best edits that lead to a state, and the digest of the text that they give (none: no text)."""

    cost: int
    node: Node
    digest: object | None

    def write(self, role: str, text: str) -> Way:
        digest = self.digest.copy() if self.digest else hashlib.sha256()
        digest.update(f"{chr(10) if self.digest else ''}{role}:{text}".encode())
        return self._replace(digest=digest)


class Repair:
    """The cheapest repair of one conversation, turn by turn."""

    def __init__(self):
        self.settled: list[str] = []
        self.turns = 0
        self.best = self.with_inserts({EMPTY: Way(0, Node(None, ""), None)})

    @staticmethod
    def offer(offers: dict, state: int, cost: int, way: Way, edit: str) -> None:
        """Remember the cheapest way to a state; on a tie, the one whose edits sort first."""
        known = offers.get(state)
        if known is None or cost < known[0] or cost == known[0] and comes_first(
                Node(way.node, edit), Node(known[1].node, known[2])):
            offers[state] = cost, way, edit

    def with_inserts(self, best: dict[int, Way]) -> dict[int, Way]:
        """Also the states that inserted turns lead to, first a user's and then an assistant's."""
        for to, origins in ((USER, (EMPTY, SYSTEM, ASSISTANT)), (ASSISTANT, (USER,))):
            for way in [best[state] for state in origins if state in best]:
                new, known = Way(way.cost + INSERT, Node(way.node, "I"), way.digest), best.get(to)
                if known is None or new.cost < known.cost or new.cost == known.cost and comes_first(new.node, known.node):
                    best[to] = new.write(ROLES[to], "")
        return best

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        offers: dict = {}
        stays = TRUNCATED if truncated else 0
        for state, way in self.best.items():
            self.offer(offers, state, way.cost + DELETE, way, "D")
            if not must_go:
                kept = FOLLOWS[state].get(role[:1])
                if kept is not None:
                    self.offer(offers, kept, way.cost + KEEP + stays, way, "K")
                self.offer(offers, NEXT[state], way.cost + CHANGE_ROLE + stays, way, "R")
        best = {}
        for state, (cost, way, edit) in offers.items():
            new = Way(cost, Node(way.node, edit), way.digest)
            best[state] = new if edit == "D" else new.write(role if edit == "K" else ROLES[state], text)
        best = self.with_inserts(best)
        # Whatever follows an empty text or a system turn can follow an assistant's too, if a system turn is deleted first.
        done = best[ASSISTANT].cost
        for state, spare in ((EMPTY, DELETE), (SYSTEM, 0)):
            if state in best and best[state].cost > done + spare:
                del best[state]
        self.best, self.turns = best, self.turns + 1
        if self.turns % SETTLE_EVERY == 0:
            self.settle()

    def settle(self) -> None:
        """Replace the edits that all ways share by a string, once they make up half of the edits."""
        shared = meeting([way.node for way in self.best.values()])
        if 2 * shared.depth < max(way.node.depth for way in self.best.values()):
            return
        self.settled.append(shared.edits())
        known: dict = {}
        root = Node(None, "")
        for state, way in self.best.items():
            node = root
            for edit in way.node.edits(shared.depth):
                at = id(node), edit
                if at not in known:
                    known[at] = Node(node, edit)
                node = known[at]
            self.best[state] = way._replace(node=node)

    def finish(self) -> tuple[int, str, str]:
        """The least cost, the edits' initials and the digest of the repaired text."""
        way, other = self.best[ASSISTANT], self.best.get(EMPTY)
        if other and (other.cost < way.cost or other.cost == way.cost and comes_first(other.node, way.node)):
            way = other
        return way.cost, "".join([*self.settled, way.node.edits()]), (way.digest or hashlib.sha256()).hexdigest()


class Conversation:
    """Counts of one conversation's faults, and its repair."""

    def __init__(self, conv_id):
        self.conv_id, self.repair, self.met = conv_id, Repair(), set()
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.low = self.high = self.before = None
        self.numbers = 0

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.high:  # turns come in ascending order
            self.low, self.high, self.numbers = turn if self.low is None else self.low, turn, self.numbers + 1
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.before = role[:1]
        end = text.rstrip(WHITE_SPACE)[-1:]
        name = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = "blank" if not end else "duplicate" if name in self.met else "truncated" if end not in ".!?" else ""
        self.met.add(name)
        if fault:
            self.counts[fault] += 1
        self.repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")

    def finish(self) -> dict:
        cost, audit, digest = self.repair.finish()
        gaps = self.high - self.low + 1 - self.numbers if self.numbers else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "cost": cost, "audit": audit,
                "repaired_sha256": digest}


ORDER = ["turn", "role", "text"]


def _readable(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and the cheapest edits that repair it.

    `turns` has `conv_id`, `turn`, `role` and `text`, and is read by turn
    (nulls first), then by role and text. A null role or text counts as one
    space. Returns per conversation:

    - `gaps`: numbers missing between the first and the last turn;
    - `blank`, `duplicate`, `truncated`: turns without text, with the role and
      text of an earlier one, or whose text doesn't end in `.`, `!` or `?`
      (only the first fault of a turn counts);
    - `illegal`: neighbours whose roles shouldn't follow each other;
    - `cost` and `audit`: the edits, as K (keep), R (change the role to user or
      assistant), D (delete; blank and duplicate turns must go) and I (insert
      an empty turn of user or assistant);
    - `repaired_sha256`: of the repaired turns as `role:text`, one a line.

    `conversations` may name more `conv_id`s, which get zeros and an empty
    audit if they have no turns. Conversations without an id count as one.
    Other columns are ignored; an empty table gives no rows. One task reads a
    conversation from start to end. It keeps no texts, but some hundred bytes for
    each turn of the conversation that it reads.
    """
    columns = ", ".join([*(f"{name} long" for name, _ in COUNTS), *(f"{name} string" for name, _ in STRINGS)])
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {columns}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = kind = None
        for batch in batches:
            done, kind = [], batch.schema.field("conv_id").type
            for conv_id, *turn in zip(*(batch[name].to_pylist() for name in ("conv_id", *ORDER))):
                if now is None or conv_id != now.conv_id:
                    done += [now.finish()] if now else []
                    now = Conversation(conv_id)
                now.add(*turn)
            yield pa.RecordBatch.from_pylist(done, pa.schema([("conv_id", kind), *COUNTS, *STRINGS]))
        if now:
            yield pa.RecordBatch.from_pylist([now.finish()], pa.schema([("conv_id", kind), *COUNTS, *STRINGS]))

    audits = (_readable(turns).repartition("conv_id").sortWithinPartitions("conv_id", *ORDER).mapInArrow(run, schema))
    if conversations is None:
        return audits
    names = conversations.select(F.col("conv_id").alias("_id")).distinct()
    filled = names.join(audits, F.col("_id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
    return (filled.withColumnRenamed("_id", "conv_id")
            .fillna(0, [name for name, _ in COUNTS])
            .fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns that `audit_conversations` describes: `conv_id`, `position` (from 0), `role` and `text`.

    The same rules hold for nulls, repeats and empty tables. A conversation
    whose turns are all deleted gives no rows.
    """
    edits = F.regexp_extract_all("audit", F.lit("I*[DKR]|I+$"), 0)
    steps = audit_conversations(turns).select(F.col("conv_id").alias("id"), F.posexplode(edits).alias("nth", "edits"))
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*ORDER)) - 1
    same = F.col("id").eqNullSafe(F.col("conv_id")) & (F.col("nth") == F.col("number"))
    written = steps.join(_readable(turns).withColumn("number", number), same, "left").select(
        "id", "nth", "role", "text", F.posexplode(F.split(F.regexp_replace("edits", "D", ""), "")).alias("part", "edit")
    ).where("edit <> ''")
    in_order = Window.partitionBy("id").orderBy("nth", "part")
    kept = F.col("edit") == "K"
    opening = F.first(kept & F.col("role").startswith("s")).over(in_order).cast("int")
    return (written.withColumn("position", F.row_number().over(in_order) - 1).withColumn("opening", opening)
            .select(F.col("id").alias("conv_id"), F.col("position").cast("long"),
                    F.when(kept, F.col("role")).when((F.col("position") - F.col("opening")) % 2 == 0, "user")
                    .otherwise("assistant").alias("role"), F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text")))
