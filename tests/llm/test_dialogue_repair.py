"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

import hashlib
import random
import re

from shiftwise.llm.dialogue_repair import Repair, audit_conversations, repair_conversations

LEGAL = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string"


def facts(rows):
    """Of each turn: its role, whether it must go, whether it is cut off."""
    out, met = [], set()
    for role, text in rows:
        end = text.strip(" \t\n\v\f\r")[-1:]
        out.append((role, not end or (role, text) in met, end not in ".!?"))
        met.add((role, text))
    return out


def cheapest(turns):
    """Every way to edit the turns that costs no more than deleting them all."""
    most, best = 2 * len(turns), None

    def go(i, cost, edits, roles):
        nonlocal best
        if cost > most:
            return
        if i == len(turns) and LEGAL.fullmatch(roles):
            best = min(best or (cost, edits), (cost, edits))
        for role in "ua":
            go(i, cost + 5, edits + "I", roles + role)
        if i < len(turns):
            role, must_go, cut = turns[i]
            go(i + 1, cost + 2, edits + "D", roles)
            if not must_go:
                go(i + 1, cost + 5 * cut, edits + "K", roles + role[0])
                for new in "ua":
                    go(i + 1, cost + 1 + 5 * cut, edits + "R", roles + new)

    go(0, 0, "", "")
    return best


def conversation(rng, length):
    texts = ["Yes.", "No!", "Why?", "cut", "", " \n", "So it is.", "Go on.", "Fine."]
    return [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), rng.choice(texts))
            for _ in range(length)]


def test_audit_is_the_cheapest_and_sorts_first(spark):
    rng = random.Random(5)
    talks = {i: conversation(rng, i % 6) for i in range(240)}
    rows = [(i, turn, *row) for i, talk in talks.items() for turn, row in enumerate(talk)]
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    got = {r.conv_id: r for r in audit_conversations(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert got.keys() == talks.keys()
    for i, talk in talks.items():
        assert (got[i].cost, got[i].audit) == cheapest(facts(talk)), talk
        pairs = [a[0][0] + b[0][0] for a, b in zip(talk, talk[1:])]
        assert got[i].illegal == sum(p not in ("su", "ua", "au") for p in pairs)
    repaired = {i: [] for i in talks}
    for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "position").collect():
        repaired[r.conv_id].append(f"{r.role}:{r.text}")
    for i, lines in repaired.items():
        assert LEGAL.fullmatch("".join(line[0] for line in lines))
        assert got[i].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def plain_search(turns):
    """The same search with whole strings of edits."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    def inserted(best):
        for state, role in (("", "u"), ("s", "u"), ("a", "u"), ("u", "a")):
            if state in best:
                way = best[state][0] + 5, best[state][1] + "I"
                best[role] = min(best.get(role, way), way)
        return best

    best = inserted({"": (0, "")})
    for role, must_go, cut in turns:
        ways = []
        for state, (cost, edits) in best.items():
            ways.append((state, (cost + 2, edits + "D")))
            if not must_go:
                if role[0] in follows[state]:
                    ways.append((role[0], (cost + 5 * cut, edits + "K")))
                ways.append((follows[state][-1], (cost + 1 + 5 * cut, edits + "R")))
        best = {}
        for state, way in ways:
            best[state] = min(best.get(state, way), way)
        best = inserted(best)
    return min(best[""], best["a"])


def test_long_conversations():
    rng = random.Random(6)
    for kind in (["user"], ["user", "assistant"], ["system", "user", "assistant", "tool"]):
        turns = [(rng.choice(kind), rng.random() < 0.2, rng.random() < 0.3) for _ in range(3000)]
        repair = Repair()
        for role, must_go, cut in turns:
            repair.add(role, "", must_go, cut)
        assert repair.finish()[:2] == plain_search(turns)


def test_faults_nulls_repeats_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 1, "user", "Hello."), (1, 4, "user", "Hi!"),
            (2, None, None, None), (2, None, "user", "What is\nit?"), (3, 7, "user", ""), (None, 3, "user", "Who?"),
            (None, 5, "assistant", "Me. \n")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", audit string")
    got = {r.conv_id: r for r in audit_conversations(turns).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 0, 1, 0, 2)
    assert (one.cost, one.audit) == (3, "KKDR")
    assert one.repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hello.\nassistant:Hi!").hexdigest()
    assert (got[2].gaps, got[2].blank, got[2].cost, got[2].audit) == (0, 1, 4, "DD")
    assert (got[3].audit, got[3].repaired_sha256) == ("D", hashlib.sha256().hexdigest())
    assert (got[None].gaps, got[None].cost, got[None].audit) == (1, 0, "KK")
    repaired = sorted((r.conv_id or 0, r.position, r.role, r.text) for r in repair_conversations(turns).collect())
    assert repaired == [(0, 0, "user", "Who?"), (0, 1, "assistant", "Me. \n"), (1, 0, "system", "Be kind."),
                        (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!")]
    assert audit_conversations(turns.limit(0)).collect() == []
