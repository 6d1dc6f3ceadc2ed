"""Conversation repairs against all repairs tried one by one.  All turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

from ledgerflow.llm.conversations import Turn, apply_audit, best_audit, describe, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def cheapest(turns, most_inserts=3):
    """Least (cost, audit) over every choice of edits and up to three inserted turns in a gap."""
    best = (10**9, "")
    gaps = ["".join(g) for n in range(most_inserts + 1) for g in itertools.product("ua", repeat=n)]
    options = []
    for turn in turns:
        stay = 1 if turn.cut_off else 0
        options.append([(3, "D", "")] + ([] if turn.must_go else [(2 + stay, "R", "u"), (2 + stay, "R", "a")] + (
            [(stay, "K", turn.initial)] if turn.initial else [])))

    def go(at, cost, audit, roles):
        nonlocal best
        if cost > best[0]:
            return
        for gap in gaps:
            paid, now, said = cost + 2 * len(gap), audit + "I" * len(gap), roles + gap
            if paid > best[0]:
                break
            if at == len(turns):
                if SOUND.fullmatch(said):
                    best = min(best, (paid, now))
            else:
                for price, edit, role in options[at]:
                    go(at + 1, paid + price, now + edit, said + role)

    go(0, 0, "", "")
    return best


def cost_of(turns, audit):
    price = {"K": 0, "R": 2, "D": 3, "I": 2}
    edits = audit.replace("I", "")
    return sum(map(price.get, audit)) + sum(t.cut_off and e != "D" for t, e in zip(turns, edits))


def test_best_repair_and_least_audit():
    rng = random.Random(1)
    for _ in range(250):
        turns = [Turn(rng.choice(["s", "u", "u", "a", "a", ""]), *rng.choice([(False, False)] * 3 + [(True, False), (False, True)]))
                 for _ in range(rng.randrange(0, 5))]
        audit = best_audit(turns)
        assert (cost_of(turns, audit), audit) == cheapest(turns), turns


def test_long_conversations_match_a_full_table():
    """Keeping every state's best (cost, audit) at each turn gives the same repair."""
    from ledgerflow.llm.conversations import _edits

    rng = random.Random(2)
    for n in (1, 2, 37, 400):
        turns = [Turn(rng.choice("suuuaaa"), rng.random() < 0.1, False) for _ in range(n)]
        table = {0: (0, "")}
        for turn in turns:
            step = {}
            for state, (cost, audit) in table.items():
                for to, price, edit in _edits(turn)[state]:
                    step[to] = min(step.get(to, (10**9, "")), (cost + price, audit + edit))
            table = step
        ends = [(cost + 2 * more, audit + "I" * more) for state, more in ((0, 0), (1, 2), (2, 1), (3, 0)) if state in table
                for cost, audit in [table[state]]]
        assert best_audit(turns) == min(ends)[1]


def test_faults_and_repaired_turns():
    rows = [(1, "system", "Be kind."), (2, "user", "Hi?"), (2, "user", "Hi?"), (4, "user", " \t"), (5, "assistant", "Hello"), (9, "user", "Bye.")]
    found = describe(rows)
    assert [found[k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal")] == [4, 1, 1, 1, 2]
    assert found["audit"] == "KKDDKKI" and found["cost"] == 3 + 3 + 1 + 2
    assert [t["role"] for t in found["repaired"]] == ["system", "user", "assistant", "user", "assistant"]
    assert apply_audit([("user", "a."), ("user", "b.")], "KR") == [("user", "a."), ("assistant", "b.")]


def test_conversations_in_spark(spark):
    schema = "conv_id long, turn long, role string, text string, real string"
    rows = [(1, 2, "assistant", "Yes.", "x"), (1, 1, "user", "Well?", "x"), (2, None, None, None, None), (None, 1, "user", "Hm.", "x")]
    turns = spark.createDataFrame(rows, schema)
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,)], "conv_id long")
    found = {r.conv_id: r for r in repair_conversations(turns, ids).collect()}
    assert {k: r.audit for k, r in found.items()} == {1: "KK", 2: "D", 3: "", None: "KI"}
    assert found[3].cost == 0 and found[3].repaired == []
    assert repair_conversations(turns.limit(0)).count() == 0
    plain = repair_conversations(turns).where("conv_id = 1").first()
    assert [t.text for t in plain.repaired] == ["Well?", "Yes."]
