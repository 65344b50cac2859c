"""Repaired conversations compared with every possible series of edits. All turns are made up."""

import random
import re
from hashlib import sha256
from itertools import product

from prosopo.llm import conversations
from prosopo.llm.conversations import repair_turns, summarize_repairs

PRICE = {"K": 0, "R": 1, "D": 2, "I": 5}
ROLE = {"s": "system", "u": "user", "a": "assistant"}


def cheapest(turns):
    """(cost, audit, digest) by trying everything: each edit of each turn, and up to two turns put in at each place."""
    seen, faults = set(), []
    for _, role, text in turns:
        last = text.rstrip(" \t\n\x0b\f\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
        seen.add((role, text))
    best = None
    legal = re.compile("(s?(ua)+)?")
    added = ["", "u", "a", "ua", "au"]
    for edits in product(*[["D"] if f in ("blank", "duplicate") else ["K", "D", "Ru", "Ra"] for f in faults]):
        for put in product(added, repeat=len(turns) + 1):
            roles, audit, lines, cost = put[0], "I" * len(put[0]), [f"{ROLE[r]}:" for r in put[0]], 5 * len(put[0])
            for (_, role, text), fault, edit, more in zip(turns, faults, edits, put[1:]):
                cost += PRICE[edit[0]] + 5 * (fault == "truncated" and edit != "D") + 5 * len(more)
                audit += edit[0] + "I" * len(more)
                if edit != "D":
                    kept = role if edit == "K" else ROLE[edit[1]]
                    roles += kept[:1]
                    lines.append(f"{kept}:{text}")
                roles += more
                lines += [f"{ROLE[r]}:" for r in more]
            if legal.fullmatch(roles) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, sha256("\n".join(lines).encode()).hexdigest()
    return best, faults


def test_cheapest_edits(spark):
    rng = random.Random(4)
    talks = {}
    for conv in range(120):
        n = rng.choice([1, 2, 3, 3, 3])
        talks[conv] = [(10 * i + rng.randint(0, 5), rng.choice(["system", "user", "user", "assistant", "assistant", " ", "tool"]),
                        rng.choice(["Yes.", "No!", "Why", "Well. ", "", "\n\t"]) + (rng.choice(["", f" {i}?"]))) for i in range(n)]
    rows = [(conv, *turn, "x") for conv, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, seen string").repartition(4)
    got = {r.conv_id: r for r in summarize_repairs(repair_turns(df)).collect()}
    assert len(got) == len(talks)
    for conv, turns in talks.items():
        best, faults = cheapest(turns)
        r = got[conv]
        assert (r.cost, r.audit, r.repaired_sha256) == best, (turns, r, best)
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        roles = [role[:1] for _, role, _ in turns]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        numbers = [turn for turn, _, _ in turns]
        assert r.gaps == max(numbers) - min(numbers) + 1 - len(set(numbers))


def test_long_conversations_leave_memory(spark, monkeypatch):
    monkeypatch.setattr(conversations, "_IN_MEMORY", 100)
    turns = [(i, ("user", "assistant")[i % 2], f"Made-up turn {i}.", None) for i in range(5000)]
    edits = list(conversations._edits(1, reversed(turns)))
    assert [e[2] for e in edits] == ["K"] * 5000 and [e[6] for e in edits] == [t[2] for t in turns]
    wide = spark.createDataFrame([(1, i, r, t * 5000) for i, r, t, _ in turns[:60]], "conv_id long, turn long, role string, text string")
    assert repair_turns(wide).filter("edit = 'K'").count() == 60


def test_nulls_repeats_and_no_turns(spark):
    rows = [(1, None, "user", "Hello."), (1, 1, "assistant", "Hi."), (1, 1, "assistant", "Hi."), (1, 4, None, "Bye."), (1, 5, "user", None), (2, None, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r[1:] for r in summarize_repairs(repair_turns(df)).collect()}
    assert got[1][:7] == (2, 1, 1, 0, 3, 6, "KKDDD") and got[2] == (0, 1, 0, 0, 0, 2, "D", sha256().hexdigest())
    assert [r.turn for r in repair_turns(df).filter("conv_id = 1").collect()] == [None, 1, 1, 4, 5]
    assert summarize_repairs(repair_turns(df.limit(0))).isEmpty()
