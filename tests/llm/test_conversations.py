"""Conversation repair against trying all edits. All turns are made up for the tests."""

import hashlib
import random
import re

from keyloom.llm import conversations
from keyloom.llm.conversations import (
    BLANK, DUPLICATE, TRUNCATED, Repair, repair_conversations, summarise_repairs)

COLUMNS = "conv_id long, turn long, role string, text string"


def cheapest(turns, inserts=3):
    """Cost and letters of the cheapest, then alphabetically first, edits of (initial, fault) turns."""
    best = (10**9, "")

    def go(i, roles, cost, letters, inserts):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, letters))
        if inserts:
            for role in "ua":
                go(i, roles + role, cost + 5, letters + "I", inserts - 1)
        if i < len(turns):
            initial, fault = turns[i]
            go(i + 1, roles, cost + 2, letters + "D", inserts)
            if fault not in (BLANK, DUPLICATE):
                cost += 5 * (fault == TRUNCATED)
                go(i + 1, roles + initial, cost, letters + "K", inserts)
                for role in "ua":
                    go(i + 1, roles + role, cost + 1, letters + "R", inserts)

    go(0, "", 0, "", inserts)
    return best


def test_search_finds_the_cheapest_and_alphabetically_first_edits():
    random.seed(8)
    for _ in range(400):
        turns = [(random.choice("suau x"), random.choice([None, None, None, BLANK, TRUNCATED, DUPLICATE]))
                 for _ in range(random.randint(0, 6))]
        repair, letters = Repair(), ""
        for turn in turns:
            repair.add(*turn)
            letters += "".join(letter for letter, _ in repair.decided())
        repair.end()
        letters += "".join(letter for letter, _ in repair.decided())
        (cost, _), = repair.paths.values()
        assert (cost, letters) == cheapest(turns)


def test_long_conversations_leave_only_an_undecided_rest():
    random.seed(9)
    repair, most = Repair(), 0
    for _ in range(20_000):
        repair.add(random.choice("ua"), random.choice([None, None, TRUNCATED]))
        list(repair.decided())
        most = max(most, *(node.length - repair.root.length for _, node in repair.paths.values()))
    assert most < 200


def digest(*turns):
    return hashlib.sha256("\n".join(turns).encode()).hexdigest()


def test_repaired_turns_and_summaries(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 5, "assistant", "Yes?"), (2, 7, "assistant", "Sure."), (2, 7, "assistant", "Sure."), (2, None, "user", " \t"),
        (3, 0, None, None), (4, 0, "user", "Only one"), (None, 1, "user", "a."), (None, 2, "assistant", "b."),
        (5, 0, "user", "é. " * 200_000), (5, 1, "assistant", "Well.")]
    # Columns named like the result's are ignored.
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], COLUMNS + ", edit string, cost string")
    edits = repair_conversations(turns)
    got = {r.conv_id: r for r in summarise_repairs(edits).collect()}
    assert tuple(got[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi.", "assistant:Hello!"))
    # The null turn comes first and is blank; the copy goes; "Yes?" is given to the user.
    assert tuple(got[2])[1:] == (1, 1, 1, 0, 2, 5, "DRKD", digest("user:Yes?", "assistant:Sure."))
    assert tuple(got[3])[1:] == (0, 1, 0, 0, 0, 2, "D", digest())
    assert tuple(got[4])[1:] == (0, 0, 0, 1, 0, 2, "D", digest())
    assert got[None].audit == got[5].audit == "KK"
    kept = edits.where("conv_id = 2 and new_role is not null").orderBy("place").collect()
    assert [(r.turn, r.new_role, r.text, r.cost) for r in kept] == [(5, "user", "Yes?", 1), (7, "assistant", "Sure.", 0)]
    assert summarise_repairs(repair_conversations(turns.limit(0))).count() == 0


def test_an_unpaired_turn_is_deleted_or_answered_if_that_costs_less(monkeypatch):
    def edits(initials):
        repair = Repair()
        for initial in initials:
            repair.add(initial, None)
        repair.end()
        return "".join(letter for letter, _ in repair.decided())

    turns = "uauauuaua"
    assert edits(turns).count("D") == 1 and "I" not in edits(turns)
    monkeypatch.setattr(conversations, "INSERT_COST", 1)
    assert edits(turns) == "KKKKKIKKKK"
