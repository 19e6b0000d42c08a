import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from steerage.llm import chat_repair
from steerage.llm.chat_repair import Costs, repair_report, repaired_messages

SCHEMA = "conv_id long, turn long, role string, text string, cost long, place long"


def by_hand(messages):
    """Try every list of edits with at most one message put in between two others.

    The chat messages are made up for the test."""
    messages = sorted(messages, key=lambda m: (m[0] is not None, m[0] or 0, m[1] or " "))
    seen, faults = set(), []
    for _, role, text in messages:
        role, text = role or " ", text if text is not None else " "
        letters = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not letters else "duplicate" if (role, text) in seen else "truncated" if letters[-1] not in ".!?" else None)
        seen.add((role, text))
    best = None
    gaps_between = list(itertools.product(["", "u", "a"], repeat=len(messages) + 1))
    for edits in itertools.product(*[["D"] if fault in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for fault in faults]):
        for added in gaps_between:
            initials, audit, cost, lines = "", "", 0, []
            for at in range(len(messages) + 1):
                if added[at]:
                    initials, audit, cost = initials + added[at], audit + "I", cost + 5
                    lines.append({"u": "user:", "a": "assistant:"}[added[at]])
                if at == len(messages):
                    break
                edit, (_, role, text) = edits[at], messages[at]
                audit += edit[0]
                cost += {"D": 2, "K": 0, "R": 1}[edit[0]] + (5 if edit != "D" and faults[at] == "truncated" else 0)
                if edit != "D":
                    new = role if edit == "K" else {"u": "user", "a": "assistant"}[edit[1]]
                    initials += (new or " ")[0]
                    lines.append(f"{new}:{text}")
            if re.fullmatch("(s?(ua)+)?", initials) and (best is None or (cost, audit) < best[:2]):
                best = (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    initials = [(role or " ")[0] for _, role, _ in messages]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    turns = {turn for turn, _, _ in messages if turn is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *[faults.count(kind) for kind in ("blank", "duplicate", "truncated")], illegal, *best)


def made_up(seed, count, longest=4):
    draw = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "Go on.", "Fine. ", "日本。", "Wait"]
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool"]
    return {conv: [(turn if draw.random() > 0.1 else None, draw.choice(roles), draw.choice(texts)) for turn in sorted(draw.sample(range(9), draw.randint(1, longest)))] for conv in range(count)}


def table(spark, chats):
    rows = [(conv, *message, 7, 7) for conv, messages in chats.items() for message in messages]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def one_null_turn(messages):
    """Whether the order of the messages is fixed by turn and role."""
    return len({(turn, role) for turn, role, _ in messages}) == len(messages)


@pytest.mark.parametrize("piece_bits", [12, 0])
def test_equals_trying_every_edit(spark, monkeypatch, piece_bits):
    # Pieces of one message must give what whole conversations give.
    monkeypatch.setattr(chat_repair, "PIECE_BITS", piece_bits)
    chats = {conv: messages for conv, messages in made_up(3, 60).items() if one_null_turn(messages)}
    got = {row["conv_id"]: tuple(row)[1:] for row in repair_report(table(spark, chats)).collect()}
    assert got == {conv: by_hand(messages) for conv, messages in chats.items()}


def test_messages_are_put_in_where_deleting_is_dear(spark):
    chat = {1: [(0, "system", "Be kind."), (1, "assistant", "Hello."), (2, "assistant", "Still there?")]}
    rows = repaired_messages(table(spark, chat), Costs(rerole=50, delete=50)).orderBy("position").collect()
    expected = [("K", "system", "Be kind."), ("I", "user", ""), ("K", "assistant", "Hello."), ("I", "user", ""), ("K", "assistant", "Still there?")]
    assert [tuple(row)[2:] for row in rows] == expected


def test_empty_table_null_ids_and_long_conversations(spark):
    assert repair_report(table(spark, {0: [(0, "user", "Hi.")]}).where("false")).count() == 0
    long = {5: [(turn, ("user", "assistant")[turn % 2], f"Line {turn}.") for turn in range(9000)], None: [(0, "user", "Hi."), (1, "assistant", "Hi.")]}
    rows = {row["conv_id"]: row for row in repair_report(table(spark, long)).collect()}
    assert rows[5]["audit"] == "K" * 9000 and rows[5]["cost"] == 0 and rows[None]["audit"] == "KK"
    lines = "\n".join(f"{('user', 'assistant')[turn % 2]}:Line {turn}." for turn in range(9000))
    assert rows[5]["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
    repeated = {1: [(0, "user", "Hi.")] * 5 + [(1, "assistant", "Hi.")]}
    only = repair_report(table(spark, repeated)).head()
    assert (only["duplicate"], only["audit"]) == (4, "KDDDDK")
