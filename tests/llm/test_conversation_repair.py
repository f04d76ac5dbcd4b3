"""The cheapest repair of conversations against an exhaustive search, on made-up turns."""

import hashlib
import heapq
import random
import re

import pytest

from marketlens.llm import conversation_repair
from marketlens.llm.conversation_repair import ConversationRepair, cheapest_edits, edited

TURN = "conv_id long, turn long, role string, text string, conv string, kind int"
WELL_FORMED = re.compile(r"(s?(ua)+)?")


def search(signs):
    """(edits, cost) by trying all edits in the order of cost, then alphabetically."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, edits, done, roles = heapq.heappop(waiting)
        if done == len(signs) and WELL_FORMED.fullmatch(roles):
            return edits, cost
        grown = [(5, "I", 0, role) for role in "ua"]
        if done < len(signs):
            sign = signs[done]
            grown.append((2, "D", 1, ""))
            if sign != "-":
                extra = 5 * sign.isupper()
                grown += [(extra, "K", 1, sign.lower()), *[(extra + 1, "R", 1, role) for role in "ua"]]
        for more, edit, step, role in grown:
            if re.fullmatch(r"s?(ua)*u?", roles + role):
                heapq.heappush(waiting, (cost + more, edits + edit, done + step, roles + role))


def test_edits_equal_an_exhaustive_search():
    chosen = random.Random(2)
    for _ in range(1500):
        signs = "".join(chosen.choices("suaoSUAO-", weights=[2, 6, 6, 1, 1, 2, 2, 1, 2], k=chosen.randint(0, 7)))
        assert cheapest_edits(signs) == search(signs), signs


def test_blocks_change_nothing(monkeypatch):
    chosen = random.Random(3)
    cases = ["".join(chosen.choices("suaoUA-", k=chosen.randint(5, 40))) for _ in range(300)]
    whole = [cheapest_edits(signs) for signs in cases]
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", 3)
    cheapest_edits.cache_clear()
    assert [cheapest_edits(signs) for signs in cases] == whole
    cheapest_edits.cache_clear()


def test_a_long_conversation_takes_time_in_proportion():
    signs = "".join(random.Random(4).choices("uaUAs-o", k=50_000))
    edits, _ = cheapest_edits(signs)
    assert len(edits.replace("I", "")) == len(signs)


@pytest.fixture(scope="module")
def conversations(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),
        # The question comes twice, and the answer has no end.
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 3, "assistant", "Because of "),
        (3, 5, "assistant", "\t \n"), (3, None, "user", None),
        (4, None, None, "Odd."), (4, None, "tool", "é?"),
        (5, 7, "system", "Be kind."), (5, 8, "user", "So?"), (5, 9, "user", "So what?"), (5, 10, "assistant", "So."),
        (None, 1, "user", "x" * 2_000_000 + "."), (None, 2, "assistant", "y."),
    ]
    return spark.createDataFrame([(*row, "own", 5) for row in rows], TURN)


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report_of_damaged_conversations(conversations, spark):
    named = spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 5, 6, None)], "conv_id long")
    found = {row.conv_id: tuple(row)[1:] for row in ConversationRepair(conversations, named).report().collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hello.", "assistant:Hi!")),
        2: (2, 0, 1, 1, 1, 6, "DDD", digest()),
        3: (0, 2, 0, 0, 0, 4, "DD", digest()),
        4: (0, 0, 0, 0, 1, 2, "RR", digest("user:Odd.", "assistant:é?")),
        5: (0, 0, 0, 0, 1, 2, "KDKK", digest("system:Be kind.", "user:So what?", "assistant:So.")),
        6: (0, 0, 0, 0, 0, 0, "", digest()),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:" + "x" * 2_000_000 + ".", "assistant:y.")),
    }


def test_repaired_turns(conversations):
    repaired = ConversationRepair(conversations).turns().where("conv_id = 5").orderBy("place").collect()
    assert [(r.place, r.role, r.text) for r in repaired] == [(0, "system", "Be kind."), (1, "user", "So what?"), (2, "assistant", "So.")]


def test_inserted_turns_are_empty():
    assert list(edited([("assistant", "Yes.")], "IK")) == [("user", ""), ("assistant", "Yes.")]


def test_no_conversations(conversations):
    assert ConversationRepair(conversations.limit(0)).report().collect() == []
