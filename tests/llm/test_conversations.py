"""Conversation repair against a plain search. All chat turns are made up for the tests."""

import hashlib
import random
from heapq import heappop, heappush

from teamload.llm import conversations
from teamload.llm.conversations import BLANK, DUPLICATE, SOUND, TRUNCATED, cheapest_script


def search(rows):
    """Cheapest repair of rows (role initial, fault), of equal ones that whose audit comes first."""
    waiting, seen = [(0, "", 0, "", "")], set()
    while True:
        cost, audit, at, roles, script = heappop(waiting)
        last = roles[-1:]
        if at == len(rows) and last in ("", "a"):
            return cost, script
        if (at, last) in seen:
            continue
        seen.add((at, last))
        needed = "a" if last == "u" else "u"
        heappush(waiting, (cost + 2, audit + "I", at, roles + needed, script + needed.upper()))
        if at < len(rows):
            role, fault = rows[at]
            heappush(waiting, (cost + 3, audit + "D", at + 1, roles, script + "d"))
            if fault in (SOUND, TRUNCATED):
                more = fault == TRUNCATED
                heappush(waiting, (cost + 2 + more, audit + "R", at + 1, roles + needed, script + needed))
                if role == needed or (role == "s" and not roles):
                    heappush(waiting, (cost + more, audit + "K", at + 1, roles + role, script + "k"))


def test_scripts_equal_a_search():
    rng = random.Random(6)
    for _ in range(1500):
        rows = [(rng.choice("suuaax"), rng.choice((SOUND, SOUND, SOUND, BLANK, DUPLICATE, TRUNCATED))) for _ in range(rng.randint(0, 9))]
        rows = [row for row in rows for _ in range(rng.choice((1, 1, 1, 3)))]
        assert cheapest_script(bytes("suax".index(role) * 4 + fault for role, fault in rows)) == search(rows)


def test_repair_of_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
        (2, None, "user", "Hm."), (2, 3, "user", "Hm."), (2, 6, "assistant", "It stops he"), (2, 6, "tool", "12."),
        (3, 0, "assistant", None), (3, 1, None, "Who?"), (None, 0, "user", "Lost."), (4, 5, "user", "x" * 400_000 + "! \n"),
        (4, 5, "user", "x" * 400_000 + "! \n"), (6, -(2**63), "user", "a."), (6, 2**63 - 1, "assistant", "b."),
    ]
    # Other columns with names that the operator uses itself.
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, script string, symbol long")
    ids = spark.createDataFrame([(r[0],) for r in rows] + [(5,)], "conv_id long")
    report = conversations.repair_report(table, ids).collect()
    found = {r.conv_id: tuple(r)[1:-1] for r in report}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 2, 7, "KDKD"), 3: (0, 1, 0, 0, 1, 6, "DD"), None: (0, 0, 0, 0, 0, 2, "KI"),
        4: (0, 0, 1, 0, 1, 5, "KDI"), 5: (0, 0, 0, 0, 0, 0, ""), 6: (2**63 - 1, 0, 0, 0, 0, 0, "KK"),
    }
    digests = {r.conv_id: r.repaired_sha256 for r in report}
    whole = {1: "system:Be kind.\nuser:Why?\nassistant:So.", 2: "user:Hm.\nassistant:It stops he", 3: "", 5: "", None: "user:Lost.\nassistant:"}
    assert {k: digests[k] for k in whole} == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in whole.items()}
    assert conversations.repair_report(table.limit(0), ids.limit(0)).count() == 0
