"""Conversation repair against a plain shortest-path search. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from estate.llm.turn_repair import END, ConversationRepair, cheapest_edits, prices

SCHEMA = "conv_id string, turn long, role string, text string, key string, conv string"
EMPTY = hashlib.sha256(b"").hexdigest()


def expected(turns):
    """The summary of one conversation, by Dijkstra's algorithm over costs and letters."""
    turns = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, hashlib.sha256(f"{len(t[1])}:{t[1]}{t[2]}".encode()).digest()))
    numbers, seen, faults = {t for t, _, _ in turns if t is not None}, set(), []
    for _, role, text in turns:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    initials = [r[:1] for _, r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, lines = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        role = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 5, audit + "I", i, role[0], (*lines, f"{role}:")))
        if i < len(turns):
            own, text = turns[i][1:]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, last, lines))
            if faults[i] in ("", "truncated"):
                extra = 5 * (faults[i] == "truncated")
                heapq.heappush(queue, (cost + extra + 1, audit + "R", i + 1, role[0], (*lines, f"{role}:{text}")))
                if own[:1] == role[0] or (own[:1] == "s" and not last):
                    heapq.heappush(queue, (cost + extra, audit + "K", i + 1, own[0], (*lines, f"{own}:{text}")))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


def conversations(count, longest, seed):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Well", "So it is?", "", " \n", None, "Hm. ", "日本語。", "a\nb."]
    return {
        f"c{i}": [
            (rng.choice([None, *range(longest)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(texts))
            for _ in range(rng.randint(1, longest))
        ]
        for i in range(count)
    }


def check(spark, cases, size):
    rows = [(c, *t, "key", "conv") for c, turns in cases.items() for t in turns]
    found = ConversationRepair(spark.createDataFrame(rows, SCHEMA).repartition(3), size=size).summary().collect()
    assert {r["conv_id"]: tuple(r)[1:] for r in found} == {c: expected(t) for c, t in cases.items()}


def test_repairs_equal_a_plain_search(spark):
    check(spark, conversations(150, 9, 1), 1024)


def test_long_conversations_in_segments(spark):
    cases = conversations(5, 60, 2)
    cases["copies"] = [(1, "user", "Yes.")] * 40 + [(2, "assistant", "No!")] * 3
    cases[None] = cases.pop("c0")
    check(spark, cases, 4)


def test_no_turns(spark):
    repair = ConversationRepair(spark.createDataFrame([], SCHEMA))
    assert repair.summary().count() == 0 and repair.repaired().count() == 0


def test_repaired_turns_are_returned(spark):
    rows = [("c", 1, "assistant", "Hello.", "", ""), ("c", 2, "assistant", "Ask away.", "", ""), ("c", 3, "user", "", "", "")]
    lines = ConversationRepair(spark.createDataFrame(rows, SCHEMA)).repaired().orderBy("segment", "place").collect()
    assert [r["lines"] for r in lines] == ["user:Hello.", "assistant:Ask away."]


def test_prices_are_exact_costs():
    price = prices("uxAasU")
    assert price[-1] == list(END) and price[0][0] == sum(cost for _, cost, _, _ in cheapest_edits("uxAasU")[0])
