import hashlib
import random
import re

from haulmetrics.llm import repair
from tests.llm.conversations import TURNS, in_order, made_up_turns


def faults(turns: list[tuple]) -> list[str | None]:
    seen, found = set(), []
    for _, role, text in turns:
        said = (text or "").strip(" \t\n\x0b\f\r")
        known = (role or "", text or "") in seen
        seen.add((role or "", text or ""))
        found.append("blank" if not said else "duplicate" if known else None if said[-1] in ".!?" else "truncated")
    return found


def plain_repair(turns: list[tuple]) -> tuple[int, str, str]:
    """Cost, edits and lines of the best repair, by keeping the best edits so far for every last role."""
    best = {"": (0, "", ())}

    def put_in(best):
        for _ in range(3):
            for last, (cost, edits, lines) in list(best.items()):
                role = "assistant" if last == "u" else "user"
                new = (cost + 2, edits + "I", (*lines, role + ":"))
                best[role[0]] = min(best.get(role[0], new), new)
        return best

    for (_, role, text), fault in zip(turns, faults(turns)):
        role, text, after = role or "", text or "", {}
        for last, (cost, edits, lines) in put_in(best).items():
            ways = [(last, 3, "D", ())]
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                due = "assistant" if last == "u" else "user"
                ways.append((due[0], 2 + extra, "R", (f"{due}:{text}",)))
                if role[:1] == due[0] or (role[:1] == "s" and last == ""):
                    ways.append((role[0], extra, "K", (f"{role}:{text}",)))
            for to, more, edit, line in ways:
                new = (cost + more, edits + edit, lines + line)
                after[to] = min(after.get(to, new), new)
        best = after
    cost, edits, lines = min(v for last, v in put_in(best).items() if last in ("", "a"))
    return cost, edits, "\n".join(lines)


def test_repairs_equal_those_of_a_plain_search(spark):
    rows = made_up_turns()
    more = spark.createDataFrame([(5,), (2000,)], "conv_id long")
    found = {r.conv_id: r for r in repair.repair_report(spark.createDataFrame(rows, TURNS).repartition(5), more).collect()}
    conversations = {2000: []} | in_order(rows)
    assert found.keys() == conversations.keys() | {5}
    for conv, turns in conversations.items():
        r, kinds, numbers = found[conv], faults(turns), {t[0] for t in turns} - {None}
        cost, edits, lines = plain_repair(turns)
        initials = "".join((role or "-")[0] for _, role, _ in turns)
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, edits, hashlib.sha256(lines.encode()).hexdigest())
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(kinds.count, ("blank", "duplicate", "truncated")))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
        assert re.fullmatch(r"(s?(ua)+)?", "".join(line[0] for line in re.findall(r"^(?:system|user|assistant):", lines, re.M)))


def test_the_search_keeps_few_vectors_and_finds_the_same_edits():
    rng = random.Random(8)
    for size in [*range(9), 500]:
        rows = "".join(rng.choices("suaxSUAX-", k=size))
        turns = [(i, {"s": "system", "u": "user", "a": "assistant", "-": None}.get(r.lower(), "x"),
                  "" if r == "-" else f"{i}" + ("." if r.islower() else "")) for i, r in enumerate(rows)]
        assert repair.cheapest_edits(rows) == plain_repair(turns)[:2]


def test_repaired_turns(spark):
    rows = spark.createDataFrame([(1, 0, "user", "Hello."), (1, 1, "user", "Well?")], "conv_id long, turn long, role string, text string")
    rows = repair.numbered(rows)
    turns = repair.apply_repairs(rows, repair.find_repairs(rows)).collect()
    assert [tuple(t) for t in turns] == [(1, "user", "Hello."), (1, "assistant", "Well?")]


def test_no_conversations(spark):
    assert repair.repair_report(spark.createDataFrame([], TURNS)).count() == 0
