"""Conversation repair against a search over all edits, and on small made-up conversations."""

from __future__ import annotations

import heapq
import random

from marketlens.llm import repair


def cheapest_by_search(letters: str) -> tuple[int, str]:
    """Cost and least spelling over all edits, found by trying them in order of cost."""
    follows = {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}
    best, ahead = None, [(0, "", 0, "")]
    while ahead:
        cost, audit, done, last = heapq.heappop(ahead)
        if best and cost > best[0]:
            return best
        if done == len(letters) and last in ("", "a"):
            best = best or (cost, audit)
        options = [(2, "I", 0, role) for role in "ua"]
        if done < len(letters):
            letter, extra = letters[done], letters[done].isupper()
            options.append((3, "D", 1, last))
            if letter != "x":
                options += [(2 + extra, "R", 1, role) for role in "ua"] + [(extra, "K", 1, letter.lower())]
        for more, edit, read, role in options:
            if edit == "D" or (last, role) in follows:
                heapq.heappush(ahead, (cost + more, audit + edit, done + read, role))


def test_repairs_are_cheapest_with_and_without_rules():
    rng, rules = random.Random(1), [("u", "a"), ("\ue000", "\ue000"), ("x", "u"), ("\ue001", "a"), ("U", "A")]
    passages = repair.all_passages(rules)
    for _ in range(500):
        letters = "".join(rng.choice("xsuaoSUAOuauaua") for _ in range(rng.randint(0, 6)))
        packed = letters
        for i, pair in enumerate(rules):
            packed = packed.replace("".join(pair), chr(repair.FIRST_RULE + i))
        assert repair.cheapest(packed, passages) == repair.cheapest(letters, passages) == cheapest_by_search(letters)


def repaired(spark, rows):
    report, messages = repair.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, line string"))
    texts = {}
    for r in sorted(messages.collect(), key=lambda r: r.line):
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    return {r.conv_id: r for r in report.collect()}, texts


def test_faults_and_repairs_of_odd_conversations(spark):
    # Made-up conversations, damaged on purpose; the last column only clashes with a name in the result.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 3, "assistant", "Hello."),
            (2, 0, "user", "Who?"), (2, 0, "user", "Who?"), (2, 1, "assistant", " \n"), (2, 2, "assistant", "Me"),
            (3, None, None, None), (4, None, "user", "So. "), (None, 5, "tool", "42."), (5, 0, "assistant", "a." * 50_000)]
    report, texts = repaired(spark, [(*r, "x") for r in rows])
    assert texts == {1: [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Hello.")],
                     2: [("user", "Who?"), ("assistant", "Me")], 4: [("user", "So. "), ("assistant", "")],
                     5: [("user", ""), ("assistant", "a." * 50_000)]}
    assert {c: tuple(r[1:]) for c, r in report.items()} == {
        1: (1, 0, 0, 0, 0, 0, "KKK"), 2: (0, 1, 1, 1, 2, 7, "KDDK"), 3: (0, 1, 0, 0, 0, 3, "D"), 4: (0, 0, 0, 0, 0, 2, "KI"),
        5: (0, 0, 0, 0, 0, 2, "IK"), None: (0, 0, 0, 0, 0, 3, "D")}


def test_a_long_conversation_is_repaired_across_blocks(spark):
    # Made-up messages; every hundredth answer is missing.
    rows = [(7, t, "user" if t % 2 == 0 else "assistant", f"{t}.", "") for t in range(10_000) if t % 200 != 1]
    report, texts = repaired(spark, rows)
    assert (report[7].gaps, report[7].cost) == (50, 100) and report[7].audit.count("I") == 50
    assert [role for role, _ in texts[7]] == ["user", "assistant"] * 5000
    assert [text for _, text in texts[7]] == ["" if t % 200 == 1 else f"{t}." for t in range(10_000)]


def test_no_conversations(spark):
    assert repaired(spark, []) == ({}, {})
