"""Best branches of made-up reply trees, and exact reading back of formatted turns."""

from __future__ import annotations

import random

from tripmart.llm.chat import as_tree, best_branches, format_conversations, format_turns, parse_turns, unescape

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double, position string"


def test_turns_read_back_exactly():
    texts = ["", "<|im_end|>", "<\\|im_start|>", "<\\\\|x<|", "a\n<|im_end|>\n", "<|im_start|>assistant\n", "\\"]
    turns = [(role, text) for text in texts for role in ("user", "assistant", "a\n\\n<|b")]
    formatted, mask = format_turns(turns)
    assert parse_turns(formatted) == turns
    assert [unescape(formatted[a:b]) for a, b in mask] == [t for r, t in turns if r == "assistant"]


def test_best_branches_equal_plain_search(spark):
    rng = random.Random(1)
    rows, expected = [], {}
    for tree in range(12):
        n = rng.choice([1, 2, 15, 40])
        parent = {i: None if i == 0 else rng.choice([i - 1, rng.randrange(i)]) for i in range(n)}
        score = {i: rng.choice([None, 0.0, 1.0, -1.0, 2.5]) for i in range(n)}
        rows += [(tree, i, parent[i], "user", f"{tree}.{i}", score[i], "x") for i in range(n)]
        best = None
        for leaf in set(range(n)) - set(parent.values()):
            path = [leaf]
            while parent[path[-1]] is not None:
                path.append(parent[path[-1]])
            key = (-sum(score[i] or 0 for i in path), leaf)
            best = min(best or (key, path), (key, path))
        expected[tree] = best[1][::-1]
    odd = [(90, 1, 2, "user", "circle", 1.0, "x"), (90, 2, 1, "user", "circle", 1.0, "x"), (91, 1, 77, "user", "orphan", 1.0, "x"),
           (None, 1, None, "user", "a", 1.0, "x"), (92, None, None, "user", "a", 1.0, "x")]
    found = {}
    for r in best_branches(spark.createDataFrame(rows + odd + rows[:4], SCHEMA)).orderBy("tree_id", "position").collect():
        found.setdefault(r.tree_id, []).append(r.message_id)
    assert found == expected


def test_plain_conversations(spark):
    df = spark.createDataFrame([(1, 1, "assistant", None), (1, 0, None, "hi"), (1, 0, None, "hi"), (None, 0, "user", "x")],
                               "conv_id long, turn long, role string, text string")
    found = format_conversations(as_tree(df)).collect()
    assert [parse_turns(r.formatted) for r in found] == [[("", "hi"), ("", "hi"), ("assistant", "")]]
    assert format_conversations(as_tree(df.where("turn > 5"))).count() == 0


def test_long_conversation_and_ties_in_turn(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"turn {i}") for i in range(5000)]
    rows += [(2, 0, "user", "b"), (2, 0, "user", None), (2, None, "user", "c"), (2, 0, "assistant", "z")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.tree_id: parse_turns(r.formatted) for r in format_conversations(as_tree(df)).collect()}
    assert found[1] == [(role, text) for _, _, role, text in rows[:5000]]
    assert found[2] == [("user", "c"), ("assistant", "z"), ("user", ""), ("user", "b")]
