"""Conversations made up for these tests, odd rows among them."""

import random

TURNS = "conv_id bigint, turn bigint, role string, text string, n int, words string"


def made_up_turns(seed: int = 3) -> list[tuple]:
    """Short and long conversations that share openings, with nulls, ties, repeated rows and blank texts."""
    rng = random.Random(seed)
    roles, texts = ["user", "assistant", "system", None, "tool"], ["Yes.", "no", "so it is!", "", " \t", None, "Yes.", "Why?"]
    openings = [[(rng.choice(roles[:2]), rng.choice(texts)) for _ in range(n)] for n in (2, 3, 40)]
    rows = []
    for conv in range(60):
        said = rng.choice(openings)[:rng.randint(0, 40)] + [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(0, 5))]
        turns = sorted(rng.choices(range(-3, 60), k=len(said)))
        rows += [(conv, turn if rng.random() < 0.95 else None, *turn_said) for turn, turn_said in zip(turns, said)]
    long = [("user" if i % 2 else "assistant", f"turn {i % 400}.") for i in range(700)]
    rows += [(1000 + k, i, *long[i]) for k in range(3) for i in range(700 - 150 * k)]
    rows += rows[5:8] + [(None, 1, "user", "no conversation")]
    rng.shuffle(rows)
    return [(*row, 7, "extra") for row in rows]


def in_order(rows: list[tuple]) -> dict[int, list[tuple]]:
    """The turns of each conversation: turn, role and text, null first."""
    conversations = {}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            conversations.setdefault(conv, []).append((turn, role, text))
    key = lambda row: [(value is not None, value) for value in row]
    return {conv: sorted(turns, key=key) for conv, turns in conversations.items()}
