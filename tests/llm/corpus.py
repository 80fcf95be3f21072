"""Small made-up texts for the corpus tests."""

import random

SCHEMA = "doc_id long, text string"


def sentence(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def documents(seed: int = 1) -> list[tuple[int, str | None]]:
    """Invented texts with copies, near copies, shared passages, NULL, empty and tiny texts."""
    rng = random.Random(seed)
    passage, base = sentence(rng, 30), sentence(rng, 120)
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, "One"), (5, "one two three")]
    for i in range(10, 40):  # near copies of one text, some too far apart to be linked
        words = list(base)
        for _ in range(rng.randrange(9)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(50)}"
        rows.append((i, " ".join(words)))
    for i in range(40, 70):  # different texts around one passage
        rows.append((i, " ".join(sentence(rng, rng.randrange(1, 60)) + passage + sentence(rng, rng.randrange(60)))))
    rows += [(i, rows[12][1]) for i in range(70, 90)]
    rows.append((90, "É " * 25 + " ".join(sentence(rng, 3000))))
    rng.shuffle(rows)
    return rows
