"""Small corpora that the tests build: invented words, with nulls, empty texts, repeated rows and copies."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, line string, row string"


def corpus(seed: int, n: int = 60) -> list[tuple]:
    """Made-up rows. The last three columns bear names that the operators use for their own."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéßαЖ") for _ in range(rng.randint(1, 6))) for _ in range(80)] + ["#&", "A|B"]
    common = ["Home | About us | Contact the whole team", "  Subscribe to the letter of the week  "]
    texts: list[str | None] = []
    for i in range(n):
        kind = rng.random()
        if kind < 0.1 and i:
            texts.append(rng.choice(texts))
        elif kind < 0.2:
            texts.append(rng.choice([None, "", " ", "\n", "\n\n \t", "one", "one two three"]))
        else:
            lines = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 14))) for _ in range(rng.randint(1, 8))]
            lines += rng.sample(common, rng.randint(0, 2)) + lines[: rng.randint(0, 2)]
            texts.append(rng.choice(["\n", "\n\n"]).join(lines).replace("a b", "A\x0b\x1cB"))
    texts.append(" ".join(rng.choices(vocabulary, k=20_000)))
    rows = [(i, t, "en", rng.choice(["a", "a", "a", "b", "é", None]), 0, -1, "x", None) for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[0], (None, "words without an id", None, None, None, None, None, None)]
