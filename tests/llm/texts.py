"""Documents made up for the tests, with odd rows among them."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start long, key string"


def documents(n: int = 60, seed: int = 7) -> list[tuple]:
    """Random sentences, copies, near copies, null and empty texts, a long one
    and repeated rows. The last two columns have names that operators use too."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choice(["ta", "ño", "re", "lú", "ki", "so"]) for _ in range(draw.randint(1, 4)))
                  for _ in range(80)]
    texts: list[str | None] = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 90))) for _ in range(n)]
    texts[3] = texts[4] = texts[5]
    texts[6] = texts[5] + " más"
    texts[7], texts[8], texts[9] = None, "", "   "
    texts[10] = " ".join(draw.choices(vocabulary, k=5000))
    texts[11] = "One\ttwo\n\nthree  ▁ four 😀 \x00 KELVIN K end "
    sources = ["b", "a", None, "ü", "b"]
    rows = [(i * 3, t, "es", sources[i % 5], len(t or ""), i, "k") for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[0], (None, "an id is missing", None, None, None, None, None)]
