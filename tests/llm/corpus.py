"""Small texts made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

# Names that the operators use themselves, to see that a table may have them too.
CLASHING = {"digest": "a", "_marked": "b", "_bucket": "c", "id": "d", "fingerprint": "e", "keep_id": "f", "score": "g"}
SCHEMA = "doc_id long, text string, " + ", ".join(f"{c} string" for c in CLASHING)


def words(seed: int, n: int) -> str:
    """Pseudo-random words, many of them rare."""
    dice = random.Random(seed)
    return " ".join("".join(dice.choice("abcdefghijklmno") for _ in range(dice.randint(1, 6))) for _ in range(n))


def texts() -> dict[int, str | None]:
    shared = words(1, 120)
    found: dict[int, str | None] = {i: words(100 + i, 30 + i) for i in range(20)}
    found |= {20: None, 21: "", 22: None, 23: " \n ", 24: "one", 25: "One", 26: "ONE", 27: "é É", 28: "É é"}
    found |= {30 + i: words(200 + i, 15) + " " + shared + "\n" + words(300 + i, 9) for i in range(6)}
    found |= {40: found[3], 41: found[3].upper(), 42: "ab " * 900, 43: words(7, 30_000), 44: shared + " " + shared}
    return found


def documents(spark, rows: dict[int, str | None] | None = None):
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i, t, *CLASHING.values()) for i, t in rows.items()], SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
