"""Small corpora for the tests, made up from a few words, with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, keep string"
SPACES = " \t\n\x0b\f\r"
ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus() -> list[tuple]:
    """Made-up documents: random ones, copies and near copies, shared lines
    and passages, and null, blank, repeated and very long texts.  ``size`` and
    ``keep`` are further columns whose names operators might use themselves."""
    draw = random.Random(5)
    vocabulary = [f"{a}{b}{c}" for a in "bdGk" for b in ("a", "é", "o") for c in ("r", "s", "T", "ж")]
    line = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    passage, shared = line(60), "  " + line(14) + " end\t"
    texts = ["\n".join(line(draw.randint(1, 30)) for _ in range(draw.randint(1, 9))) for _ in range(60)]
    texts += [f"{line(12)}\n{shared if i % 2 else shared.upper().translate(ASCII_LOWER)}\n{line(9)} {passage} {line(i)}"
              for i in range(12)]
    texts += [texts[3]] * 9 + [texts[4] + " tail", texts[4] + " tail tail"]
    texts += [None, "", " \n\t ", "one", "\n\n", "x " * 3000, "a b c \x1c d", line(9000)]
    rows = [(i * 3, t, "xx", None if i % 11 == 0 else f"s{i % 4 if i % 3 else 0}", len(t or ""), i, "k")
            for i, t in enumerate(texts)]
    return rows + rows[:2] + [(6, "other text under a known id", None, None, None, None, None),
                              (None, texts[3], "xx", "s1", 3, 1, None), (None, None, None, None, None, None, None)]


def bag(rows) -> Counter:
    return Counter(map(tuple, rows))


def smallest_reachable(ids: list, linked) -> list:
    """For each node the smallest id in reach over ``linked(i, j)``."""
    best, left = [None] * len(ids), set(range(len(ids)))
    while left:
        todo, group = [left.pop()], []
        while todo:
            group.append(i := todo.pop())
            near = [j for j in left if linked(i, j)]
            left.difference_update(near)
            todo += near
        for i in group:
            best[i] = min((ids[j] for j in group if ids[j] is not None), default=None)
    return best
