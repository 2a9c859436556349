"""Repeated passages are found in whatever lines they are set. All texts are made up for the tests."""

import random

from echotrack.llm import passages

WORDS = [f"{a}{b}{c}" for a in "klmnprst" for b in "aeiou" for c in ("", "n", "rt", "s", "vel", "dom")]


def prose(rng: random.Random, words: int) -> list[str]:
    return [rng.choice(WORDS) for _ in range(words)]


def set_in(words: list[str], style: int) -> str:
    """The words as a line, as verse, as a list, or as sentences of four words."""
    if style == 0:
        return " ".join(words)
    lines = [" ".join(words[i : i + 4]) for i in range(0, len(words), 4)]
    return "\n".join(lines) if style == 1 else "\n\n  ".join(lines) if style == 2 else ". ".join(lines)


def test_copied_passages_are_found_in_any_lines(spark):
    rng = random.Random(3)
    rows, copied, clean = [], {}, set()
    for i in range(0, 300, 3):
        shared, style = prose(rng, rng.randrange(50, 120)), i // 3 % 3
        for doc in (i, i + 1):
            before, after = (set_in(prose(rng, rng.randrange(3, 80)), rng.randrange(4)) for _ in range(2))
            head = before + "\n"
            rows.append((doc, head + set_in(shared, style if doc == i else (style + 1) % 3) + "\n" + after))
        copied[i + 1] = len(head)
        rows.append((i + 2, set_in(prose(rng, 150), style)))
        clean.add(i + 2)
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    caught = {r.doc_id for r in found if r.keep_id == r.doc_id - 1 and r.start >= copied[r.doc_id]}
    assert len(caught) >= 0.95 * len(copied)
    assert not clean & {r.doc_id for r in found}


def test_edited_passages_are_found(spark):
    rng = random.Random(4)
    rows = []
    for i in range(0, 200, 2):
        shared = prose(rng, 120)
        edited = shared.copy()
        edited[rng.randrange(120)] = "edited"
        rows += [(i, " ".join(shared)), (i + 1, " ".join(edited))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len({r.doc_id for r in found if r.keep_id == r.doc_id - 1}) >= 99


def test_odd_rows(spark):
    text = " ".join(prose(random.Random(5), 60))
    rows = [(None, text), (1, text), (1, text), (2, None), (3, ""), (4, "few words"), (5, text.upper())]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in passages.repeated_passages(documents).collect()} == {5}
    assert passages.repeated_passages(documents.limit(0)).count() == 0
