"""Groups of near copies against a comparison of every pair. Texts are made up."""

import random
from itertools import combinations

import pytest

from ladderlake.llm import jaccard


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


@pytest.mark.parametrize("percent, size", [(85, 4), (80, 5)])
def test_links_equal_a_comparison_of_all_pairs(spark, percent, size):
    draw = random.Random(percent)
    words = [f"word{i}" for i in range(60)]
    shared = " ".join(draw.choice(words) for _ in range(30))
    rows = [(0, None), (1, ""), (2, "one two"), (3, "One  two"), (4, "one")]
    for family in range(25):
        text = [draw.choice(words) for _ in range(draw.randrange(3, 120))]
        for _ in range(draw.randrange(1, 9)):
            copy = list(text)
            for _ in range(draw.choice([0, 0, 1, 1, 2, 3])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append((len(rows), " ".join(copy) + (" " + shared if family % 3 == 0 else "")))
    held = {i: shingles(t, size) for i, t in rows}
    lead = {i: i for i in held}

    def top(i):
        while lead[i] != i:
            i = lead[i]
        return i

    for a, b in combinations(held, 2):
        common = len(held[a] & held[b])
        if common and 100 * common >= percent * len(held[a] | held[b]):
            x, y = sorted((top(a), top(b)))
            lead[y] = x
    got = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), percent, size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(held[i]), top(i)) for i in held}
    assert len({top(i) for i in held}) < len(held) - 20
