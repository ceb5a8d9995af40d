"""The words that each source is to bring, against sharing them out step by step. All texts are made up."""

import pytest

from editpulse.llm import mixing


def test_targets_follow_the_weights(spark):
    sizes = {"a": 900, "b": 400, "c": 300, "d": 50, None: 350}
    rows, number = [], 0
    for source, size in sizes.items():
        for _ in range(size // 10):
            rows.append((number, " ".join(["word"] * 10), source))
            number += 1
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    left, want, open_ = 1.5 * sum(sizes.values()), {}, dict(weights)
    while open_:
        share = left / sum(open_.values())
        full = [s for s, w in open_.items() if w * share > 2 * sizes[s]]
        if not full:
            want |= {s: w * share for s, w in open_.items()}
            break
        for s in full:
            want[s] = 2 * sizes[s]
            left -= want[s]
            del open_[s]
    got = {r.source: r.target for r in mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {s: pytest.approx(t) for s, t in want.items()}
    assert len({round(t / sizes[s], 6) for s, t in want.items()}) > 2
