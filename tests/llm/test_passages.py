"""Repeated passages planted in made-up texts, exact, changed and absent."""

import random

from churnflow.llm import passages
from churnflow.llm.passages import repeated_passages


def test_planted_passages_are_found_and_others_left(spark):
    rng = random.Random(9)
    words = lambda n: ["w" + str(rng.randrange(10**7)) for _ in range(n)]
    passage, brief, rows, want = words(60), words(20), [], {}
    for d in range(60):
        text, more = words(rng.randint(0, 300)), words(40)
        if d % 3 == 0:
            copy = list(passage)
            if d % 2:
                copy[30:31] = ["changed", "here"]
            want[d] = len(text)
            text += copy
        elif d % 3 == 1:
            text += brief
        rows.append((d, " ".join(text + more)))
    rows += [(100, None), (101, ""), (None, rows[0][1]), rows[3]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, seed int").repartition(4)
    found = repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == set(want) - {0}
    first = [r for r in found if r.source_id == 0]
    assert len(first) == len(want) - 1
    for r in first:
        assert r.first_word == want[r.doc_id] and r.words == (61 if r.doc_id % 2 else 60)
    assert repeated_passages(docs.limit(0)).count() == 0


def test_whole_copies_and_repeats_within_a_text(spark):
    text = [f"v{i}" for i in range(80)]
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(text)), (3, " ".join(["x", *text, "y", *text]))], "doc_id long, text string")
    found = sorted((r.doc_id, r.source_id) for r in repeated_passages(docs).collect())
    assert found == [(2, 1), (3, 1), (3, 1)]


def test_changed_passage_after_a_longer_shared_one(spark):
    text = lambda name, n: [f"{name}{i}" for i in range(n)]
    long, brief = text("l", 1000), text("b", 51)
    changed = [*brief[:25], "other", *brief[26:]]
    docs = spark.createDataFrame([(1, " ".join(long + text("x", 100) + brief)), (2, " ".join(long + text("y", 100) + changed))], "doc_id long, text string")
    found = sorted((r.first_word, r.words) for r in repeated_passages(docs).collect())
    assert found == [(0, 1000), (1100, 51)]


def test_passage_whose_halves_occur_earlier_in_other_texts(spark):
    text = lambda name, n: [f"{name}{i}" for i in range(n)]
    passage = text("p", 55)
    rows = [passage[:35] + text("a", 20), passage[20:] + text("b", 20), text("c", 20) + passage, text("d", 30) + passage, ["same"] * 90, text("e", 9) + ["same"] * 200]
    docs = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows, 1)], "doc_id long, text string")
    found = repeated_passages(docs).collect()
    [(first, words)] = [(r.first_word, r.words) for r in found if (r.doc_id, r.source_id) == (4, 3)]
    assert (first, words) == (30, 55)
    # A run of one repeated word is covered by few passages.
    run = [r for r in found if (r.doc_id, r.source_id) == (6, 5)]
    assert {i for r in run for i in range(r.first_word, r.first_word + r.words)} == set(range(9, 209)) and len(run) < 12


def test_every_exact_repeat_of_the_wanted_length_and_none_shorter(spark):
    rng = random.Random(12)
    pool, rows = [[f"p{i}x{j}" for j in range(80)] for i in range(12)], []
    for d in range(80):
        text = []
        for _ in range(rng.randint(0, 5)):
            text += rng.choice(pool)[: rng.choice([10, 20, 31, 40, 70])] + [f"u{d}x{rng.random()}".replace(".", "") for _ in range(rng.randint(1, 40))]
        rows.append(text)
    least, seen, want = 30, set(), {}
    for d, text in enumerate(rows):
        runs = [(i, tuple(text[i : i + least])) for i in range(len(text) - least + 1)]
        want[d] = {j for i, run in runs if run in seen for j in range(i, i + least)}
        seen |= {run for _, run in runs}
    docs = spark.createDataFrame([(d, " ".join(text)) for d, text in enumerate(rows)], "doc_id long, text string").repartition(3)
    found = repeated_passages(docs, words=least).collect()
    covered = {d: set() for d in want}
    for r in found:
        assert r.words >= least and r.matched <= r.words
        covered[r.doc_id] |= set(range(r.first_word, r.first_word + r.words))
        ends = lambda text, first, n: (text[first], text[first + n - 1])
        assert ends(rows[r.doc_id], r.first_word, r.words) == ends(rows[r.source_id], r.source_first, r.source_words)
    assert sum(map(len, want.values())) > 500 and all(want[d] <= covered[d] for d in want)


def test_repeat_of_which_an_even_earlier_text_holds_almost_all(spark):
    text = lambda name, n: [f"{name}{i}" for i in range(n)]
    for seed in range(3):
        passage = text(f"p{seed}x", 52)
        rows = [text("a", 20) + passage[3:49] + text("b", 20), text("c", 30) + passage + text("d", 9), text("e", 5) + passage + text("f", 40), text("g", 70)]
        docs = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows, 1)], "doc_id long, text string")
        assert [tuple(r) for r in repeated_passages(docs).collect()] == [(3, 5, 52, 2, 30, 52, 52)]


def test_best_end_equals_a_plain_search():
    rng = random.Random(7)
    for _ in range(50):
        tree, ends, oldest = passages.Ends(), [], 0
        for chain in range(60):
            oldest += rng.randint(0, 3)
            ends.append((rng.randrange(passages._SPAN), rng.randint(1, 99) / 4, oldest + rng.randint(0, 20), chain))
            tree.add(*ends[-1])
            lo = rng.randint(-passages._SPAN + 1, passages._SPAN - 1)
            hi = lo + passages._SPAN - 1
            want = max([(score, n) for place, score, at, n in ends if lo <= place <= hi and at >= oldest], default=(0.0, -1))
            assert tree.best(lo, hi, oldest)[0] == want[0]
