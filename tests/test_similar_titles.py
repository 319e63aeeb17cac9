"""Similar word sets, compared with every pair of sets."""

import random
from itertools import combinations

import pytest

from batchworks.plans.similar_titles import similar_word_sets, word_groups, word_sets


@pytest.mark.parametrize("percent", [75, 50, 100])
def test_pairs_match_a_comparison_of_all(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(60)] + ["é", "", "list"]
    sets = {frozenset(rng.sample(vocabulary, rng.choice([1, 2, 3, 4, 5, 8, 14, 40]))) for _ in range(120)}
    for base in rng.sample(sorted(sets, key=sorted), 40):  # near copies of every size
        changed = set(base) - set(rng.sample(sorted(base), len(base) // 6)) | set(rng.sample(vocabulary, 1))
        sets.add(frozenset(changed))
    rows = [(sorted(words, key=str.encode), i + 1) for i, words in enumerate(sets)]
    expected = set()
    for (a, n), (b, m) in combinations(rows, 2):
        shared = len(set(a) & set(b))
        if 100 * shared >= percent * (len(a) + len(b) - shared):
            pair = sorted([(" ".join(a), n), (" ".join(b), m)], key=lambda side: side[0].encode())
            expected.add((pair[0][0], pair[1][0], pair[0][1], pair[1][1], shared / (len(a) + len(b) - shared)))
    found = similar_word_sets(spark.createDataFrame(rows, "words array<string>, titles long"), percent).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_a_common_word_alone_joins_nothing():
    for size in range(1, 40):
        words = [f"w{i}" for i in range(size - 1)] + ["list"]  # the most frequent word comes last
        groups = list(word_groups(words, 75))
        assert all(group != ("list",) for *_, group in groups) and len(groups) < 1500


def test_word_sets_leave_out_stop_words_order_and_case(spark):
    titles = spark.createDataFrame([("The_Cat (film)",), ("film:cat cat",), ("the",), (None,), ("-",), ("The cat",)], "title string")
    stops = spark.createDataFrame([("the",), (None,)], "word string")
    found = {tuple(r.words): r.titles for r in word_sets(titles, stops).collect()}
    assert found == {("cat", "film"): 2, ("cat",): 1}
    assert word_sets(titles, stops.where("false")).where("array_contains(words, 'the')").count() == 3
