import random
import re

import numpy as np
import pytest

from creditloop.llm.near_duplicates import NearDuplicateSettings, _still_open, first_copies, likely_similarity, near_duplicates, registers
from creditloop.llm.words import mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, width, percent):
    """Components by comparing every pair of shingle sets."""
    sets = {}
    for key, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        spans = range(max(len(words) - width + 1, 1)) if words else ()
        sets[key] = {tuple(words[i:i + width]) for i in spans}
    root = {key: key for key in sets}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                first, second = sorted((find(a), find(b)))
                root[second] = first
    return {key: (len(sets[key]), find(key)) for key in sets}


def made_up_documents():
    """Invented texts: copies, edits of several strengths, a common passage, and odd rows."""
    draw = random.Random(5)
    lexicon = [f"w{i}" for i in range(400)]
    rows, passage = [], draw.choices(lexicon, k=40)
    for group in range(12):
        first = draw.choices(lexicon, k=draw.choice([6, 30, 120]))
        for copy in range(70 if group == 0 else 6):
            words = [draw.choice(lexicon) if draw.random() < 0.015 * (copy % 5) else w for w in first]
            rows.append(" ".join(words).upper() if copy == 3 else "\n".join(words))
    rows += [" ".join(draw.choices(lexicon, k=60) + passage) for _ in range(10)]
    rows += [None, "", " \t", "one", "One", "one two", "é x a b c", "x " * 5000]
    return list(enumerate(rows))


@pytest.mark.parametrize("width", [4, 5])
def test_components_equal_a_comparison_of_all_pairs(spark, width):
    rows = made_up_documents()
    docs = spark.createDataFrame([(k, t, 0, "x") for k, t in rows], "doc_id long, text string, n_shingles int, band string")
    settings = NearDuplicateSettings(width=width, pair_bucket=8, block=16)
    found = near_duplicates(docs, settings=settings).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected(rows, width, 80)
    assert all(r["kept"] == (r["component_id"] == r["doc_id"]) for r in found)


def test_linked_members_are_not_compared_again(spark):
    members = spark.createDataFrame([("g", i) for i in range(100)] + [("h", i) for i in range(200, 240)], "component string, id long")
    # Group g: two clusters of 40 and 30, one too small for a block, and single members.  Group h: linked throughout.
    clusters = [(i, 0) for i in range(40)] + [(i, 40) for i in range(40, 70)] + [(i, 70) for i in range(70, 75)] + [(i, 200) for i in range(200, 240)]
    clusters = spark.createDataFrame(clusters, "id long, component long")
    found = {r["id"]: r for r in _still_open(members, clusters, NearDuplicateSettings(block=10)).collect()}
    assert set(found) == set(range(100))
    assert all(r["start"] <= r["block"] < r["stop"] and r["blocks"] == 10 for r in found.values())
    spans = [{(r["start"], r["stop"], r["pooled"]) for i, r in found.items() if a <= i < b} for a, b in ((0, 40), (40, 70), (70, 100))]
    assert spans == [{(3, 7, False)}, {(7, 10, False)}, {(0, 3, True)}]


def test_empty_table_repeated_rows_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f")]
    found = sorted(map(tuple, near_duplicates(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert found == sorted([(1, 2, 1, True), (1, 2, 1, True), (None, 2, None, None), (2, 2, 1, False)], key=str)


def test_one_row_stays_of_each_group_with_null_and_repeated_ids(spark):
    a, b, c = "a b c d e f", "g h i j k l", "m n o p q r"
    rows = [(2, a), (2, a), (1, a), (None, a), (None, b), (None, b), (1, c), (3, c), (4, None), (4, None)]
    kept = first_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (None, b), (1, c), (4, None), (4, None)], key=str)


def test_likelihood_estimate_is_near_the_true_similarity():
    pool = mix(np.arange(1, 3001, dtype=np.uint64))
    a, b = pool[:2000], pool[500:2500]
    sketches = registers(np.concatenate([a, b]), np.array([0, 2000]), 192)
    found = likely_similarity(sketches[:1], sketches[1:], np.array([2000.0]), np.array([2000.0]))
    assert abs(found[0] - 0.6) < 0.13
