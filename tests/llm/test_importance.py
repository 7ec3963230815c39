"""Importance resampling against a plain version of the same rule."""

import hashlib
import math
import random
import re
import zlib

from creditloop.llm.importance import PIECE_BYTES, resample_towards

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def expected(docs, target, percent, min_words, buckets):
    def counts(texts):
        found = [0] * buckets
        for text in texts:
            for f in features(text)[1]:
                found[zlib.crc32(f.encode()) % buckets] += 1
        return found

    s, t = counts(text for _, text in docs), counts(target)
    gains = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    out, long_enough = {}, []
    for doc_id, text in docs:
        words, found = features(text)
        weight = sum(gains[zlib.crc32(f.encode()) % buckets] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(found), weight, score, None]
        if len(words) >= min_words:
            long_enough.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(long_enough)[:len(long_enough) * percent // 100], 1):
        out[doc_id][3] = rank
    return out


def made_up_text(draw, n):
    pieces = ["Loan", "rate", "é", "ÉCOLE", "日本", "a1", "x", "THE", "the"]
    return "".join(draw.choice(pieces) + draw.choice([" ", "  ", ", ", "\n", "_", "\x7f"]) for _ in range(n))


def test_equals_a_plain_version(spark):
    draw = random.Random(3)
    docs = [(i, made_up_text(draw, draw.choice([0, 3, 25, 60]))) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "!!"), (1003, "Rate " * PIECE_BYTES), (1004, "z" * 3 * PIECE_BYTES + " " + "loan " * 30)]
    docs += [(2000 + i, docs[0][1]) for i in range(50)]
    target = [made_up_text(draw, 30) for _ in range(20)] + [None]
    got = resample_towards(
        spark.createDataFrame([(i, text, "x", 1) for i, text in docs], "doc_id long, text string, id string, score int").repartition(5),
        spark.createDataFrame([(text,) for text in target], "text string"), buckets=500,
    )
    found = {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in got.collect()}
    assert found == expected(docs, target, 25, 20, 500)


def test_null_ids_repeats_and_empty_tables(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "a b " * 20)] * 4 + [(1, "a b " * 20)] * 4, schema)
    target = spark.createDataFrame([("a b",)], "text string")
    got = resample_towards(docs, target, percent=50).collect()
    assert len(got) == 8
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4]
    assert resample_towards(docs.limit(0), target).collect() == []
    assert len(resample_towards(docs, target.limit(0)).collect()) == 8
