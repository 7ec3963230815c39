import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloop.llm.credentials import credential_spans, credentials
from creditloop.llm.folds import fold
from creditloop.llm.language import document_languages, fit_language_model, predict_language
from creditloop.llm.mixing import mix_documents, mix_sources, repeat_documents, word_targets
from creditloop.llm.packing import pack_documents
from creditloop.llm.personal_data import mask_personal_data, masked, personal_data, personal_spans
from creditloop.llm.quality_rules import FULL_POLICY, RULES, ablation, bits, fails, rule_ledger
from creditloop.llm.row_numbers import number_equal_rows
from creditloop.llm.toxicity import ExampleIndex, Postings, document_toxicity, fit_toxicity, score_toxicity
from creditloop.llm.weak_quality import fit_quality, score_quality

ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "word"), (4, "word"), (None, "no id"), (5, "'s 12 <|endoftext|> É"),
    (6, "long " * 30_000), (7, "12345"),
]


@pytest.fixture()
def odd(spark):
    """Nulls, repeated rows, a very long text, and columns named like results."""
    rows = [(i, t, None, "s", 1) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score int")


@pytest.fixture()
def none(odd):
    return odd.limit(0)


def test_personal_data_of_made_up_people():
    card = "4111111111111111"
    text = f"a.b@mail.example.com 10.0.0.7 300.1.1.1, {card} +1 (555) 555-0100"
    base, spans = personal_spans(text)
    assert [(k, text[a:b]) for k, a, b in base] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.7"), ("card", card), ("phone", "+1 (555) 555-0100"),
    ]
    joined = f"+1 (555) 555-0100 {card}"
    assert personal_spans(joined)[0] == []
    assert masked(joined) == "[phone] [card]"
    assert masked("nothing 1 @ + here") == "nothing 1 @ + here"


def test_account_numbers_after_a_space_and_in_groups():
    # Made-up account numbers; the IBANs are those of format descriptions.
    for text, rest in {
        "IBAN: DE89 3704 0044 0532 0130 00": "IBAN: [account]",
        "IBAN GB82 WEST 1234 5698 7654 32 AND MORE": "IBAN [account] AND MORE",
        "iban DE89370400440532013000.": "iban [account].",
        "account number 12345678": "account number [account]",
        "Account No. 12345678": "Account No. [account]",
        "ACCOUNT NUMBER: 12345678": "ACCOUNT NUMBER: [account]",
        "customer id=AB1234567": "customer id=[account]",
        "account 2024-01-05 opened": "account 2024-01-05 opened",
        "IBAN DE88 3704 0044 0532 0130 00": "IBAN DE88 3704 0044 0532 0130 00",
    }.items():
        assert masked(text) == rest


def test_scans_give_a_row_for_every_row(odd, none):
    for scan in (personal_data, credentials):
        assert scan(odd).count() == len(ODD)
        assert scan(none).count() == 0
    assert mask_personal_data(odd).columns == odd.columns
    assert mask_personal_data(odd).where("text is null").count() == 1


def test_weak_credentials_need_a_partner():
    # Made-up credentials.
    assert credential_spans("password=abc1") == ([], [])
    assert [k for k, _, _ in credential_spans("user=bob password=abc1")[1]] == ["identifier", "secret"]
    assert credential_spans("user=bob" + " " * 500 + "password=abc1")[1] == []
    assert [k for k, _, _ in credential_spans("Token: abcdefgh AKIAABCDEFGHIJKL " + "0f" * 16)[0]] == ["assign", "access", "hex"]


def test_long_secrets_are_linked():
    # A made-up token of 4,000 characters.
    token = "aB3xY7" * 666 + "Qz9k"
    spans = credential_spans(f"user=bob {token}")[1]
    assert spans == [("identifier", 0, 8), ("secret", 9, 9 + len(token))]


def test_packing_is_a_round_trip(spark, odd, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(odd.repartition(3), path, length=64, keep_ids=True).collect()
    stream = sorted(rows, key=lambda r: (r["sequence_id"], r["offset"]))
    place, documents = 0, Counter()
    for r in stream:
        assert r["sequence_id"] * 64 + r["offset"] == place and r["length"] == len(r["ids"])
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], dtype="<u4").tobytes())
        place += r["length"]
    text: list[int] = []
    for r in stream:
        text = (text if r["start"] else []) + r["ids"]
        if r["start"] + r["length"] == r["doc_tokens"]:
            documents[r["doc_id"], tuple(text)] += 1
    assert documents == Counter((i, (*tokenizer.encode(t or "", add_special_tokens=False).ids, 2)) for i, t in ODD)
    assert pack_documents(none, path).count() == 0


def test_targets_share_what_small_sources_cannot_take():
    assert word_targets([100, 100, 100], [5, 2, 1]) == [187.5, 75.0, 37.5]
    assert word_targets([10, 500, 90], [5, 2, 1]) == [30, 380.0, 190.0]
    assert word_targets([0, 0], [1, 1]) == [0, 0]


def test_mix_meets_targets_and_repeats(spark, odd, none):
    rows = [(i, "w " * (1 + i % 37), f"s{i % 3}" if i % 10 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = mix_sources(docs, group_rows=100)
    by = {}
    for r in first.collect():
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
        by.setdefault(r["target"], []).append(r["taken"])
    assert len(by) == 4 and all(abs(sum(taken) - target) <= 37 for target, taken in by.items())
    again = mix_sources(docs.repartition(7), group_rows=100)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    assert repeat_documents(docs, first).count() == sum(r["copies"] for r in first.collect())
    assert mix_sources(odd).count() == len(ODD)
    assert mix_sources(none).count() == 0


def test_mixed_rows_reach_targets_with_null_and_repeated_ids(spark):
    rows = [((None, 7, i)[i % 3], "w " * (1 + i % 37), f"s{i % 2}") for i in range(600)]
    docs = spark.createDataFrame(rows + rows[:50], "doc_id long, text string, source string")
    targets = {r["source_size"]: r["target"] for r in mix_sources(docs).collect()}
    sizes, taken = Counter(), Counter()
    for r in docs.collect():
        sizes[r["source"]] += len(r["text"].split())
    mixed = mix_documents(docs)
    for r in mixed.collect():
        taken[r["source"]] += len(r["text"].split())
    assert mixed.columns == docs.columns and len(targets) == len(sizes) == 2
    assert all(abs(taken[source] - targets[size]) <= 37 for source, size in sizes.items())
    with pytest.raises(Exception, match="null or repeated"):
        repeat_documents(docs, mix_sources(docs)).collect()


def test_rule_ledger_equals_plain_python(spark, odd, none):
    texts = ["a b c a b c a", "x\nx\n \n\nx y", "# $ a|b", "a a a a a", "a b c d", "é 𝔘 z\x0bq", "A B\r\nA B\r\n"]
    rows = [(i, t) for i, t in enumerate(texts)]
    for r in rule_ledger(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        text = texts[r["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
        )
    assert rule_ledger(odd).count() == len(ODD)
    assert rule_ledger(none).count() == 0


def test_ablation_counts_documents_by_rule(spark):
    ledger = spark.createDataFrame([(0,), (bits("symbols"),), (bits("symbols", "capitals"),)], "failures long")
    found = {r["rule"]: (r["failed"], r["only_this"]) for r in ablation(ledger, FULL_POLICY).collect()}
    assert found["symbols"] == (2, 1) and found["capitals"] == (1, 0) and len(found) == len(RULES)
    assert ledger.where(fails(FULL_POLICY)).count() == 2


def test_languages_of_held_out_documents(spark, small, odd, none):
    found = document_languages(spark, small).join(spark.read.parquet(f"{small}/documents.parquet"), "doc_id")
    held_out = found.where("held_out and lang is not null").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in held_out) >= 0.9 * len(held_out)
    assert fit_language_model(odd) is None
    assert {r["lang_pred"] for r in predict_language(odd, None).collect()} == {"und"}
    model = fit_language_model(spark.read.parquet(f"{small}/documents.parquet"))
    got = {r["doc_id"]: r["lang_pred"] for r in predict_language(odd, model).collect()}
    assert got[1] == got[2] == got[7] == "und" != got[4]
    assert predict_language(none, model).count() == 0


def test_toxic_documents_of_the_held_out_fold(spark, data_root, odd, none):
    folder = os.path.join(data_root, "sf0.1")
    found = document_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = found.where("held_out").collect()
    toxic = [r["predicted"] for r in rows if r["toxic"]]
    assert sum(toxic) >= 0.8 * len(toxic)
    assert sum(r["predicted"] for r in rows if not r["toxic"]) <= 0.02 * len(rows)
    labels = spark.createDataFrame([(4, 1), (4, None), (7, 0)], "doc_id long, toxic int")
    index = fit_toxicity(odd, labels)
    assert all(0 <= r["score"] <= 1 for r in score_toxicity(odd, index).collect())
    assert score_toxicity(none, index).count() == 0
    assert fit_toxicity(odd, labels.limit(0)) is None


def test_skipped_blocks_change_no_neighbour():
    draw = np.random.default_rng(1)
    vectors = draw.random((500, 40)) * (draw.random((500, 40)) < 0.1) + 1e-3 * np.eye(500, 40)
    vectors = vectors[vectors.any(1)]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    ones = np.ones(len(vectors), dtype=np.int64)
    example, word = np.nonzero(vectors)
    postings = Postings(example, word, vectors[example, word], 40, 16)
    assert len(postings.weight) == np.count_nonzero(vectors)
    index = ExampleIndex(np.arange(40), np.ones(40), postings, ones, ones, list(range(len(vectors))), 0.0, 0.1)
    for vector in vectors:
        found, cosines = index.nearest(vector, 10)
        every = vectors @ vector
        assert np.allclose(cosines, np.sort(every)[::-1][:len(cosines)]) and np.allclose(every[found], cosines)
        assert len(found) == min(10, np.count_nonzero(every))


def test_quality_scorer_needs_no_labels(spark, medium, odd, none):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    scored = score_quality(docs, fit_quality(docs)).join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id")
    rows = [(r["quality"], r["quality_score"] >= 0.5) for r in scored.select("quality", "quality_score").collect()]
    assert sum(kept == bool(quality) for quality, kept in rows) >= 0.97 * len(rows)
    model = fit_quality(odd)
    assert score_quality(odd, model).where("quality_score between 0 and 1").count() == len(ODD)
    assert score_quality(none, model).count() == 0
    assert fit_quality(none) is None


def test_folds_are_checksums_of_the_id_as_text(spark):
    rows = spark.range(50).select("id", fold("id", 5).alias("fold")).collect()
    assert all(r["fold"] == zlib.crc32(str(r["id"]).encode()) % 5 for r in rows)


def test_equal_rows_are_dealt_to_many_groups(spark):
    # One made-up document fills most of a source, in several partitions.
    rows = [(1, "a b c", "s")] * 5000 + [(i, "w " * (1 + i % 9), "st"[i % 2]) for i in range(2, 1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(6)
    parts = docs.select("doc_id", F.spark_partition_id().alias("part"))
    numbers = number_equal_rows(parts, "doc_id", "part", "twin").groupBy("doc_id").agg(F.count("*").alias("n"), F.count_distinct("twin").alias("distinct"), F.max("twin").alias("last"))
    assert numbers.where("n != distinct or n != last + 1").count() == 0 and numbers.agg(F.max("n")).first()[0] == 5000

    first, again = (sorted(map(tuple, mix_sources(d, group_rows=100).collect())) for d in (docs, docs.repartition(3)))
    assert first == again and len(first) == len(rows)
    taken = Counter()
    for row in mix_sources(docs, group_rows=100).collect():
        taken[row["target"]] += row["taken"]
    assert len(taken) == 2 and all(abs(words - target) <= 5 for target, words in taken.items())
