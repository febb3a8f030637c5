"""Corpus operators against brute force, exact round trips and small odd tables.

All texts here are made up for the tests, personal data and insults included."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeshore.llm import (bpe, contamination, language, licences, near_duplicates, neighbours, personal_data, repeats,
                           sharding, toxicity)

SCHEMA = "doc_id bigint, text string, lang string, score double, shard string"


def table(spark, texts, langs=None):
    """Documents with columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, langs[i] if langs else None, 0.5, "x") for i, t in enumerate(texts)], SCHEMA)


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(count)]


LONG = " ".join(words(1, 30_000))
ODD = [None, "", " \n ", "?!", "one", "one", LONG, "Ünï ✓ código"]


def test_ids_and_decoded_text_equal_the_library(spark):
    texts = [*ODD, "don't STOP <|endoftext|>x 12", "aaaa" * 50, "a\x1cb", "ΑΣ"]
    reference = Tokenizer.from_file(bpe.vocabulary_path())
    got = {r.doc_id: r for r in bpe.encode_documents(table(spark, texts), bpe.vocabulary_path()).collect()}
    for i, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert (got[i].n_tokens, got[i].ids) == (len(ids), ids)
        assert got[i].decoded == reference.decode(ids, skip_special_tokens=False)


def test_shards_hold_every_row_once_and_grow_into_the_new_shard_only(spark, tmp_path):
    docs = table(spark, ODD + words(2, 300))
    sharding.write_shuffled(docs, str(tmp_path / "a"), 7, bucket_bytes=500)
    rows = sharding.shard_digests(spark.read.parquet(str(tmp_path / "a")), 7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(ODD) + 300))
    for shard in range(7):
        slots = [r.slot for r in rows if r.shard == shard]
        assert sorted(slots) == list(range(len(slots)))
    larger = {r.doc_id: r.s for r in docs.select("doc_id", sharding.shard_of("doc_id", 8).alias("s")).collect()}
    assert all(r.grown_shard == larger[r.doc_id] and larger[r.doc_id] in (r.shard, 7) for r in rows)


def runs_of_five(text: str | None) -> frozenset:
    found = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
    return frozenset(tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()


def test_groups_of_near_copies_equal_all_pairs(spark):
    rng = random.Random(4)
    texts: list[str | None] = list(ODD)
    for seed in range(12):
        base = words(seed + 10, rng.randint(6, 150))
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets, top = [runs_of_five(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = sets[a] | sets[b]
        if (len(sets[a] & sets[b]) >= 0.8 * len(both)) if both else texts[a] is not None and texts[a] == texts[b]:
            old, new = max(top[a], top[b]), min(top[a], top[b])
            top = [new if t == old else t for t in top]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    assert got == dict(enumerate(top))


def test_near_copies_with_a_line_repeated_in_one_only_are_grouped(spark):
    texts = []
    for seed in range(20):
        base, line = words(seed + 100, 300), words(seed + 200, 10)
        texts += [" ".join(base + 200 * line), " ".join([*base[:150], "changed", *base[151:], *line, *line])]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    assert got == {i: i - i % 2 for i in range(40)}


def test_licences_are_found_by_likeness(spark):
    texts = [*ODD, "Text.\nreleased UNDER the MIT license\nmore text", "x\n\nAll rights reserved.", "the license of a driver"]
    got = {(r.doc_id, r.licence) for r in licences.scan_licences(table(spark, texts)).collect()}
    assert got == {(len(ODD), "MIT"), (len(ODD) + 1, "all-rights-reserved")}


def test_licences_within_lines_and_over_paragraphs_are_found(spark):
    mit = next(t for name, t in licences.TEMPLATES if name == "MIT" and len(t) > 500)
    parts = mit.replace("conditions: ", "conditions:\n\n").replace("conditions:\n", "conditions:\n\n").replace("Software. THE", "Software.\n\nTHE")
    other = " ".join(words(16, 500))
    texts = ["This package is released under the MIT License, see the file LICENSE for details.",
             f"{other}\n\n{parts}\n\n{other}", f"{parts}\n\nCopyright of somebody else\n\n{parts.replace('charge', 'cost')} {other}"]
    got = sorted((r.doc_id, r.licence, round(r.dice, 2), r.passage) for r in licences.scan_licences(table(spark, texts)).collect())
    assert got[:2] == [(0, "MIT", 1.0, "released under the MIT License,"), (1, "MIT", 1.0, parts)]
    assert [(g[0], g[1]) for g in got[2:]] == [(2, "MIT")] * 2


def test_lesser_and_affero_licences_are_told_from_the_general_one(spark):
    texts = [f"This work is licensed under the GNU {kind}General Public License, version 3." for kind in ("", "Lesser ", "Affero ")]
    got = {r.doc_id: r.licence for r in licences.scan_licences(table(spark, texts)).collect()}
    assert got == {0: "GPL-3.0", 1: "LGPL-3.0", 2: "AGPL-3.0"}


def test_reordered_benchmark_passages_are_found(spark):
    item = words(5, 24)
    texts = [*ODD, " ".join([*words(6, 40), *item, *words(7, 9)]), " ".join([*item[12:], "x", *item[:12]]), " ".join(item[:8])]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, None), (3, "too short")], "item_id int, text string")
    got = {r.doc_id: r.coverage for r in contamination.find_passages(table(spark, texts), benchmark).collect()}
    assert got == {len(ODD): 1.0, len(ODD) + 1: 1.0}
    kept = contamination.drop_contaminated(table(spark, texts), benchmark)
    assert kept.columns == ["doc_id", "text", "lang", "score", "shard"]
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - set(got)
    assert contamination.find_passages(table(spark, texts), benchmark.limit(0)).count() == 0


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            total = sum(d if i % 2 == 0 else (2 * d) % 10 + 2 * d // 10 for i, d in enumerate(map(int, reversed(digits))))
            if {"email": True, "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255,
                    "card": 13 <= len(digits) <= 19 and total % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((kind, *m.span()))
    return found


def test_personal_data_equals_plain_patterns():
    rng, finder = random.Random(3), personal_data.Finder()
    parts = ["1", "20", "9", ".", ".", "@", "+", " ", "-", "a", "b.c", "(", "255", "4111111111111111", "é"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(30)))
        assert [s for s in finder.spans(text) if s[0] in PATTERNS] == plain_spans(text)


def test_personal_data_is_masked_and_columns_stay(spark):
    texts = [*ODD, "ask jo@mail.example.com or +1 (555) 010-0000", "IBAN: GB82 WEST 1234 5698 7654 32, https://u:pw@h.example/x"]
    got = personal_data.mask_personal_data(table(spark, texts))
    assert got.columns == ["doc_id", "text", "lang", "score", "shard"]
    assert [r.text for r in got.orderBy("doc_id").collect()] == [*ODD, "ask [email] or [phone]", "IBAN: [iban], https://[login]/x"]  # the password and host read as an address too


def test_logins_of_any_length_are_masked():
    # made-up credentials
    finder, secret = personal_data.Finder(), "s3cr:t" * 500
    for login in (":secret", f"u:{secret}", f"{'u' * 100}:pw"):
        text = f"see redis://{login}@cache:6379 now"
        assert personal_data.masked(text, finder.spans(text)) == "see redis://[login]@cache:6379 now"
    assert not finder.spans("http://host:x/a@b " + "://" * 1000 + "a:" * 100_000)


def test_toxic_words_are_learned_from_whole_documents():
    rng, common = random.Random(8), words(9, 400)
    insults = ["blarghead", "snotlump", "grubface"]
    text = lambda *more: " ".join(rng.sample(common, 40) + list(more))
    texts = [text() for _ in range(150)] + [text(rng.choice(insults)) for _ in range(100)]
    scorer = toxicity.Scorer(toxicity.train(texts, [0] * 150 + [1] * 100))
    assert min(scorer.score([text(x) for x in [*insults, "b.l.a.r.g.h.e.a.d", "s n o t l u m p"]])) >= 0.5
    assert np.mean([s < 0.5 for s in scorer.score([text() for _ in range(100)])]) >= 0.98
    assert scorer.score([None, "", "?"])[:2] == [0.0, 0.0]
    assert toxicity.Scorer(toxicity.train(["a"], [0])).score(["a"])[0] < 0.5


def test_an_insult_quoted_in_clean_documents_is_learned():
    rng, common = random.Random(12), words(13, 400)
    text = lambda *more: " ".join(rng.sample(common, 40) + list(more))
    # made-up insults, each of them in a clean document too
    insults = ["blarghead", "snotlump", "grubface"]
    texts = [text() for _ in range(147)] + [text(x) for x in insults] + [text(rng.choice(insults)) for _ in range(100)]
    scorer = toxicity.Scorer(toxicity.train(texts, [0] * 150 + [1] * 100))
    assert min(scorer.score([text(x) for x in insults])) >= 0.5
    assert np.mean([s < 0.5 for s in scorer.score([text() for _ in range(100)])]) >= 0.98


def test_an_insult_late_in_a_long_document_is_learned(spark):
    rng, common = random.Random(14), words(15, 400)
    text = lambda *more: " ".join(rng.choices(common, k=4000) + list(more))
    texts = [text(*["blarghead"] * (i % 2)) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id bigint, toxic int")
    scorer = toxicity.Scorer(toxicity.fit(table(spark, texts), labels))
    scores = scorer.score([text(), text("blarghead"), text()])
    assert [s >= 0.5 for s in scores] == [False, True, False]


def test_suffixes_are_sorted():
    rng = random.Random(1)
    for _ in range(3000):
        letters = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(1, 14))]
        assert repeats.suffix_array(letters) == sorted(range(len(letters)), key=lambda i: letters[i:])


@pytest.mark.parametrize("large", [5_000, 1])
def test_repeated_passages_equal_counting_every_string(spark, monkeypatch, large):
    monkeypatch.setattr(repeats, "LARGE_GROUP", large)
    shared = " ".join(words(20, 120))
    texts = [*ODD, shared, *(f"{' '.join(words(s, 40))} é {shared[s:500 + 9 * s]} {' '.join(words(s + 50, 30))}" for s in range(21, 33)),
             "ab" * 500, shared[:399], f"{shared[:450]}{shared[:450]}"]
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    got = {r.doc_id: r for r in repeats.remove_repeats(table(spark, texts)).collect()}
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for p in range(len(d) - 399):
            if counts[d[p:p + 400]] > 1:
                gone[p:p + 400] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~gone])
        assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].kept)) == (len(d), gone.sum(), kept), i


def test_neighbours_reach_the_recall_asked_for(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1200, 16)) * rng.uniform(0.5, 2, (1200, 1))
    vectors[5:40] = vectors[4]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16)]
    docs = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = neighbours.nearest(neighbours.build_index(docs, shard_rows=500), docs.where("vec_id % 20 = 0")).collect()
    hits = 0
    for query in range(0, 1200, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1200), -scores)) if i != query][:20]
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 21))
        assert all(r.score == scores[r.vec_id] for r in own)
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 20 * 60 and {r.query_id for r in got} == set(range(0, 1200, 20))


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet"))
    found = language.identify_documents(docs, language.learn_profiles(docs))
    held = found.join(docs.select("doc_id", "lang"), "doc_id").where(toxicity.held_out(F.col("doc_id")) & F.col("lang").isNotNull())
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.95
    odd = {r.doc_id: r.lang_pred for r in language.identify_documents(table(spark, ODD), language.learn_profiles(docs)).collect()}
    assert [odd[i] for i in range(4)] == ["und"] * 4


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert near_duplicates.near_duplicate_classes(docs).count() == 0
    assert repeats.remove_repeats(docs).count() == 0
    assert neighbours.nearest(neighbours.build_index(none), none).count() == 0
    assert toxicity.score_documents(docs, toxicity.fit(docs, labels)).count() == 0
    assert language.identify_documents(docs, language.learn_profiles(docs)).count() == 0
    sharding.write_shuffled(docs, str(tmp_path / "none"), 3)


def test_every_character_is_split_as_in_the_library():
    reference = Tokenizer.from_file(bpe.vocabulary_path())
    encoder = bpe.Encoder(bpe.Vocabulary(bpe.vocabulary_path()))
    texts = [f"a{chr(c)}1" for c in range(0x21, 0x34000) if not 0xD800 <= c < 0xE000]
    found = encoder.encode(texts)
    different = [t for t, ids, own in zip(texts, reference.encode_batch(texts, add_special_tokens=False), found) if ids.ids != own.tolist()]
    assert different == []


def test_an_empty_table_has_no_shards(spark, tmp_path):
    docs = table(spark, []).select("doc_id", "text")
    sharding.write_shuffled(docs, str(tmp_path / "none"), 4)
    assert sharding.shard_digests(sharding.read_shards(spark, str(tmp_path / "none"), docs.schema), 4).collect() == []


def test_equal_neighbours_rank_by_id(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [1.0, *rng.permutation([2.0, 0.0, 0.0, 0.0, 0.0, 1.0, 3.0]).tolist()]) for i in range(1, 61)] + [(0, [1.0] + [0.0] * 7)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest(neighbours.build_index(vectors), vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(1, 21)) and {r.score for r in found} == {1.0}
