"""Each operator on small, odd tables. All texts here are made up for the tests."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from railpulse.llm import fingerprints, language, licences, mixing, near_duplicates, packing, quality, sharding, topk, toxicity
from railpulse.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, size string, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, very long and repeated texts, null keys, and columns named like the operators' own."""
    texts = [None, "", " \n\t", "one", "One two", sentence(1, 300), sentence(1, 300), sentence(2, 40_000), "é ü 漢字 <|endoftext|>"]
    texts += [sentence(1, 299) + " changed", sentence(3, 50), sentence(3, 50).upper()]
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5]], DOCS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(3, 1, 0), (5, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")


def test_top_k_equals_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = {i: [float(x) for x in rng.choice([0, 0, 0.25, -0.5, 1], 6)] for i in range(60)}
    vectors |= {60: None, 61: [1.0, None], 62: [float("nan")] * 6, 63: [float("inf")] * 6, 64: vectors[1], 65: [0.5, 0.5], 66: []}
    rows = spark.createDataFrame([*vectors.items(), (1, vectors[1])], "id long, v array<double>")
    got = topk.top_k(rows.select("id", topk.whole_steps(F.col("v")).alias("vector")), F.col("id") % 5 == 0, 4, block_rows=9)
    whole = {i: [int(x * 256) for x in v] for i, v in vectors.items() if i not in (60, 61, 62, 63)}
    want = []
    for q in (i for i in whole if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:4], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def shingles(text, k):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + k]) for i in range(max(len(words) - k + 1, 1))} if words else set()


@pytest.mark.parametrize("limits", [(4096, 1 << 23), (10, 1 << 23), (4096, 2000)])
def test_near_duplicates_equal_brute_force(spark, odd, limits):
    """Also when nodes hold only a few documents or shingles, so that they branch down to the last depth."""
    rng = random.Random(5)
    base, rows = sentence(9, 120).split(), []
    for i in range(100, 140):
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = f"w{rng.random()}"
        rows.append((i, " ".join(words)))
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = near_duplicates.near_duplicates(docs, 3, 85, *limits).collect()
    sets = {r.doc_id: shingles(r.text, 3) for r in docs.collect()}
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == sorted(
        (r.doc_id, len(sets[r.doc_id]), least[r.doc_id], least[r.doc_id] == r.doc_id) for r in docs.collect()
    )


def test_near_duplicates_among_many_unlike_texts_with_a_long_common_passage(spark):
    """Any two share 70 % of their shingles, and each has one partner that shares just over 85 %."""
    passage, rows = sentence(30, 86), []
    for i in range(300):
        own = [f"w{i}x{j}" for j in range(26)]
        rows += [(2 * i, " ".join([passage, *own[:18]])), (2 * i + 1, " ".join([passage, *own[:10], *own[18:]]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, 3, 85, node_rows=16).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(600)}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (sentence(i, 60) for i in range(20, 24))
    rows = [(3, a), (5, a), (5, b), (6, c), (6, c), (None, d), (None, d), (None, c), (None, None), (8, None)]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(3, a), (5, b), (6, c), (None, d), (None, None), (8, None)])


def test_components_of_chain_star_and_ring(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 130)] + [(201, 202), (202, 203), (203, 201), (7, 7)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 130)} | {202: 201, 203: 201}


def test_fingerprints_meet_the_window_guarantee(spark):
    common, a, b = sentence(11, 30)[:95], sentence(12, 80), sentence(13, 80)
    texts = [a + common + b, b[::-1] + common, a, None, "", "short", "aaaa" * 100]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("f", fingerprints.fingerprint(F.col("text")))
    prints = [r.f for r in rows.orderBy("id").collect()]
    assert set(prints[0].hashes) & set(prints[1].hashes)
    assert prints[3].hashes == prints[4].hashes == [] and len(prints[5].hashes) == 1
    assert prints[6].positions[0] == fingerprints.WINDOW - 1  # of equal hashes the rightmost
    for text, kept in zip(texts, prints):
        ends = [-1, *kept.positions, max(len(text or "") - fingerprints.GRAM + 1, 0)]
        assert max(b - a for a, b in zip(ends, ends[1:])) <= fingerprints.WINDOW


def test_short_texts_share_fingerprints_with_edited_ones(spark):
    rows = [(sentence(i, 12)[:40], sentence(i, 12)[:20] + sentence(i + 500, 12)[:20]) for i in range(50)]
    prints = [fingerprints.fingerprint(F.col(c))["hashes"] for c in ("a", "b")]
    shared = spark.createDataFrame(rows, "a string, b string").select(fingerprints.likeness(*prints).alias("share"))
    assert all(0 < r.share < 1 for r in shared.collect())


def test_classifiers_learn_from_held_in_rows(spark):
    rng = random.Random(1)
    rows = [(i, sentence(i, 60) + (" vile" + rng.choice(["ness", "st"]) if i % 3 == 0 else ""), i % 3 == 0) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    marks = spark.createDataFrame([(i, int(bad), int(not bad)) for i, _, bad in rows], "doc_id long, toxic int, quality int")
    scores = docs.select("doc_id", toxicity.toxicity(docs, marks, F.col("text")).alias("t"), quality.quality(docs, marks, F.col("text")).alias("q"))
    held_out = [r for r in scores.collect() if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert all((r.t >= 0.5) == (r.doc_id % 3 == 0) for r in held_out)
    assert all((r.q >= 0.3) == (r.doc_id % 3 != 0) for r in held_out)


def test_classifiers_learn_what_only_a_pair_of_words_tells(spark):
    """Either word alone says nothing: texts with both or neither are the marked ones."""
    rng = random.Random(6)
    pairs = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(3000)]
    rows = [(i, " ".join([sentence(i, 15), *["brask"] * a, sentence(-i, 15), *["quolm"] * b])) for i, (a, b) in enumerate(pairs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame([(i, int(a == b)) for i, (a, b) in enumerate(pairs)], "doc_id long, toxic int")
    scores = docs.select("doc_id", toxicity.toxicity(docs, marks, F.col("text")).alias("t")).collect()
    held_out = [r for r in scores if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert sum((r.t >= 0.5) == (pairs[r.doc_id][0] == pairs[r.doc_id][1]) for r in held_out) >= 0.98 * len(held_out)


def test_language_of_unseen_texts(spark):
    parts = {"aa": ["ba", "lo", "mi"], "bb": ["schu", "ung", "kei"], "cc": ["que", "éau", "oix"]}
    rng = random.Random(2)
    rows = [(i, " ".join("".join(rng.choices(parts[l], k=3)) for _ in range(30)), l) for i, l in enumerate([*parts] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 34 !", "aa")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.detect_language(docs, language.learn_languages(docs)).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert {found[i].lang_pred for i in (900, 901)} == {"und"}


def test_mix_comes_near_targets_for_any_strata(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "a", "a", "b", None]), rng.randint(0, 40)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long")
    for stratum_rows in (100, 10_000):
        got = mixing.mix(docs, F.col("source"), F.col("words"), stratum_rows=stratum_rows).select("row.*", "mix.*").collect()
        size, taken, target = Counter(), Counter(), {}
        for r in got:
            size[r.source] += r.words
            taken[r.source] += r.words * r.copies
            target[r.source] = r.target
            assert 0 <= r.copies <= 3
        assert len(got) == 3000 and abs(sum(target.values()) - sum(size.values())) < 1e-6
        assert all(abs(taken[s] - target[s]) <= 40 + 0.01 * target[s] for s in size)
        free = [s for s in size if target[s] < 3 * size[s] - 1e-6]
        weight = {"a": 1, "b": 2, None: 3}
        assert len({round(target[s] / weight[s], 3) for s in free}) <= 1


def test_shards_hold_every_row_once(spark, odd, scratch):
    rows = sharding.write_shards(odd, f"{scratch}/shards", shards=3, bucket_bytes=1000)
    got = rows.select("row.*", "shard", "slot").collect()
    assert sorted(map(str, (r[:-2] for r in got))) == sorted(map(str, map(tuple, odd.collect())))
    for shard, n in Counter(r.shard for r in got).items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    moved = spark.range(2000).select(sharding.shard_of(F.col("id"), 3).alias("a"), sharding.shard_of(F.col("id"), 4).alias("b")).collect()
    assert {r.b for r in moved if r.a != r.b} == {3} and {r.a for r in moved} == {0, 1, 2}


def test_packed_pieces_cover_every_token_once(odd):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = odd.dropDuplicates(["doc_id"])
    ids = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    pieces = packing.pack(packing.token_pieces(docs), group_pieces=20).collect()
    whole, used = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(whole.setdefault(p.doc_id, [])) and p.length == len(p.ids) // 4
        whole[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert whole == ids
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used.get(p.sequence_id, 0)
        used[p.sequence_id] = p.offset + p.length
    assert max(used.values()) <= packing.CAPACITY
    assert all(sum(packing.cuts(n)) == n and min(packing.cuts(n)) > 0 for n in range(1, 3000))


def test_licence_notices_with_spans_and_changes(spark):
    text = f"{sentence(1, 40)}\nLicensed under the  APACHE License, Version 2.0.\n{sentence(2, 40)} Released under the MIT License! "
    texts = [text, "Released under the new MIT License", sentence(5, 500) + " license under version", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", licences.licence_notices(F.col("text")).alias("n"))
    found = [r.n for r in rows.orderBy("id").collect()]
    assert [(n.licence, text[n.start : n.end]) for n in found[0]] == [
        ("Apache-2.0", "Licensed under the  APACHE License, Version 2.0."),
        ("MIT", "Released under the MIT License!"),
    ]
    assert [n.licence for n in found[1]] == ["MIT"] and found[2:] == [[], [], []]


def test_licences_and_versions_are_told_apart(spark):
    gpl = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
    gpl += "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    want = {
        "Released under the BSD License": ["BSD"],
        "Licensed under CC BY-SA 4.0": ["CC-BY-SA-4.0"],
        "Licensed under CC BY-NC 4.0": ["CC-BY-NC-4.0"],
        "Licensed under the Apache License, Version 1.1": [],
        gpl.format("", 2): ["GPL-2.0"],
        gpl.format("", 3): ["GPL-3.0"],
        gpl.format("Lesser ", 3): ["LGPL-3.0"],
        gpl.format("Affero ", 3): ["AGPL-3.0"],
    }
    for name, text in licences.FULL_TEXTS.items():
        want["Some words before. " + re.sub("[{}]", "", text) + " And some after."] = [name]
    rows = spark.createDataFrame(list(enumerate(want)), "id int, text string").select("id", licences.licence_notices(F.col("text")).alias("n"))
    found = {r.id: [n.licence for n in r.n] for r in rows.collect()}
    for i, names in enumerate(want.values()):
        assert sorted(set(found[i])) == names


def test_alignment_is_rising_and_equal():
    rng = random.Random(8)
    for _ in range(200):
        a, b = ([rng.randint(0, 12) for _ in range(rng.randint(0, 20))] for _ in range(2))
        pairs = licences.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))


def test_pipeline_on_odd_and_empty_tables(spark, odd, labels, scratch):
    for name, docs in (("odd", odd), ("empty", odd.where("false"))):
        docs.write.parquet(f"{scratch}/{name}/documents.parquet")
        labels.write.parquet(f"{scratch}/{name}/labels.parquet")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, f"{scratch}/{name}").columns == odd.columns
        assert corpus_pipeline.run(spark, f"{scratch}/{name}").isEmpty() == (name == "empty")


def test_jobs_on_odd_and_empty_tables(spark, odd, labels, scratch):
    jobs = [near_duplicates.document_near_duplicates, toxicity.document_toxicity, quality.document_quality, language.document_language]
    jobs += [mixing.document_mix, sharding.document_shards, licences.document_licences]
    for name, docs in (("odd", odd), ("empty", odd.where("false"))):
        docs.write.parquet(f"{scratch}/{name}/documents.parquet")
        labels.write.parquet(f"{scratch}/{name}/labels.parquet")
        for job in jobs:
            assert job(spark, f"{scratch}/{name}").count() == docs.count(), job
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    empty.write.parquet(f"{scratch}/empty/embeddings.parquet")
    assert topk.embedding_neighbours(spark, f"{scratch}/empty").isEmpty()


def test_mix_hits_targets_beside_very_large_documents(spark):
    # Sizes are made up: a few documents hold most of their source.
    sizes = {"a": [20_000, 9_000, 7_000] + list(range(1, 200)), "b": [50] * 400 + [30_000], "c": [5] * 10, None: [0, 0]}
    docs = spark.createDataFrame([(s, n) for s, every in sizes.items() for n in every], "source string, words long")
    for seed in range(3):
        for stratum_rows in (50, 10_000):
            rows = mixing.mix(docs, F.col("source"), F.col("words"), seed=seed, stratum_rows=stratum_rows).select("row.source", "mix.*")
            by_source = rows.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")), F.first("target"), F.max("copies"), F.count("*"))
            for source, taken, target, most, n in by_source.collect():
                assert abs(taken - target) <= 0.03 * target and most <= 3 and n == len(sizes[source])


def test_short_licence_marks_are_found(spark):
    # Made-up lines that carry real licence marks.
    marks = {
        "// SPDX-License-Identifier: MIT": "MIT",
        "x = 1  # SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "/* SPDX-License-Identifier: GPL-2.0-only */": "GPL-2.0",
        "The tool is free under GPLv3, as are its parts.": "GPL-3.0",
        "It is offered as GPL-3.0-or-later": "GPL-3.0",
        "Uses LGPLv2.1 parts": "LGPL-2.1",
        "You may share it by the Creative Commons Attribution 4.0 International License if you like": "CC-BY-4.0",
        "An SPDX-License-Identifier names a licence; MIT is a university.": None,
        "Creative people in the commons give attribution in 4.0 seconds": None,
    }
    docs = spark.createDataFrame([(text,) for text in marks], "text string")
    rows = docs.select("text", licences.licence_notices(F.col("text")).alias("n")).collect()
    assert {r.text: [n.licence for n in r.n] for r in rows} == {text: [name] if name else [] for text, name in marks.items()}
