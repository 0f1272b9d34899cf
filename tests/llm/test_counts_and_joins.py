"""N-gram join, token alignment and phrases against plain versions. All texts here are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from railpulse.llm import alignment, ngram_join, packing, phrases
from tests.llm.test_rows import sentence, shingles

DOCS = "doc_id long, text string, lang string, number string, hub string, word string, n string"
ODD = [None, "", " \n\t", "one", "One two", "é ü 漢字 <|endoftext|> <s>", "a▁b", "x" * 5000, "ab\x00 c", "a.b..c , d"]


def table(spark, texts, langs=("en", None)):
    """Texts with ids from 1, beside columns named like the operators' own."""
    return spark.createDataFrame([(i, t, langs[i % len(langs)], "x", "y", "z", "0") for i, t in enumerate(texts, 1)], DOCS)


def groups(rows, words, percent):
    sets = [(i, shingles(t, words)) for i, t in rows]
    least = {i: i for i, _ in sets if i is not None}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and None not in (i, j) and 100 * len(a & b) >= percent * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    return Counter((i, len(s), least.get(i)) for i, s in sets)


@pytest.mark.parametrize("percent", [90, 75])
def test_ngram_groups_equal_brute_force(spark, percent):
    """Copies of one text with a few words changed, short texts, texts that share a passage, and repeated and missing ids."""
    rng, base = random.Random(4), sentence(1, 90).split()
    texts = [*ODD, " ".join(base), " ".join(base).upper()]
    for n in (5, 12, 30, 90):
        for _ in range(12):
            words = base[:n]
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(n)] = f"w{rng.random()}"
            texts.append(" ".join(words))
    texts += [" ".join([*base[:60], sentence(i, 8)]) for i in range(50, 62)]
    rows = [*enumerate(texts, 1), (11, texts[10]), (None, texts[10]), (None, None)]
    got = ngram_join.ngram_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, percent).collect()
    assert Counter(map(tuple, got)) == groups(rows, 3, percent)


def test_ngram_groups_of_a_repeated_id_follow_each_text(spark):
    a, b, c = (sentence(i, 60) for i in range(3))
    rows = [(5, a), (5, b), (3, a), (4, b + " more"), (9, c)]
    got = ngram_join.ngram_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter([(5, 3), (5, 4), (3, 3), (4, 4), (9, 9)])


def plain_alignment(texts):
    """All columns but the id for each text, token by token with the tokenizers' own vocabularies."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # Bytes that print stand for themselves in the vocabulary, the others for characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    found, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        ids, tokens = (a.ids, a.tokens) if a else ([], [])
        b = second.encode(text) if text else []
        tokens = [bytes(byte[c] for c in token) for token in tokens]
        pieces = [(second.id_to_piece(i), second.is_byte(i)) for i in b]
        pieces = [bytes([int(p[3:5], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in pieces]
        if not text or not b"".join(tokens) == b"".join(pieces) == (" " + text).encode():
            found.append(None)
            continue
        ends = [{end: i for i, end in enumerate(accumulate(map(len, part)))} for part in (tokens, pieces)]
        cuts = [(ends[0][e], ends[1][e]) for e in sorted(ends[0].keys() & ends[1].keys())]
        links = [(ids[i], b[j]) for i, j in cuts]
        parts = [(ids[i + 1 : k + 1], b[j + 1 : m + 1]) for (i, j), (k, m) in zip([(-1, -1), *cuts], cuts)]
        written = ";".join("|".join(",".join(map(str, own)) for own in part) for part in parts)
        found.append((len(ids), len(b), links, hashlib.sha256(written.encode()).hexdigest()))
        counts.update(links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for row in found:
        if row is None:
            yield 0, 0, 0, 0, 0, 0, ""
        else:
            links = row[2]
            yield *row[:2], len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), row[3]


@pytest.mark.parametrize("run_links", [1 << 21, 500])
def test_alignment_equals_a_plain_version(spark, run_links):
    """Also when documents make many short runs, which are merged in several rounds."""
    texts = [*ODD, *(sentence(i, 40) for i in range(30)), sentence(1, 40), " " * 60_000 + "x", sentence(7, 20_000)]
    docs = table(spark, texts)
    got = alignment.aligned(docs.unionByName(docs), run_links=run_links, fan_in=3).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == [row for row in plain_alignment([t for t in texts for _ in range(2)])]


def plain_phrases(rows, top, least):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        known, inside = {p: a for p, a in count.items() if len(p) > 1 and a >= least}, Counter()
        for p, a in known.items():
            for part in {p[i : i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
                inside[part] = max(inside[part], a)
        found = []
        for p, a in known.items():
            if 100 * inside[p] < 80 * a:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize("top, pass_pairs", [(2000, 1 << 20), (10, 25)])
def test_phrases_equal_brute_force(spark, monkeypatch, top, pass_pairs):
    """Also when few pairs are extended in a pass, so that it takes many to settle the last score."""
    monkeypatch.setattr(phrases, "PASS_PAIRS", pass_pairs)
    rng = random.Random(8)
    words = ["Aa", "b", "c", "é", "of", "the", "end", "f."]
    fixed = ["of the end", "b c b c", "é aa b", "the the the the"]
    texts = [" ".join(rng.choice([*words, *fixed]) for _ in range(rng.randint(1, 40))) for _ in range(120)]
    rows = [(t, ("en", None, "und", "fr")[i % 4]) for i, t in enumerate([*ODD, *texts])]
    docs = spark.createDataFrame(rows, "text string, lang string")
    got = phrases.phrases(docs, top=top, least=5).collect()
    assert sorted(map(tuple, got)) == sorted(plain_phrases(rows, top, 5))


def test_phrases_read_texts_twice_however_many_passes_they_take(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PASS_PAIRS", 5)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rng = random.Random(3)
    rows = [(" ".join(rng.choice("abcdef") for _ in range(50)), "en") for _ in range(40)]
    docs = spark.createDataFrame(rows, "text string, lang string").mapInArrow(counted, "text string, lang string")
    got = phrases.phrases(docs, top=5, least=5).collect()
    assert sorted(map(tuple, got)) == sorted(plain_phrases(rows, 5, 5))
    assert read.value == 2 * len(rows)


def test_phrases_take_large_tables_in_small_batches(spark):
    """The session's own setting is left as it was."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before, read, large = spark.conf.get(name), spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)
    most = 2 * 2**22

    def measured(batches):
        for batch in batches:
            read.add(batch.num_rows)
            large.add(batch.nbytes > most)
            yield batch

    docs = spark.range(0, 2000, 1, 1).selectExpr("repeat(concat('a b', id % 5, ' c. '), 1000) text", "'en' lang")
    got = phrases.phrases(docs.mapInArrow(measured, "text string, lang string")).collect()
    assert [(r.phrase, r.a, r.n) for r in got] == [(f"a b{i} c", 400_000, 6_000_000) for i in range(5)]
    assert (read.value, large.value) == (4000, 0)
    assert spark.conf.get(name) == before


def test_phrases_pass_the_words_of_a_frequent_phrase_once(spark, monkeypatch):
    """However many parts of the table have the phrase."""
    rng = random.Random(6)
    rows = [(" ".join(rng.choice("abcdefgh") for _ in range(100)), "en") for _ in range(400)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(16)
    passed, plain = spark.sparkContext.accumulator(0), type(docs).mapInArrow

    def counted(self, func, schema, *args, **kwargs):
        def count(batches):
            for batch in func(batches):
                passed.add(batch.num_rows)
                yield batch

        return plain(self, count if "w2" in str(schema) else func, schema, *args, **kwargs)

    monkeypatch.setattr(type(docs), "mapInArrow", counted)
    got = phrases.phrases(docs, least=5).collect()
    assert sorted(map(tuple, got)) == sorted(plain_phrases(rows, 2000, 5))
    counts = Counter(tuple(t.split()[i : i + k]) for t, _ in rows for k in range(2, 5) for i in range(101 - k))
    assert passed.value == sum(n >= 5 for n in counts.values())


def test_scores_stay_exact_beyond_64_bits(spark):
    rows = [(1, 2, 0, 0, 9 * 10**15)]
    counts = spark.createDataFrame([(1, 0, 0, 0, 10**16), (2, 0, 0, 0, 10**16 + 1)], phrases.COUNTED)
    got = phrases.scored(spark.createDataFrame(rows, "w1 long, w2 long, w3 long, w4 long, a long"), counts).first()
    assert got.score == 2_000_000 * 9 * 10**15 // (2 * 10**16 + 1)


def test_empty_tables_and_tables_without_words(spark):
    for docs in (table(spark, [None]).limit(0), table(spark, [None, "", " "])):
        n = docs.count()
        assert ngram_join.ngram_groups(docs).count() == alignment.aligned(docs).count() == n
        assert phrases.phrases(docs).count() == 0


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_packing_takes_very_long_blanks(spark, blank):
    from tokenizers import Tokenizer

    text = "a" + blank * 1_000_000 + "b"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    pieces = packing.token_pieces(docs).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    assert b"".join(p.ids for p in pieces) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_packing_keeps_columns_of_its_caller(spark):
    rows = spark.createDataFrame([(1, 0, 700, "x", "y"), (2, 0, 300, "x", "z")], "doc_id int, start int, length int, `group` string, pack_bin string")
    got = packing.pack(rows).collect()
    assert {(r.doc_id, r.group, r.pack_bin) for r in got} == {(1, "x", "y"), (2, "x", "z")}
