"""Phrases of two to four words whose words belong together, for each language.

A phrase's score is twice its count by the counts of the two parts that it falls
into most easily. Phrases grow from frequent word pairs. A pair's count bounds the
score of every phrase that begins with it: such a phrase is no more frequent than
the pair, and its first word occurs as often as it does. Pairs are extended in
order of this bound, best first, until no bound reaches the last score that is
reported for the language. Texts are read twice only: once to hash their words,
which all counts then use, and once to spell the words of the phrases found.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.llm import texts
from railpulse.llm.stages import stored
from railpulse.storage import table_path

MOST_WORDS = 4
LEAST_COUNT = 30
TOP = 2000
SCALE = 2_000_000
#: A phrase goes if a longer one that holds it is found this often in a hundred of its places.
INSIDE_PERCENT = 80
#: Frequent words and pairs are marked by one bit of so many. With very many of them more phrases are counted, never fewer.
MARK_BITS = 26
#: So many pairs are extended in one pass at most.
PASS_PAIRS = 1 << 20
BUFFER_ROWS = 1 << 19
#: Neighbouring rows of hashed words form blocks of two to the power of so many.
BLOCK_BITS = 7
#: So many phrases are held with all their words, which takes five times the memory of their keys.
BUFFER_PHRASES = 1 << 17
#: Tasks pass about so many bytes to Python at a time. Both sides hold them, beside the heap.
BATCH_BYTES = 1 << 22
#: Keys are counted in parts of about so many.
PART_KEYS = 1 << 20

_BREAKS = np.arange(256, dtype=np.uint8)
_BREAKS[[ord(c) for c in ".,;:!?"]] = ord("\n")
_LOWERED_BREAKS = texts.lowered(_BREAKS)
_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[0x0A:0x0E] = True

#: A phrase is the hashes of its words in its language, with 0 for no word.
WORDS = [f"w{i}" for i in range(1, MOST_WORDS + 1)]
COUNTED = ", ".join(f"{w} long" for w in WORDS) + ", n long"


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run meanwhile pass ``BATCH_BYTES`` to Python at a time. The session's own setting holds again afterwards."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Words of some texts at a time: bytes, starts, ends, hashes, whether the next word follows within a piece, rows, and the batch's languages."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        names = [name.encode() for name in langs.dictionary.to_pylist()]
        own = np.array([texts.mix(np.frombuffer(name.ljust(8 * (len(name) // 8 + 1), b"\0"), np.uint64), len(name)).sum() for name in names], np.uint64)
        codes, done = langs.indices.to_numpy(), 0
        for data, bounds in texts.pieces(batch["text"]):
            data = _LOWERED_BREAKS.take(data)
            starts, ends, first = texts.words(data, bounds)
            row = texts.row_of(first) + done
            done += len(bounds) - 1
            hashes = texts.mix(texts.word_hashes(data, starts, ends) + own[codes[row]], 51) | np.uint64(1)
            passed = np.searchsorted(np.flatnonzero(_IS_BREAK.take(data)), starts)
            follows = np.zeros(len(starts), bool)
            follows[:-1] = (passed[1:] == passed[:-1]) & (row[1:] == row[:-1])
            yield data, starts, ends, hashes, follows, codes[row], langs.dictionary


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, words) of some texts of a language: the hashes of their words, with the lowest bit set if the next word follows within a piece."""
    for _, _, _, hashes, follows, lang, names in _read(batches):
        linked = hashes - ~follows
        codes = np.unique(lang)
        words = pa.array([linked[lang == code].tobytes() for code in codes], pa.binary())
        yield pa.RecordBatch.from_arrays([names.take(pa.array(codes)), words], ["lang", "words"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, np.ndarray, np.ndarray]]:
    """Language, block, hashes and follows of each row that ``_hashed`` made."""
    for batch in batches:
        for lang, words, block in zip(batch["lang"].to_pylist(), batch["words"], batch["block"].to_pylist()):
            linked = np.frombuffer(words.as_buffer(), np.uint64)
            if len(linked):
                yield lang, block, linked | np.uint64(1), linked & np.uint64(1) > 0


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, w1, n) of the words of some texts at a time."""
    held, rows = {}, 0

    def flush():
        for lang, hashes in held.items():
            own, n = np.unique(np.concatenate(hashes), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(own)), pa.array(own.view(np.int64)), pa.array(n)], ["lang", "w1", "n"])

    for lang, _, hashes, _ in _linked(batches):
        held.setdefault(lang, []).append(hashes)
        rows += len(hashes)
        if rows >= BUFFER_ROWS:
            yield from flush()
            held, rows = {}, 0
    yield from flush()


def _spelled(wanted):
    """(w1, word) of the words marked in ``wanted``."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, starts, ends, hashes, _, _, _ in _read(batches):
            marked = np.flatnonzero(_marked(wanted.value, hashes))
            own, at = np.unique(hashes[marked], return_index=True)
            first = marked[at]
            word = pa.array([data[i:j].tobytes() for i, j in zip(starts[first], ends[first])], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), word], ["w1", "word"])

    return spell


def _pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first ^ (second << np.uint64(1) | second >> np.uint64(63))


def _pair_key_column(first: str, second: str) -> Column:
    turned = F.shiftleft(second, 1).bitwiseOR(F.shiftrightunsigned(second, 63))
    return F.col(first).bitwiseXOR(turned)


def _marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - MARK_BITS)
    return marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


def _marks(keys: DataFrame) -> np.ndarray:
    """A bit array, of 2**MARK_BITS bits whatever the table, with the bit of every ``key`` set."""
    # Spark counts bits from 1, in blocks of 2**15 that it also counts from 1.
    place = F.shiftrightunsigned("key", 64 - MARK_BITS) + 1
    blocks = keys.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    marks = np.zeros(1 << (MARK_BITS - 3), np.uint8)
    for block, bits in blocks.toLocalIterator():
        at = (block - 1) << 12
        marks[at : at + len(bits)] |= np.frombuffer(bits, np.uint8)
    return marks


def _phrase_key(hashes: np.ndarray, start: np.ndarray, words: int) -> np.ndarray:
    key = hashes[start]
    for i in range(1, words):
        key = texts.mix(key) + hashes[start + i]
    return key


def _dealt(choose, bits: int):
    """(part, block, keys, counts): the keys of the phrases that ``choose`` finds in a block, by their first ``bits`` bits, and how often each occurs."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, current = [], 0, None

        def flush():
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            n = n.astype(np.uint32)
            own, at = np.unique((keys >> np.uint64(64 - bits)).astype(np.int32), return_index=True)
            ends = [*at[1:], len(keys)]
            blobs = [pa.array([x[i:j].tobytes() for i, j in zip(at, ends)], pa.binary()) for x in (keys, n)]
            return pa.RecordBatch.from_arrays([pa.array(own), pa.repeat(current, len(own)), *blobs], ["part", "block", "keys", "counts"])

        for _, block, hashes, follows in _linked(batches):
            if rows and (block != current or rows >= BUFFER_ROWS):
                yield flush()
                held, rows = [], 0
            current = block
            for start, words in choose(hashes, follows):
                held.append(_phrase_key(hashes, start, words))
                rows += len(start)
        if rows:
            yield flush()

    return deal


def _place(keys: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """One value for a phrase in a block."""
    return keys ^ texts.mix(blocks.astype(np.uint64))


def _frequent_keys(least: int):
    """(key, n, place) of the keys of a part that occur ``least`` times, with the place of one block that has them."""

    def frequent(part: pa.Table) -> pa.Table:
        keys, n = (np.concatenate([np.frombuffer(blob.as_buffer(), kind) for blob in part[name]]) for name, kind in (("keys", np.uint64), ("counts", np.uint32)))
        ends = np.cumsum([len(blob.as_buffer()) // 8 for blob in part["keys"]])
        order = np.argsort(keys)
        keys = keys[order]
        at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        n = np.add.reduceat(n[order], at, dtype=np.int64)
        often = n >= least
        at = at[often]
        blocks = part["block"].to_numpy()[np.searchsorted(ends, order[at], "right")]
        return pa.table({"key": keys[at].view(np.int64), "n": n[often], "place": _place(keys[at], blocks).view(np.int64)})

    return frequent


def _worded(choose, wanted):
    """(key, w1 to w4) of the phrases that ``choose`` finds in places marked in ``wanted``, by two bits each."""

    def word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def flush():
            keys, found = (np.concatenate(x) for x in zip(*held))
            keys, at = np.unique(keys, return_index=True)
            return pa.RecordBatch.from_arrays([pa.array(c) for c in (keys.view(np.int64), *found[at].view(np.int64).T.copy())], ["key", *WORDS])

        for _, block, hashes, follows in _linked(batches):
            for start, words in choose(hashes, follows):
                key = _phrase_key(hashes, start, words)
                place = _place(key, np.array([block]))
                own = np.flatnonzero(_marked(wanted.value, place))
                own = own[_marked(wanted.value, place[own] << np.uint64(MARK_BITS))]
                key, first = np.unique(key[own], return_index=True)
                start = start[own[first]]
                found = np.zeros((len(start), MOST_WORDS), np.uint64)
                for i in range(words):
                    found[:, i] = hashes[start + i]
                held.append((key, found))
                rows += len(found)
            if rows >= BUFFER_PHRASES:
                yield flush()
                held, rows = [], 0
        if rows:
            yield flush()

    return word


def _frequent(rows: DataFrame, choose, bits: int, least: int) -> DataFrame:
    """The phrases that ``choose`` finds ``least`` times in ``rows``, with their counts.

    Phrases are counted by their keys. The words of a frequent one are then taken
    from one block that has it, however many others do.
    """
    dealt = rows.mapInArrow(_dealt(choose, bits), "part int, block long, keys binary, counts binary")
    found = stored(dealt.groupBy("part").applyInArrow(_frequent_keys(least), "key long, n long, place long"), "frequent")
    marks = _marks(found.select(F.explode(F.array("place", F.shiftleft("place", MARK_BITS))).alias("key")))
    worded = rows.mapInArrow(_worded(choose, rows.sparkSession.sparkContext.broadcast(marks)), ", ".join(f"{w} long" for w in ["key", *WORDS]))
    return found.join(worded.distinct(), "key").select(*WORDS, "n")


def _pairs(frequent):
    """All pairs of frequent words."""

    def choose(hashes: np.ndarray, follows: np.ndarray):
        often = _marked(frequent.value, hashes)
        yield np.flatnonzero(follows[:-1] & often[:-1] & often[1:]), 2

    return choose


def _long_runs(frequent):
    """Only the words in runs of three or more whose pairs are all frequent; a word is followed by the next one of its run."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block, hashes, follows in _linked(batches):
            often = np.append(follows[:-1] & _marked(frequent.value, _pair_key(hashes[:-1], hashes[1:])), False)
            kept = np.zeros(len(hashes) + 2, bool)
            first = np.flatnonzero(often[:-1] & often[1:])
            for i in range(3):
                kept[first + i] = True
            kept = np.flatnonzero(kept)
            linked = hashes[kept] - ~often[kept]
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([linked.tobytes()], pa.binary()), pa.array([block])], ["lang", "words", "block"])

    return shorten


def _extensions(wanted):
    """All longer phrases that hold a pair of ``wanted`` (sorted keys), in runs of words whose pairs are all frequent."""

    def choose(hashes: np.ndarray, follows: np.ndarray):
        keys, often = _pair_key(hashes[:-1], hashes[1:]), follows[:-1]
        own = often & (wanted.value[np.minimum(np.searchsorted(wanted.value, keys), len(wanted.value) - 1)] == keys)
        for words in range(3, MOST_WORDS + 1):
            n = len(keys) - words + 2
            if n > 0:
                shifted = [slice(i, i + n) for i in range(words - 1)]
                yield np.flatnonzero(np.logical_and.reduce([often[s] for s in shifted]) & np.logical_or.reduce([own[s] for s in shifted])), words

    return choose


def _part(words: list[str | None], name: str) -> list[Column]:
    padded = [*words, *[None] * (MOST_WORDS - len(words))]
    return [(F.lit(0).cast("long") if w is None else F.col(w)).alias(f"{name}{i}") for i, w in enumerate(padded, 1)]


def _runs(phrases: DataFrame, name: str, choose) -> Column:
    """An array of structs for the ways to take parts of a phrase, by its number of words."""
    return F.explode(
        F.when(F.col("w3") == 0, F.array(*choose(WORDS[:2]))).when(F.col("w4") == 0, F.array(*choose(WORDS[:3]))).otherwise(F.array(*choose(WORDS)))
    ).alias(name)


def scored(phrases: DataFrame, counts: DataFrame, scale: int = SCALE) -> DataFrame:
    """Add l, r and score to ``phrases`` (w1 to w4, a): those of the cut with the lowest score, of equal ones the first.

    ``counts`` has the counts of the parts. ``open`` tells that one is missing
    there; the score is then the highest possible, as a part occurs ``a`` times at least.
    """

    def cuts(words: list[str]) -> list[Column]:
        return [F.struct(F.lit(k).alias("k"), *_part(words[:k], "l"), *_part(words[k:], "r")) for k in range(1, len(words))]

    parts = phrases.select("*", _runs(phrases, "cut", cuts)).select(*phrases.columns, "cut.*")
    for side in "lr":
        names = [f"{side}{i}" for i in range(1, MOST_WORDS + 1)]
        known = counts.select(*[F.col(w).alias(name) for w, name in zip(WORDS, names)], F.col("n").alias(side))
        parts = parts.join(known, names, "left").drop(*names)
    missing = F.col("l").isNull() | F.col("r").isNull()
    both = F.coalesce("l", "a") + F.coalesce("r", "a")
    # The product may not fit into 64 bits.
    score = F.call_function("div", F.col("a").cast("decimal(19,0)") * F.lit(scale).cast("decimal(10,0)"), both.cast("decimal(20,0)"))
    lowest = F.min(F.struct(score.cast("long").alias("score"), "k", "l", "r")).alias("cut")
    found = parts.groupBy(*phrases.columns).agg(lowest, F.max(missing).alias("open"))
    return found.select(*phrases.columns, "cut.score", "cut.l", "cut.r", "open")


def _without_inner(phrases: DataFrame, longer: DataFrame, percent: int) -> DataFrame:
    """``phrases`` but those that a longer one with ``percent`` of their count holds."""

    def inner(words: list[str]) -> list[Column]:
        sizes = range(2, len(words))
        return [F.struct(*_part(words[i : i + k], "w")) for k in sizes for i in range(len(words) - k + 1)]

    held = longer.where("w3 != 0").select("n", _runs(longer, "part", inner)).groupBy("part").agg(F.max("n").alias("longest"))
    rows = phrases.join(held.select("part.*", "longest"), WORDS, "left")
    return rows.where(F.coalesce(F.col("longest").cast("decimal(19,0)") * 100 < F.col("a").cast("decimal(19,0)") * percent, F.lit(True))).drop("longest")


def phrases(docs: DataFrame, top: int = TOP, least: int = LEAST_COUNT, percent: int = INSIDE_PERCENT) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (text, lang; null: "und") by score, count and text.

    Words are lower-cased from A to Z and end at blanks and tabs; a phrase doesn't
    pass any of ``. , ; : ! ?`` or a line end. Only phrases that occur ``least``
    times count, and none that a longer one holds in ``percent`` of its places.
    Returns lang, rank, phrase, its count a, those of its parts l and r, n (all
    words of the language) and score. Repeated rows count each time.
    """
    with _small_batches(docs.sparkSession):
        return _best(docs, top, least, percent)


def _best(docs: DataFrame, top: int, least: int, percent: int) -> DataFrame:
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    block = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS).alias("block")
    rows = stored(docs.mapInArrow(_hashed, "lang string, words binary").select("*", block), "hashed-words")
    words = stored(rows.mapInArrow(_words, "lang string, w1 long, n long").groupBy("lang", "w1").agg(F.sum("n").alias("n")), "words")
    bits = max(6, ((words.agg(F.sum("n")).first()[0] or 0) // PART_KEYS).bit_length())
    none = [F.lit(0).cast("long").alias(w) for w in WORDS]
    often = words.where(F.col("n") >= least)
    marks = spark.sparkContext.broadcast(_marks(often.select(F.col("w1").alias("key"))))
    pairs = _frequent(rows, _pairs(marks), bits, least)
    first = often.select("w1", "lang", F.col("n").alias("first"))
    key = _pair_key_column("w1", "w2").alias("key")
    bound = F.call_function("div", F.col("n").cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)"), (F.col("first") + F.col("n")).cast("decimal(20,0)"))
    pairs = stored(pairs.join(first, "w1").select(*WORDS, "n", "lang", key, bound.cast("long").alias("bound")), "pairs")
    marks = spark.sparkContext.broadcast(_marks(pairs.select("key")))
    rows = stored(rows.mapInArrow(_long_runs(marks), rows.schema), "runs")
    counts = often.select("w1", *none[1:], "n").unionByName(pairs.select(*WORDS, "n"))
    longer = spark.createDataFrame([], COUNTED)
    done = spark.createDataFrame([], "key long")
    # The first pass takes about as many pairs as are reported, which gives a lowest score to beat.
    best = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("bound"), "key"))
    frontier = pairs.withColumn("place", best).where(F.col("place") <= 2 * top).select("key", "bound")
    while True:
        chosen = frontier.orderBy(F.desc("bound"), "key").limit(PASS_PAIRS).select("key").distinct().toArrow()["key"].to_numpy()
        if len(chosen):
            wanted = spark.sparkContext.broadcast(np.sort(chosen.view(np.uint64)))
            found = _frequent(rows, _extensions(wanted), bits, least)
            # A phrase with pairs of several passes has the same count in each.
            longer = stored(longer.unionByName(found).distinct(), "phrases")
            done = stored(done.unionByName(spark.createDataFrame(pa.table({"key": chosen}))), "extended")
        settled = pairs.join(done, "key", "left_semi").select(*WORDS, "n").unionByName(longer).withColumnRenamed("n", "a")
        settled = scored(settled, counts.unionByName(longer)).join(first.select("w1", "lang"), "w1")
        settled = stored(settled, "scored")
        kept = _without_inner(settled.where(~F.col("open")), longer, percent)
        by_score = Window.partitionBy("lang").orderBy(F.desc("score"))
        last = kept.withColumn("place", F.row_number().over(by_score)).where(F.col("place") == top).select("lang", F.col("score").alias("last"))
        last = stored(last, "last-scores")
        reaches = F.col("score") >= F.coalesce("last", F.lit(0))
        # Parts of these phrases are unknown; all of them hold the two words in the middle.
        middle = settled.where("open").join(last, "lang", "left").where(reaches).select(_pair_key_column("w2", "w3").alias("key"), F.col("score").alias("bound"))
        frontier = pairs.withColumnRenamed("bound", "score").join(last, "lang", "left").where(reaches).select("key", F.col("score").alias("bound"))
        frontier = stored(frontier.unionByName(middle).join(done, "key", "left_anti"), "frontier")
        if frontier.isEmpty():
            break
    named = stored(kept.join(last, "lang", "left").where(reaches).drop("last", "open"), "best")
    marks = spark.sparkContext.broadcast(_marks(named.select(F.explode(F.array(*WORDS)).alias("key")).where("key != 0")))
    spelled = stored(docs.mapInArrow(_spelled(marks), "w1 long, word string").distinct(), "spelled")
    for w in WORDS:
        named = named.join(spelled.select(F.col("w1").alias(w), F.col("word").alias(f"text_{w}")), w, "left")
    phrase = F.concat_ws(" ", *[f"text_{w}" for w in WORDS])
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("phrase", phrase).withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of each language of all documents."""
    return phrases(spark.read.parquet(table_path(folder, "documents")))
