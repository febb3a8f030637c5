"""Phrases whose words keep company more often than chance, per language.

A phrase has 2 to 5 words. Its score compares its count with what its two parts' counts would give if they
were independent, at the cut where it does worst. Counting every stretch of five words would mean
shuffling the corpus several times over, so the work is narrowed and divided:

1. Words are counted, then pairs of neighbouring words that are both frequent. Bit tables of fixed size
   tell tasks which words and pairs may be frequent; they never miss one.
2. From each place a suffix is read, up to five words long, that ends before the first pair that is surely
   rare. Equal suffixes are added up before they are shuffled.
3. Suffixes are partitioned by their first words: a prefix with more suffixes than a task should hold is
   replaced by its extensions by one word, and small prefixes are put together in groups. Each group
   builds its part of the suffix tree, cut off at five words, on its own: suffixes in order, whose common
   beginnings are the nodes. A node's count is the total of the leaves below it."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.tables import written
from lakeshore.llm.texts import map_batches, slices
from lakeshore.session import ship_library

LONGEST = 5
LEAST = 100
BITS = 1 << 27
GROUP_ROWS = 200_000
TOP = 2000
# A to Z in lower case; a piece ends at . , ; : ! ? and at line ends, which all become a full stop
_LETTERS = bytes(ord(".") if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
_NEXT = 65_599


class Words:
    """The words of some texts, each text's last one followed by a full stop, which stands for a break."""

    def __init__(self, batch: pa.RecordBatch):
        texts = [(t or "").encode().translate(_LETTERS).replace(b".", b" . ").split() + [b"."] for t in batch.column("text").to_pylist()]
        coded = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
        langs = batch.column("lang").dictionary_encode()
        words = coded.indices.to_numpy().astype(np.int64)
        size = len(coded.dictionary)
        keys = np.repeat(langs.indices.to_numpy().astype(np.int64), [len(t) for t in texts]) * size + words
        distinct, self.at, self.counts = np.unique(keys, return_inverse=True, return_counts=True)
        self.word = coded.dictionary.take(pa.array(distinct % max(size, 1)))
        self.lang = langs.dictionary.take(pa.array(distinct // max(size, 1)))
        self.real = pc.not_equal(self.word, b".").to_numpy(zero_copy_only=False)

    def hashes(self) -> np.ndarray:
        """A 32-bit number for each distinct word of a language, as `word_hash` gives it."""
        return np.array([crc32(b"%s\t%s" % (l.encode(), w)) for l, w in zip(self.lang.to_pylist(), self.word.to_pylist())], np.int64)


def word_hash(lang: str, word: str) -> Column:
    return F.crc32(F.concat_ws("\t", lang, word))


def bit_table(numbers: DataFrame) -> np.ndarray:
    """Bits set at the column `number`, modulo BITS: at most 16 MB, however many rows there are."""
    place = F.pmod("number", F.lit(BITS)) + 1
    parts = (numbers.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow())
    table = np.zeros(BITS // 8, np.uint8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"].to_pylist()):
        table[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def _is_set(table: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    place = numbers % BITS
    return table[place >> 3] >> (place & 7) & 1 == 1


def count_words(docs: DataFrame) -> DataFrame:
    """`lang`, `phrase` (one word) and `n`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch)
            columns = [words.lang, words.word.cast(pa.string()), pa.array(words.counts)]
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(words.real)) for c in columns], ["lang", "phrase", "n"])

    return map_batches(docs, run, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def count_pairs(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """`number` and `n` of pairs of neighbours that are both in the bit table; the number is made of their hashes."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch)
            hashes = words.hashes()
            good = (words.real & _is_set(shared.value, hashes))[words.at]
            first = np.flatnonzero(good[:-1] & good[1:])
            pairs, counts = np.unique(hashes[words.at[first]] * _NEXT + hashes[words.at[first + 1]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["number", "n"])

    return map_batches(docs, run, "number bigint, n bigint").groupBy("number").agg(F.sum("n").alias("n"))


def read_suffixes(docs: DataFrame, frequent: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """`lang`, `suffix` (2 to LONGEST words) and `n`, how often a place's suffix is this one."""
    shared = docs.sparkSession.sparkContext.broadcast((frequent, pairs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch)
            hashes = words.hashes()
            good = (words.real & _is_set(shared.value[0], hashes))[words.at]
            linked = np.zeros(len(good) + LONGEST, bool)
            first = np.flatnonzero(good[:-1] & good[1:])
            linked[first] = _is_set(shared.value[1], hashes[words.at[first]] * _NEXT + hashes[words.at[first + 1]])
            place = np.flatnonzero(linked)
            going, parts = np.ones(len(place), bool), [words.word.take(pa.array(words.at[place]))]
            for k in range(1, LONGEST):
                going = going & linked[place + k - 1]
                parts.append(words.word.take(pa.array(words.at[np.minimum(place + k, len(good) - 1)], mask=~going)))
            text = pc.binary_join_element_wise(*parts, b" ", null_handling="skip")
            lang = words.lang.take(pa.array(words.at[place]))
            found = pa.table([lang, text, pa.array(np.ones(len(place), np.int64))], ["lang", "suffix", "n"]).group_by(["lang", "suffix"]).aggregate([("n", "sum")])
            yield from pa.table([found["lang"], found["suffix"].cast(pa.string()), found["n_sum"]], ["lang", "suffix", "n"]).to_batches()

    return map_batches(docs, run, "lang string, suffix string, n bigint").groupBy("lang", "suffix").agg(F.sum("n").alias("n"))


def partition(suffixes: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Add `depth`, the number of words of each suffix's prefix, and `part`, the group of that prefix.

    No prefix has more than `group_rows` suffixes, unless it is a whole suffix."""
    total = suffixes.count()
    rows = suffixes.withColumn("depth", F.lit(1))
    for depth in range(1, LONGEST):
        prefix = F.substring_index("suffix", " ", depth).alias("prefix")
        large = rows.where(F.col("depth") == depth).groupBy("lang", prefix).count().where(F.col("count") > group_rows)
        large = written(large.select("lang", "prefix", F.lit(True).alias("large")), "prefixes")
        if large.isEmpty():
            break
        rows = (rows.withColumn("prefix", prefix).join(large, ["lang", "prefix"], "left")
                .withColumn("depth", F.when(F.col("large"), depth + 1).otherwise(F.col("depth"))).drop("prefix", "large"))
    prefix = F.expr("substring_index(suffix, ' ', depth)")
    return rows.withColumn("part", F.pmod(F.xxhash64("lang", prefix), F.lit(total // group_rows + 1)))


def count_nodes(group: pa.Table) -> pa.Table:
    """Nodes of the suffix tree of one group, two words deep and more, with the totals of their leaves.

    Nodes less deep than their suffixes' prefix have leaves in other groups as well; all others are complete
    and stay only if they are frequent."""
    lists = pc.split_pattern(group["suffix"].combine_chunks(), " ")
    sizes = lists.value_lengths().to_numpy()
    coded = lists.flatten().dictionary_encode()
    words = np.full((len(group), LONGEST), -1, np.int64)
    owner = np.repeat(np.arange(len(group)), sizes)
    words[owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = coded.indices.to_numpy()
    langs = group["lang"].combine_chunks().dictionary_encode()
    order = np.lexsort([*words.T[::-1], langs.indices.to_numpy()])
    words, lang = words[order], langs.indices.to_numpy()[order]
    counts, depth = group["n"].to_numpy()[order], group["depth"].to_numpy()[order]
    new = np.diff(lang, prepend=-1) != 0
    found = []
    for k in range(LONGEST):
        new = new | (np.diff(words[:, k], prepend=-2) != 0)
        first = np.flatnonzero(new)
        total = np.add.reduceat(counts, first)
        kept = (words[first, k] >= 0) & ((total >= LEAST) | (depth[first] > k + 1)) & (k > 0)
        first, total = first[kept], total[kept]
        parts = [coded.dictionary.take(pa.array(words[first, i])) for i in range(k + 1)]
        found.append(pa.table([langs.dictionary.take(pa.array(lang[first])), pc.binary_join_element_wise(*parts, " "), pa.array(total)], ["lang", "phrase", "n"]))
    return pa.concat_tables(found)


def count_phrases(docs: DataFrame, words: DataFrame) -> DataFrame:
    """`lang`, `phrase` and `n` of all phrases of 2 to LONGEST words that occur at least LEAST times."""
    ship_library(docs.sparkSession)
    frequent = bit_table(words.where(F.col("n") >= LEAST).select(word_hash("lang", "phrase").alias("number")))
    pairs = bit_table(count_pairs(docs, frequent).where(F.col("n") >= LEAST))
    suffixes = partition(written(read_suffixes(docs, frequent, pairs), "suffixes"))
    nodes = suffixes.groupBy("part").applyInArrow(count_nodes, "lang string, phrase string, n bigint")
    return nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST)


def score_phrases(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Add to `lang`, `phrase` and `a` the counts `l` and `r` of its parts at the worst cut, `n` and `score`.

    The score is 1000·a·n / (l·r), rounded down, where n counts all words of the language."""
    sizes = words.groupBy("lang").agg(F.sum("n").alias("all"))
    counts = words.where(F.col("n") >= LEAST).unionByName(phrases)
    length = F.size(F.split("phrase", " "))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), length - 1))).withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = (cuts.withColumnRenamed("n", "a").join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(sizes, "lang")
            .withColumns({"above": (1000 * exact("a") * exact("all")).cast("decimal(38,0)"), "below": (exact("l") * exact("r")).cast("decimal(38,0)")})
            .withColumn("score", F.expr("above div below")))
    worst = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "a", F.col("all").alias("n"))).alias("cut"))
    return worst.select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")


def without_parts(phrases: DataFrame) -> DataFrame:
    """The phrases that also occur outside every longer phrase that holds them.

    One that doesn't is as frequent as some phrase with one more word, so only those are compared."""
    longer = phrases.where(F.size(F.split("phrase", " ")) > 2)
    ends = F.array(F.expr("substring_index(phrase, ' ', size(split(phrase, ' ')) - 1)"), F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)"))
    return phrases.join(longer.select("lang", F.explode(ends).alias("phrase"), "n").distinct(), ["lang", "phrase", "n"], "left_anti")


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The `top` phrases of each language: `lang`, `rank` from 1, `phrase`, `a`, `l`, `r`, `n` and `score`.

    Reads `text` and `lang`. A null text is empty, and texts without a language are taken together as `und`.
    Repeated rows count each time. Equal scores are ordered by count, then by phrase."""
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = written(count_words(docs), "words")
    phrases = written(count_phrases(docs, words), "phrases")
    scored = score_phrases(phrases, words).join(without_parts(phrases).select("lang", "phrase"), ["lang", "phrase"], "left_semi")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # each of many parts gives its best first, so that no task orders a whole language
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
