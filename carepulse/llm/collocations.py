"""Collocations: phrases whose words occur together more often than apart.

The corpus is cut into shards.  Each gets an index of its words: the
Burrows-Wheeler transform (BWT) of the text and of the reversed text, in
which all occurrences of a phrase are one interval of rows.  Extending every
interval by the word before (or, reversed, after) lists the phrases that are
one word longer, with their counts; the counts are summed across shards.

A phrase is only as frequent as the shorter ones inside it.  So a first pass
hashes words, pairs and triples to the bits of a screen of fixed size, and
sets those that are hit often in the whole corpus.  The second pass extends phrases
that the screen lets through.  The screen never stops a frequent phrase, and
what it lets through in error is dropped when the exact counts are summed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.stored import stored, table
from carepulse.workspace import prepare_workers

MIN_COUNT = 30
#: A phrase goes if a longer one holds at least this share of its occurrences, in percent.
ABSORBED_PERCENT = 80
PHRASES_PER_LANGUAGE = 2000
MAX_WORDS = 4
UNKNOWN_LANGUAGE = "und"

#: Size of the screen, 32 MB, a power of two.  The fuller it gets, the less work it saves.
SCREEN_BITS = 1 << 28
#: Longest phrases that the screen knows.
_SCREENED_WORDS = 3
#: Hits that a task brings together before it hands them on.
_HITS_AT_ONCE = 6_000_000
_SHARD_BYTES = 12 << 20
_BREAK = "\n"


class PhraseIndex:
    """Rows of the text's suffixes, sorted by their first ``depth`` words, and its BWT.

    ``words`` holds word numbers from 1 and ends with 0; no phrase crosses a 0.
    """

    def __init__(self, words: np.ndarray, depth: int):
        rank, width = words.astype(np.int64), 1
        while width < depth:
            after = np.append(rank[width:], np.zeros(width, np.int64))
            pairs = rank * (after.max(initial=0) + 1) + after
            width *= 2
            rank = pairs if width >= depth else np.unique(pairs, return_inverse=True)[1]
        self.suffixes = np.argsort(rank, kind="stable").astype(np.int32)
        before = words[self.suffixes - 1]
        # Sorted by the word before, a row's place is that of the suffix with this word in front.
        self._inner = np.argsort(before, kind="stable").astype(np.int32)
        self._first = before[self._inner]

    def extend(self, phrases: np.ndarray | None = None) -> np.ndarray:
        """Put every word in front of the phrases it precedes.

        ``phrases`` numbers, for each row, the phrase with which its suffix
        starts, or has -1; None stands for the empty phrase everywhere.
        Rows of one phrase are neighbours.  The result is the same for the
        phrases with one word more.
        """
        if phrases is None:
            return np.where(self._first == 0, -1, self._first)
        inner = phrases[self._inner]
        change = (inner[1:] != inner[:-1]) | (self._first[1:] != self._first[:-1])
        longer = np.append(np.int32(0), np.cumsum(change, dtype=np.int32))
        return np.where((inner < 0) | (self._first == 0), -1, longer)


def intervals(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row and number of rows of each phrase."""
    starts = np.flatnonzero(np.append(True, phrases[1:] != phrases[:-1]))
    counts = np.diff(np.append(starts, len(phrases)))
    found = phrases[starts] >= 0
    return starts[found], counts[found]


class Screen:
    """Bits for hashed phrases of a few words; ``bits`` says which are hit often."""

    def __init__(self, hashes: np.ndarray, n_bits: int, bits: np.ndarray | None = None):
        self._hashes, self._mask, self._bits = hashes, np.uint64(n_bits - 1), bits

    def bit(self, words: np.ndarray, first: np.ndarray, n_words: int) -> np.ndarray:
        """The bits of the phrases of ``n_words`` words that start at ``first``."""
        hashes = self._hashes[words[first]]
        for k in range(1, n_words):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + self._hashes[words[first + k]]
            hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            hashes ^= hashes >> np.uint64(32)
        return hashes & self._mask

    def passes(self, words: np.ndarray, first: np.ndarray, n_words: int) -> np.ndarray:
        bit = self.bit(words, first, n_words)
        return (self._bits[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def frequent_phrases(words: np.ndarray, screen: Screen) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(words in the phrase, where it first stands, count) of phrases of 1 to 4 words.

    Every word, pair and triple of neighbours in them passes the screen.
    Pairs grow to the left by the text's BWT, then to the right by that of
    the reversed text.
    """
    index = PhraseIndex(words, MAX_WORDS)

    def screened(phrases: np.ndarray, places: np.ndarray, n_words: int):
        """Without phrases whose ``n_words`` words at ``places`` are rare; and what is left."""
        starts, counts = intervals(phrases)
        first = places[starts]
        kept = screen.passes(words, first, n_words)
        rare = np.repeat(~kept, counts)
        phrases = phrases.copy()
        phrases[np.flatnonzero(phrases >= 0)[rare]] = -1
        return phrases, first[kept], counts[kept]

    single = index.extend()
    _, first, counts = screened(single, index.suffixes, 1)
    yield 1, first, counts
    phrases = single
    for n_words in (2, 3):
        phrases, first, counts = screened(index.extend(phrases), index.suffixes, n_words)
        yield n_words, first, counts
    # The same phrases of three words, by their last word, in the reversed text.
    ending = np.full(len(words), -1)
    ending[index.suffixes[phrases >= 0] + 2] = phrases[phrases >= 0]
    # The reversed text starts with its 0, which is moved to its end.
    reverse = PhraseIndex(np.append(words[-2::-1], 0), MAX_WORDS)
    places = (len(words) - 2 - reverse.suffixes) % len(words)
    _, second, counts = screened(reverse.extend(ending[places]), places - 2, _SCREENED_WORDS)
    yield 4, second - 1, counts


def _word_numbers(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The texts' words as numbers from 1, with 0 after each piece; and the words."""
    texts = pc.ascii_lower(pc.fill_null(texts, ""))
    texts = pc.replace_substring_regex(texts, r"[.,;:!?\n-\r]+", f" {_BREAK} ")
    texts = pc.replace_substring(texts, "\t", " ")
    texts = pc.binary_join_element_wise(texts, _BREAK, " ")
    found = pc.dictionary_encode(pc.list_flatten(pc.split_pattern(texts, " ")))
    numbers = found.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
    for special, number in (("", -1), (_BREAK, 0)):
        at = pc.index(found.dictionary, special).as_py()
        if at >= 0:
            numbers[numbers == at + 1] = number
    return numbers[numbers >= 0], found.dictionary


def _shards(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    """(language, word numbers, words) of parts of the batch with bounded size."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    part_of = np.cumsum(sizes) // _SHARD_BYTES
    cuts = [0, *np.flatnonzero(np.diff(part_of)) + 1, len(batch)]
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        part = batch.slice(start, end - start)
        for language in pc.unique(part["lang"]):
            texts = part["text"].filter(pc.equal(part["lang"], language))
            numbers, words = _word_numbers(texts)
            yield language.as_py(), numbers, words


def _word_hashes(language: str, words: pa.Array) -> np.ndarray:
    """A hash per word number; the same word of another language has another."""
    seed, digest = xxhash.xxh32_intdigest(language), xxhash.xxh64_intdigest
    hashes = (digest(word, seed) for word in words.to_pylist())
    return np.append(np.uint64(0), np.fromiter(hashes, np.uint64, len(words)))


def _shard_hits(language: str, numbers: np.ndarray, words: pa.Array, n_bits: int) -> Iterator[np.ndarray]:
    """Hits of the shard's words, pairs and triples: the bit, and in the lower half how often."""
    index = PhraseIndex(numbers, _SCREENED_WORDS)
    screen = Screen(_word_hashes(language, words), n_bits)
    phrases = None
    for n_words in range(1, _SCREENED_WORDS + 1):
        phrases = index.extend(phrases)
        rows, counts = intervals(phrases)
        bits = screen.bit(numbers, index.suffixes[rows], n_words).astype(np.int64)
        yield bits << 32 | counts


def _summed_hits(hits: list[np.ndarray]) -> pa.RecordBatch:
    """The hits by block, those of the same bit added up."""
    together = np.concatenate(hits)
    together.sort()
    bits = together >> 32
    first = np.flatnonzero(np.append(True, bits[1:] != bits[:-1]))
    counts, bits = np.add.reduceat(together & 0xFFFFFFFF, first), bits[first]
    blocks, starts = np.unique(bits >> 16, return_index=True)
    ends = pa.array(np.append(starts, len(bits)), pa.int32())
    places = pa.array((bits & 0xFFFF).astype(np.uint16).view(np.int16))
    lists = (pa.ListArray.from_arrays(ends, x) for x in (places, pa.array(counts, pa.int64())))
    return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), *lists], ["block", "bits", "n"])


def _hits(docs: DataFrame, n_bits: int) -> DataFrame:
    """(``block``, ``bits``, ``n``): how often words, pairs and triples hit each bit.

    A block is 65,536 neighbouring bits.  Its row lists those that are hit by
    their place in it, which takes far less room in a shuffle than a row each.
    A task adds up the hits of several shards first.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits, n_hits = [], 0
        for batch in batches:
            for shard in _shards(batch):
                for found in _shard_hits(*shard, n_bits):
                    hits.append(found)
                    n_hits += len(found)
                if n_hits >= _HITS_AT_ONCE:
                    yield _summed_hits(hits)
                    hits, n_hits = [], 0
        if n_hits:
            yield _summed_hits(hits)

    return docs.mapInArrow(count, "block int, bits array<smallint>, n array<bigint>")


def _frequent_bits(hits: DataFrame, n_bits: int, min_count: int) -> np.ndarray:
    """The bits with at least ``min_count`` hits, 64 to a number."""
    # Dealt out by block, the hits of a bit are together and are summed without another shuffle.
    each = hits.repartition("block").select("block", F.inline(F.arrays_zip("bits", "n")))
    summed = each.groupBy("block", "bits").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
    place = F.pmod(F.col("bits").cast("long"), F.lit(1 << 16))
    frequent = summed.select((F.col("block").cast("long") * (1 << 16) + place).alias("bit"))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))
    # At most one row for every 64 bits reaches the driver.
    rows = frequent.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.bit_or(mask).alias("bits")).toArrow()
    bits = np.zeros(n_bits // 64, np.uint64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def phrase_counts(
    docs: DataFrame, text: str = "text", language: str = "lang", min_count: int = MIN_COUNT
) -> DataFrame:
    """(``lang``, ``phrase``, ``n``): phrases of 1 to 4 words, space-joined.

    Has every phrase with at least ``min_count`` occurrences in its language
    and, as the empty phrase, the language's number of words.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select(
        F.col(f"`{text}`").alias("text"),
        F.coalesce(F.col(f"`{language}`"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
    )
    n_bits = SCREEN_BITS
    frequent = _frequent_bits(_hits(docs, n_bits), n_bits, min_count)
    bits = docs.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, numbers, words in _shards(batch):
                screen = Screen(_word_hashes(language, words), n_bits, bits.value)
                total = int(np.count_nonzero(numbers))
                yield _rows(language, pa.array([""]), [total])
                for n_words, first, counts in frequent_phrases(numbers, screen):
                    parts = (words.take(pa.array(numbers[first + k] - 1)) for k in range(n_words))
                    yield _rows(language, pc.binary_join_element_wise(*parts, " "), counts)

    in_shards = docs.mapInArrow(count, "lang string, phrase string, n long")
    summed = in_shards.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return summed.filter((F.col("n") >= min_count) | (F.col("phrase") == ""))


def _rows(language: str, phrases: pa.Array, counts) -> pa.RecordBatch:
    languages = pa.array([language]).take(pa.array(np.zeros(len(phrases), np.int64)))
    return pa.RecordBatch.from_arrays([languages, phrases, pa.array(counts, pa.int64())], ["lang", "phrase", "n"])


def _wide(count: str) -> Column:
    """A count as a decimal, whose products stay exact beyond 64 bits."""
    return F.col(count).cast("decimal(19,0)")


def collocations(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    min_count: int = MIN_COUNT,
    absorbed_percent: int = ABSORBED_PERCENT,
    per_language: int = PHRASES_PER_LANGUAGE,
) -> DataFrame:
    """The phrases of 2 to 4 words that hold together best, ranked per language.

    A phrase has ``a`` occurrences; cut in two, its parts have ``l`` and
    ``r``.  Its ``score`` is a million times the Dice coefficient of its
    weakest cut, rounded down.  A phrase that mostly occurs inside a longer
    one is left out.  ``n`` is the language's number of words.  Texts
    without a language belong to ``und``; a null text has no words, repeated
    rows count each time, and without frequent phrases there are no rows.
    """
    counts = stored(phrase_counts(docs, text, language, min_count), "phrase-counts")
    word_list = F.split("phrase", " ")
    longer = counts.filter("phrase != ''").withColumn("words", word_list).filter(F.size("words") > 1)
    candidates = longer.select("lang", "phrase", "words", F.col("n").alias("a"))

    def joined(first: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("words", first, length), " ")

    # A longer phrase is never more frequent than those inside it, so that
    # phrases with one word more decide for all longer ones.
    inside = F.array(joined(1, F.size("words") - 1), joined(2, F.size("words") - 1))
    around = (
        candidates.filter(F.size("words") > 2)
        .select("lang", F.explode(inside).alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("around"))
    )
    absorbed = 100 * _wide("around") >= absorbed_percent * _wide("a")
    own = candidates.join(around, ["lang", "phrase"], "left").filter(~F.coalesce(absorbed, F.lit(False)))

    cuts = own.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        joined(1, F.col("k")).alias("left"),
        joined(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"),
    )
    for side, count in (("left", "l"), ("right", "r")):
        parts = counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
        cuts = cuts.join(parts, ["lang", side])
    score = F.call_function("div", 2_000_000 * _wide("a"), _wide("l") + _wide("r"))
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.*")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.filter("phrase = ''").select("lang", "n")
    return (
        scored.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= per_language)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best collocations of every language in the documents."""
    return collocations(table(spark, base_dir, "documents"))
