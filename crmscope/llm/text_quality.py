"""Quality rules: base counts, and how far a text's make-up is from that of its language.

A language reference is two histograms over all texts of a declared language that pass the base
rules: shares of character classes, and shares of the language's most common words. A text is
compared with every reference by Jensen-Shannon distance (0: same shares, 1: nothing in
common), and judged by the nearest. Short texts have noisy histograms, so each test has a least
number of words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmscope.llm.words import Texts, find_words, signed, span_hashes, text_slices, word_hashes
from crmscope.session import ensure_checkpoint_dir

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
COMMON_WORDS = 100
SYMBOLS = b"#*$%&|<>"
BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Character classes by first byte in UTF-8: lower case, upper case, digits, blanks, line feeds, sentence marks,
# symbols, other ASCII, then characters of two, three and four bytes. Later bytes count as nothing.
CLASSES = 11
_CLASS = np.full(256, CLASSES, np.uint8)
_CLASS[:128], _CLASS[0xC0:0xE0], _CLASS[0xE0:0xF0], _CLASS[0xF0:] = 7, 8, 9, 10
for _number, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r",
                                  b".,;:!?'\"()-", SYMBOLS)):
    _CLASS[list(_chars)] = _number


class References(NamedTuple):
    """``words``: sorted hashes of all common words; a row per language in ``letters`` and ``shares``,
    whose last column is for all other words."""

    words: np.ndarray
    letters: np.ndarray
    shares: np.ndarray


def _repeats(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, whether an equal one exists in its text, and whether one comes before it."""
    order = np.lexsort((values, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (values[order][1:] == values[order][:-1])
    before = np.concatenate(([False], same))
    any_, earlier = np.zeros(len(owner), bool), np.zeros(len(owner), bool)
    any_[order], earlier[order] = before | np.concatenate((same, [False])), before
    return any_, earlier


def base_counts(texts: Texts) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """The base counts of each text, and owner and hash of every word."""
    words = find_words(texts)
    hashes, owner, n = word_hashes(texts, words), words.owners(), len(texts)
    data, offsets = texts.data, texts.offsets
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    length = chars[words.ends] - chars[words.starts]

    symbol = np.concatenate(([0], np.cumsum(_CLASS[data] == 6)))
    feeds = np.flatnonzero(data == 10)
    starts, ends = np.sort(np.concatenate((offsets[:-1], feeds + 1))), np.sort(np.concatenate((feeds, offsets[1:])))
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    line_owner = np.searchsorted(offsets, starts, "right") - 1
    _, again = _repeats(line_owner, span_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends))

    covered = np.zeros(len(hashes), bool)
    if len(hashes) > 2:
        at = np.flatnonzero(owner[2:] == owner[:-2])
        found, _ = _repeats(owner[at], span_hashes(hashes, at, at + 3))
        for k in range(3):
            covered[at[found] + k] = True
    return {"n_words": words.counts(), "word_chars": np.bincount(owner, length, n).astype(np.int64),
            "n_symbols": symbol[offsets[1:]] - symbol[offsets[:-1]], "n_dup_lines": np.bincount(line_owner[again], minlength=n),
            "n_repeat_words": np.bincount(owner[covered], minlength=n)}, owner, hashes


def _base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * counts["n_words"])


def _letters(texts: Texts) -> np.ndarray:
    row = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    return np.bincount(row * (CLASSES + 1) + _CLASS[texts.data], minlength=len(texts) * (CLASSES + 1)).reshape(-1, CLASSES + 1)[:, :CLASSES]


def _language_counts(languages: Sequence[str]):
    """Counts per language: of character classes (``word`` null, ``item`` their number) and of each word's hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in text_slices(batch.column(1), 8 << 20):
                counts, owner, hashes = base_counts(texts)
                letters, good = _letters(texts), ~_base_failed(counts)
                for number, language in enumerate(languages):
                    rows = good & (names[texts.first_row:texts.first_row + len(texts)] == language)
                    if rows.any():
                        word, n = np.unique(hashes[rows[owner]], return_counts=True)
                        item = np.concatenate((np.arange(CLASSES), signed(word)))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(item), number, np.int32)), pa.array(np.arange(len(item)) >= CLASSES), pa.array(item),
                             pa.array(np.concatenate((letters[rows].sum(axis=0), n)))], ["language", "is_word", "item", "n"])
    return run


def learn_references(docs: DataFrame, languages: Sequence[str], language_col: str = "lang", text_col: str = "text") -> References:
    """References of the ``languages`` from all texts that declare them and pass the base rules."""
    counts = docs.select(language_col, text_col).mapInArrow(
        _language_counts(languages), "language int, is_word boolean, item long, n long") \
        .groupBy("language", "is_word", "item").agg(F.sum("n").alias("n")).checkpoint()
    top = Window.partitionBy("language", "is_word").orderBy(F.desc("n"), "item")
    totals = {(r.language, r.is_word): r.n for r in counts.groupBy("language", "is_word").agg(F.sum("n").alias("n")).collect()}
    best = counts.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= COMMON_WORDS)
    common = sorted({r.item for r in best.where("is_word").select("item").collect()}, key=lambda x: x % 2**64)
    place = {word: k for k, word in enumerate(common)}
    letters, shares = np.zeros((len(languages), CLASSES)), np.zeros((len(languages), len(common) + 1))
    rows = counts.where(~F.col("is_word") | F.col("item").isin(common)) if common else counts.where("not is_word")
    for r in rows.collect():
        (shares if r.is_word else letters)[r.language, place[r.item] if r.is_word else r.item] = r.n / max(1, totals[r.language, r.is_word])
    shares[:, -1] = 1 - shares[:, :-1].sum(axis=1)
    seen = letters.sum(axis=1) > 0
    return References(np.array(common, np.int64).view(np.uint64), letters[seen], shares[seen])


def distances(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of counts to its nearest reference; 0 without references or counts."""
    p = counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
    least = np.full(len(p), 1.0 if len(references) else 0.0)
    for q in references:
        middle = (p + q) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
        least = np.minimum(least, np.sqrt(np.clip(parts.sum(axis=1) / 2, 0, 1)))
    return np.where(counts.sum(axis=1) > 0, least, 0.0)


def rate_texts(docs: DataFrame, languages: Sequence[str] = ("en", "de", "fr", "es"), id_col: str = "doc_id", text_col: str = "text",
               language_col: str = "lang", most_letter_distance: float = 0.3, most_word_distance: float = 0.53,
               least_letter_words: int = 50, least_distance_words: int = 50) -> DataFrame:
    """Base counts, distances to the language references and a verdict for every row.

    Returns the id column, the base counts, ``letter_distance``, ``word_distance``, ``base_failed`` and ``kept``.
    A text fails the base rules with under 50 words or over half of its words in repeated three-word
    windows. It fails on a distance only with enough words for that histogram.

    A null or empty text has zero counts and fails. Other declared languages, and null, take no part
    in the references, but their texts are judged like all others. Repeated rows are judged one by one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    learnt = docs.sparkSession.sparkContext.broadcast(learn_references(docs, languages, language_col, text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = learnt.value
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                counts, owner, hashes = base_counts(texts)
                width = len(known.words) + 1
                column = np.searchsorted(known.words, hashes)
                column[np.append(known.words, np.uint64(0))[column] != hashes] = width - 1
                words = np.bincount(owner * width + column, minlength=len(texts) * width).reshape(-1, width)
                by_letter, by_word = distances(_letters(texts), known.letters), distances(words, known.shares)
                failed = _base_failed(counts)
                far = (by_letter > most_letter_distance) & (counts["n_words"] >= least_letter_words) \
                    | (by_word > most_word_distance) & (counts["n_words"] >= least_distance_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, len(texts)), *(pa.array(counts[c].astype(np.int64)) for c in BASE_COLUMNS),
                     pa.array(by_letter), pa.array(by_word), pa.array(failed), pa.array(~failed & ~far)],
                    [id_col, *BASE_COLUMNS, "letter_distance", "word_distance", "base_failed", "kept"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(run, T.StructType([
        rows.schema[0], *(T.StructField(c, T.LongType()) for c in BASE_COLUMNS), T.StructField("letter_distance", T.DoubleType()),
        T.StructField("word_distance", T.DoubleType()), T.StructField("base_failed", T.BooleanType()),
        T.StructField("kept", T.BooleanType())]))
