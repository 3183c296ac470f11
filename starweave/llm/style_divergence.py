"""Quality rules on how far a text's character and word use is from that of its language.

The reference of a language counts, over all its documents, the characters of each class and
the words (hashed into cells; common words stand out).  A document is compared with every
reference by the Jensen-Shannon distance, and the nearest one counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm import packs as P

#: A text is judged on its characters and words only if it has so many of them.
MIN_CHARACTERS, MIN_WORDS = 200, 50
MAX_CHARACTER_DISTANCE, MAX_WORD_DISTANCE = 0.24, 0.42
WORD_CELLS = 4096
COMMON_WORDS = 40

#: Character classes: lower case, upper case, digit, blank, sentence sign, other ASCII sign, other letter.
CLASSES = 7
_CLASS = np.full(256, 5)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[9:14], _CLASS[32] = 0, 1, 2, 3, 3
_CLASS[[ord(c) for c in ".,;:!?'\"()-"]] = 4
_CLASS[128:192], _CLASS[192:] = CLASSES, 6  # later bytes of a character don't count
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


class References(NamedTuple):
    """For each language: shares of the character classes, cells of its common words, their shares."""

    classes: np.ndarray
    cells: np.ndarray
    words: np.ndarray


def _class_counts(pack: P.Pack) -> np.ndarray:
    n = len(pack.ids)
    doc = np.repeat(np.arange(n), pack.ends - pack.starts + 1)
    kinds = _CLASS[pack.data]
    kinds[pack.ends] = CLASSES
    return np.bincount(doc * (CLASSES + 1) + kinds, minlength=n * (CLASSES + 1)).reshape(n, -1)[:, :CLASSES]


def learn_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     common_words: int = COMMON_WORDS) -> References:
    """Count classes and word cells of all texts by language; the driver gets the sums only."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        names: list[str] = []

        def numbered(batch: pa.RecordBatch) -> pa.RecordBatch:
            langs = batch.column(0).to_pylist()
            names.extend(x for x in dict.fromkeys(langs) if x not in names)
            return pa.RecordBatch.from_arrays([pa.array([names.index(x) for x in langs]), batch.column(1)], names=["l", "t"])

        for pack in P.packs_of(map(numbered, batches)):
            words, classes = P.words_of(pack, lower=True), _class_counts(pack)
            cells = (words.code % np.uint64(WORD_CELLS)).astype(int)
            for k in np.unique(pack.ids):
                total = totals.setdefault(names[k], np.zeros(CLASSES + WORD_CELLS, np.int64))
                total[:CLASSES] += classes[pack.ids == k].sum(0)
                total[CLASSES:] += np.bincount(cells[pack.ids[words.doc] == k], minlength=WORD_CELLS)
        for lang, total in totals.items():
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(some), "cell": some, "n": total[some]})

    rows = docs.select(F.col(lang_col).alias("l"), F.col(text_col).cast("string").alias("t")).dropna()
    sums = rows.mapInArrow(counted, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    table: dict[str, np.ndarray] = {}
    for lang, cell, n in sums.collect():
        table.setdefault(lang, np.zeros(CLASSES + WORD_CELLS))[cell] = n
    totals = np.array([table[x] for x in sorted(table)]).reshape(-1, CLASSES + WORD_CELLS)
    classes, words = totals[:, :CLASSES], totals[:, CLASSES:]
    cells = np.argsort(-words, axis=1, kind="stable")[:, :common_words]
    share = np.take_along_axis(words, cells, 1) / np.maximum(1, words.sum(1, keepdims=True))
    return References(classes / np.maximum(1, classes.sum(1, keepdims=True)), cells,
                      np.hstack([share, 1 - share.sum(1, keepdims=True)]))


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of distributions in the last axis."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = sum(np.where(x > 0, x * np.log2(x / middle), 0).sum(-1) for x in (p, q)) / 2
    return np.sqrt(np.clip(terms, 0, 1))


def _repeats(doc: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry: stands more than once in its document; is not the first of its kind there."""
    key = P.mix(code + P.mix(doc.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    many, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    many[order[1:]] = later[order[1:]] = same
    many[order[:-1]] |= same
    return many, later


def _line_repeats(pack: P.Pack, words: P.Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their document, counted by document."""
    end = np.flatnonzero(pack.data == 10)
    start = np.concatenate([[0], end[:-1] + 1])
    has_word = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[has_word], end[has_word]
    doc = np.searchsorted(pack.starts, start, "right") - 1
    _, later = _repeats(doc, P.span_codes(P._BYTE_CODE[pack.data], start, end, P._BASE))
    return np.bincount(doc[later], minlength=len(pack.ids))


def measure_quality(docs: DataFrame, references: References, id_col: str = "doc_id", text_col: str = "text",
                    max_character_distance: float = MAX_CHARACTER_DISTANCE,
                    max_word_distance: float = MAX_WORD_DISTANCE) -> DataFrame:
    """Counts, distances and verdict of each row.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` (words in runs of three that the text repeats) describe the text.
    ``base_failed`` marks texts with fewer than 50 words or with over half of them repeated.
    ``character_distance`` and ``word_distance`` are null for texts that are too short to tell.
    ``kept`` is true for the texts that pass both.  A null text has no words.
    """
    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pack in P.packs_of(batches):
            yield describe(pack)

    def describe(pack: P.Pack) -> pa.RecordBatch:
        n, words = len(pack.ids), P.words_of(pack)
        per_doc = lambda where: np.bincount(where, minlength=n)
        n_words = per_doc(words.doc)
        letters = np.concatenate([[0], np.cumsum((pack.data & 0xC0) != 0x80)])
        chars = np.bincount(words.doc, letters[words.end] - letters[words.start], minlength=n).astype(np.int64)
        at, codes = P.word_windows(words, 3)
        many, _ = _repeats(words.doc[at], codes)
        repeated = per_doc(words.doc[P.covered(at[many], 3, len(words.code))])
        symbols = per_doc(np.searchsorted(pack.starts, np.flatnonzero(_SYMBOL[pack.data]), "right") - 1)
        failed = (n_words < 50) | (100 * repeated > 50 * n_words)

        classes = _class_counts(pack).astype(float)
        size = classes.sum(1)
        low = P.words_of(pack, lower=True)
        cell = (low.code % np.uint64(WORD_CELLS)).astype(int)
        far_chars, far_words = np.full(n, np.nan), np.full(n, np.nan)
        for k in range(len(references.classes)):
            place = np.full(WORD_CELLS, references.cells.shape[1])
            place[references.cells[k]] = np.arange(references.cells.shape[1])
            width = references.cells.shape[1] + 1
            used = np.bincount(low.doc * width + place[cell], minlength=n * width).reshape(n, width)
            far_words = np.fmin(far_words, js_distance(used / np.maximum(1, n_words)[:, None], references.words[k]))
            far_chars = np.fmin(far_chars, js_distance(classes / np.maximum(1, size)[:, None], references.classes[k]))
        far_chars[size < MIN_CHARACTERS] = far_words[n_words < MIN_WORDS] = np.nan
        kept = ~failed & ~(far_chars > max_character_distance) & ~(far_words > max_word_distance)
        return pa.RecordBatch.from_pydict({
            "id": pa.array(pack.ids, mask=pack.ids == P.NO_ID), "n_words": n_words, "word_chars": chars,
            "n_symbols": symbols, "n_dup_lines": _line_repeats(pack, words), "n_repeat_words": repeated,
            "base_failed": failed, "character_distance": pa.array(far_chars, from_pandas=True),
            "word_distance": pa.array(far_words, from_pandas=True), "kept": kept})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(measured, (
        "id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, character_distance double, word_distance double, kept boolean")
    ).withColumnRenamed("id", id_col)
