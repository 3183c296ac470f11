"""Removal of byte strings that an earlier document already holds, by a Burrows-Wheeler transform.

Every 50-byte string is anchored at the smallest 16-byte gram inside it.  The gram and the 17 bytes
on its wider side are the string's key.  Neighbouring strings with one key form a piece of text;
equal strings always lie in pieces with equal keys.  Pieces whose key stands in one document only
are done.  The others meet by key.  Where a key has so many different pieces that they could fill a
task, each string becomes a piece of its own, which spreads them evenly.  A key whose pieces are all
equal is done too.  The different pieces of all other keys in a group share one transform.
Backward extension of all its intervals, level by level, finds the places where the common prefix
of neighbours in suffix order is 0, 1, 2, ... bytes long.  It stops at the minimum length:
neighbours without such a place share a string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm import packs as P
from starweave.llm.sketch_dedup import first_last

MIN_BYTES = 50
GRAM_BYTES = 16
#: A key with more different pieces in a pack, or among packs (told apart by one byte), is frequent.
FREQUENT = 64
#: Text for which one transform answers; the transform takes about a hundred times its pieces' size.
BUCKET_BYTES = 1 << 20
#: Strings whose anchors are found at once, few enough for a processor's cache.
BLOCK = 1 << 14
#: Ends a piece; no UTF-8 text holds this byte.
_END = 0xFF


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[:len(x) - (width - done)], x[width - done:]) if width > done else x


def _anchored(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Code of every gram, and for every string of ``length`` bytes twice the place of its smallest
    gram, plus one if its key reaches to the left."""
    side = (length - GRAM_BYTES) // 2
    strings = len(data) - length + 1
    grams, keys = np.empty(len(data) - GRAM_BYTES + 1, np.uint64), np.empty(strings, np.int64)
    for at in range(0, strings, BLOCK):
        gram, width = P._BYTE_CODE[data[at:at + BLOCK + length - 1]], 1
        while width < GRAM_BYTES:
            gram = gram[:-width] * np.uint64(P._BASE + 2 * width) + (gram[width:] ^ (gram[width:] >> np.uint64(29)))
            width *= 2
        gram = P.mix(gram)
        grams[at:at + len(gram)] = gram
        # The half that ranks a gram is the same in every pack; ties go to the first.
        half = np.uint64(32)
        ranked = (gram >> half << half) | np.arange(len(gram), dtype=np.uint64)
        anchor = (_sliding_min(ranked, length - GRAM_BYTES + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        keys[at:at + BLOCK] = 2 * (at + anchor) + (anchor - np.arange(len(anchor)) >= side)
    return grams, keys


class Pieces(NamedTuple):
    """Pieces in text order: first byte, end, code of the key, code of the two ends, document."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    ends: np.ndarray
    doc: np.ndarray


def pieces(pack: P.Pack, length: int) -> Pieces:
    """All strings of ``length`` bytes inside one document, gathered by key."""
    none = np.zeros(0, np.int64)
    if len(pack.data) < length:
        return Pieces(none, none, none.astype(np.uint64), none.astype(np.uint64), none)
    gram, key = _anchored(pack.data, length)
    side = (length - GRAM_BYTES) // 2
    inside = np.ones(len(key), bool)
    for start, end in zip(np.maximum(pack.starts, pack.ends - length + 1).tolist(), pack.ends.tolist(), strict=True):
        inside[start:end + 1] = False
    key[~inside] = -1
    cut = np.flatnonzero(np.diff(key, prepend=-1, append=-1))
    first, last = cut[:-1], cut[1:]
    real = key[first] >= 0 if len(first) else np.zeros(0, bool)
    first, last = first[real], last[real]
    begin = key[first] // 2 - side * (key[first] % 2)
    code = np.zeros(len(begin), np.uint64)
    for offset in [*range(0, side, GRAM_BYTES), side]:
        code = P.mix(code + gram[begin + offset])
    end = last + length - 1
    return Pieces(first, end, code, P.mix(gram[first]) + gram[end - GRAM_BYTES],
                  np.searchsorted(pack.starts, first, "right") - 1)


def single_strings(pack: P.Pack, found: Pieces, length: int) -> Pieces:
    """Each string of the given pieces as a piece whose key is the whole string."""
    count = found.end - found.start - length + 1
    start = np.repeat(found.start - np.cumsum(count) + count, count) + np.arange(count.sum())
    code = P.span_codes(P._BYTE_CODE[pack.data], start, start + length, P._BASE)
    return Pieces(start, start + length, code, code, np.repeat(found.doc, count))


def key_states(messages: list[bytes]) -> list[bytes]:
    """For each message two bits a key: it may stand in several documents; it may be frequent.

    A message holds the number of keys, 32 bits of each, a byte that tells one of its pieces from others,
    and the same two bits for the pack alone.  The packs of a key are counted in two rows of cells,
    of which the smaller count is no less than the true one.
    """
    sizes = [int(np.frombuffer(m, np.int64, 1)[0]) for m in messages]
    values = np.concatenate([np.frombuffer(m, np.uint32, n, 8) for m, n in zip(messages, sizes, strict=True)])
    shown = np.concatenate([np.frombuffer(m, np.uint8, n, 8 + 4 * n) for m, n in zip(messages, sizes, strict=True)])
    bits = np.uint32(32 - max(10, min(32, int(4 * len(values)).bit_length())))
    cells = [(values * np.uint32(factor)) >> bits for factor in (0x9E3779B1, 0x85EBCA77)]
    packs = np.minimum(*[np.bincount(c)[c] for c in cells]) if len(values) else np.zeros(0, np.int64)
    frequent = packs > FREQUENT
    pairs = np.unique(values[frequent].astype(np.int64) << 8 | shown[frequent]) >> 8
    kinds, count = np.unique(pairs, return_counts=True)
    frequent = np.isin(values, kinds[count > FREQUENT])
    replies, at = [], 0
    for m, n in zip(messages, sizes, strict=True):
        own = np.unpackbits(np.frombuffer(m, np.uint8, offset=8 + 5 * n), count=2 * n).reshape(2, n) > 0
        replies.append(np.packbits(np.stack([own[0] | (packs[at:at + n] > 1), own[1] | frequent[at:at + n]])).tobytes())
        at += n
    return replies


def transform(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Rotations of ``text`` ordered by their first ``depth`` bytes or more, and the bytes before them."""
    key, width = text.astype(np.uint64), 1
    while width < 8:
        key = key << np.uint64(8 * width) | np.roll(key, -width)
        width *= 2
    while True:
        order = np.argsort(key)
        if width >= depth:
            return order, text[order - 1]
        ranked = key[order]
        rank = np.empty(len(text), np.uint64)
        rank[order] = np.cumsum(np.diff(ranked, prepend=ranked[0]) != 0).astype(np.uint64)
        key = rank << np.uint64(32) | np.roll(rank, -width)
        width *= 2


def prefix_breaks(before: np.ndarray, length: int) -> np.ndarray:
    """Places in suffix order whose common prefix with the place before is shorter than ``length``.

    ``before`` is the Burrows-Wheeler transform.  A wavelet matrix extends the intervals of all
    strings of one length by every byte that precedes them.  An interval that ends at a known
    break brings nothing new, so each place is expanded once.
    """
    n = len(before)
    zeros, bits, order = [], [], before
    for shift in range(7, -1, -1):
        bit = (order >> shift & 1).astype(bool)
        bits.append(np.concatenate([[0], np.cumsum(~bit, dtype=np.int32)]).astype(np.int32))
        zeros.append(int(bits[-1][-1]))
        order = np.concatenate([order[~bit], order[bit]])
    counts = np.bincount(before, minlength=256)
    smaller = np.concatenate([[0], np.cumsum(counts)[:-1]])
    base = np.zeros(256, np.int64)
    found, at = np.unique(order, return_index=True)
    base[found] = at
    known = np.zeros(n + 1, bool)
    known[[0, n]] = True
    left, right = np.array([0]), np.array([n])
    for _ in range(length):
        byte = np.zeros(len(left), np.int64)
        for rank, zero in zip(bits, zeros, strict=True):
            l0, r0 = rank[left], rank[right]
            l1, r1 = zero + left - l0, zero + right - r0
            low, high = l0 < r0, l1 < r1
            left, right = np.concatenate([l0[low], l1[high]]), np.concatenate([r0[low], r1[high]])
            byte = np.concatenate([byte[low] * 2, byte[high] * 2 + 1])
        shift = smaller[byte] - base[byte]
        left, right = left + shift, right + shift
        new = ~known[right]
        known[right] = True
        # The last string of a byte ends where the next byte begins, which is known only once.
        left, right = left[new], right[new]
        if not len(left):
            break
    return known[:n]


def smallest_ids(texts: list[bytes], ids: np.ndarray, length: int) -> np.ndarray:
    """For each byte of the joined texts (one end byte after each): smallest id that holds the
    string of ``length`` bytes which starts there."""
    text = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
    size = np.array([len(t) + 1 for t in texts])
    end = np.repeat(np.cumsum(size), size)
    own = np.where(np.arange(len(text)) + length < end, np.repeat(ids, size), P.NO_ID)
    order, before = transform(text, length)
    cut = np.flatnonzero(prefix_breaks(before, length))
    smallest = np.empty(len(text), np.int64)
    smallest[order] = np.repeat(np.minimum.reduceat(own[order], cut), np.diff(np.append(cut, len(text))))
    return smallest


def _unpack(message: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Ids, keys and texts of a message: their number, the ids, the keys, the ends, the bytes."""
    n = int(np.frombuffer(message, np.int64, 1)[0])
    ids, keys, ends = np.frombuffer(message, np.int64, 3 * n, 8).reshape(3, n)
    data = message[8 + 24 * n:]
    return ids, keys, [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


def late_strings(messages: list[bytes], length: int) -> list[bytes]:
    """For each text of each message, a bit per string: a smaller id than the text's holds it."""
    known: dict[bytes, int] = {}
    key_of: dict[bytes, int] = {}
    unpacked = [_unpack(m) for m in messages]
    for ids, keys, texts in unpacked:
        key_of.update(zip(texts, keys.tolist(), strict=True))
        for i, t in zip(ids.tolist(), texts, strict=True):
            if i < known.get(t, i + 1):
                known[t] = i
    # Equal strings have equal keys, so a text that is alone with its key has no other holder.
    _, key, count = np.unique(np.array([key_of[t] for t in known], np.int64), return_inverse=True, return_counts=True)
    several = (count[key] > 1).tolist()
    mixed = [t for t, some in zip(known, several, strict=True) if some]
    alone = [t for t, some in zip(known, several, strict=True) if not some]
    size = [len(t) + 1 for t in mixed + alone]
    place = dict(zip(mixed + alone, np.cumsum([0, *size]).tolist(), strict=False))
    smallest = np.repeat(np.array([known[t] for t in alone], np.int64), size[len(mixed):])
    if mixed:
        smallest = np.concatenate([smallest_ids(mixed, np.array([known[t] for t in mixed]), length), smallest])
    replies = []
    for ids, _, texts in unpacked:
        count = np.array([len(t) - length + 1 for t in texts])
        at = np.repeat(np.array([place[t] for t in texts]) - np.cumsum(count) + count, count) + np.arange(count.sum())
        replies.append(np.packbits(smallest[at] < np.repeat(ids, count)).tobytes())
    return replies


def remove_repeated_bytes(docs: DataFrame, length: int = MIN_BYTES, id_col: str = "doc_id",
                          text_col: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Remove each byte inside a string of ``length`` bytes that a smaller id's text holds too.

    Returns one row for each input row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes), ``kept_sha256`` and ``kept`` (the remaining bytes; a cut may fall inside a
    character).  A null text is empty.  Rows that share an id don't remove each other's bytes; a
    row without an id ranks last.  Other columns are not read.
    """
    packs = P.write_packs(docs, id_col, text_col)
    buckets = P.bucket_count(packs, bucket_bytes)

    def keys(pack: P.Pack, _: list) -> Iterator[tuple[int, bytes]]:
        found = pieces(pack, length)
        codes, first, last = first_last(found.code, pack.ids[found.doc])
        order = np.argsort(found.code, kind="stable")
        begin = np.searchsorted(found.code[order], codes)
        shown = (found.ends[order[begin]] >> np.uint64(56)).astype(np.uint8)
        end = np.append(begin[1:], len(order))
        many = end - begin > FREQUENT
        for k in np.flatnonzero(many).tolist():
            many[k] = len(np.unique(found.ends[order[begin[k]:end[k]]])) > FREQUENT
        for bucket, part in P.by_bucket(codes, buckets):
            own = np.packbits(np.stack([first[part] < last[part], many[part]]))
            yield bucket, b"".join([np.int64(part.stop - part.start).tobytes(), codes[part].astype(np.uint32).tobytes(),
                                    shown[part].tobytes(), own.tobytes()])

    def shared(pack: P.Pack, answers: list[bytes]) -> tuple:
        """Pieces whose key may stand in several documents, by bucket; distinct texts first."""
        found = pieces(pack, length)
        order = np.argsort(found.code)
        new = np.diff(found.code[order], prepend=~found.code[order[:1]]) != 0
        codes = found.code[order[new]]
        state = np.zeros((2, len(codes)), bool)
        for (_, part), bits in zip(P.by_bucket(codes, buckets), answers, strict=True):
            n = part.stop - part.start
            state[:, part] = np.unpackbits(np.frombuffer(bits, np.uint8), count=2 * n).reshape(2, n)
        some, frequent = np.empty((2, len(order)), bool)
        some[order], frequent[order] = state[:, np.cumsum(new) - 1]
        split = single_strings(pack, Pieces(*(c[some & frequent] for c in found)), length)
        found = Pieces(*(np.concatenate([c[some & ~frequent], d]) for c, d in zip(found, split, strict=True)))
        found = Pieces(*(c[np.argsort(found.code, kind="stable")] for c in found))
        data, texts, numbers = pack.data.tobytes(), {}, []
        for a, b in zip(found.start.tolist(), found.end.tolist(), strict=True):
            numbers.append(texts.setdefault(data[a:b], len(texts)))
        number = np.array(numbers, np.int64)
        first = np.full(len(texts), P.NO_ID)
        np.minimum.at(first, number, pack.ids[found.doc])
        own = np.zeros(len(texts), np.uint64)
        own[number[::-1]] = found.code[::-1]
        return found.start, found.doc, number, list(texts), first, own

    def ask(pack: P.Pack, answers: list[list[bytes]]) -> Iterator[tuple[int, bytes]]:
        *_, texts, first, own = shared(pack, answers[0])
        for bucket, part in P.by_bucket(own, buckets):
            ends = np.cumsum([len(t) for t in texts[part]])
            yield bucket, np.concatenate([[len(ends)], first[part], own[part].view(np.int64), ends]).astype(np.int64).tobytes() + b"".join(texts[part])

    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pack, answers in P.read_packs(batches):
            start, doc, number, texts, first, own = shared(pack, answers[0])
            count = np.array([len(t) - length + 1 for t in texts], np.int64)
            late = [np.unpackbits(np.frombuffer(bits, np.uint8), count=int(count[part].sum()))
                    for (_, part), bits in zip(P.by_bucket(own, buckets), answers[1], strict=True)]
            late = np.concatenate(late) if late else np.zeros(0, np.uint8)
            runs = count[number]
            step = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
            offset = (np.cumsum(count) - count)[number]
            # A text's smallest holder in this pack is the only one that the answer is about.
            gone = (late[np.repeat(offset, runs) + step] > 0) | np.repeat(pack.ids[doc] > first[number], runs)
            yield _rows(pack, P.covered((np.repeat(start, runs) + step)[gone], length, len(pack.data)))

    def _rows(pack: P.Pack, gone: np.ndarray) -> pa.RecordBatch:
        left = [pack.data[a:b][~gone[a:b]].tobytes() for a, b in zip(pack.starts, pack.ends, strict=True)]
        size = pack.ends - pack.starts
        begins = np.concatenate([[0], np.cumsum(gone & ~np.concatenate([[False], gone[:-1]]))])
        return pa.RecordBatch.from_pydict({
            "id": pa.array(pack.ids, mask=pack.ids == P.NO_ID), "n_bytes": size,
            "n_removed": size - np.array([len(t) for t in left]), "n_spans": begins[pack.ends] - begins[pack.starts],
            "kept_sha256": [hashlib.sha256(t).hexdigest() for t in left], "kept": pa.array(left, pa.binary())})

    located = P.exchange(P.exchange(packs, keys, key_states), ask, lambda messages: late_strings(messages, length))
    return located.mapInArrow(kept, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
                              ).withColumnRenamed("id", id_col)
