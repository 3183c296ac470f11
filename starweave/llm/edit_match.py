"""Search for test items in training documents, allowing for a few changed characters.

With at most e edits, one of e + 1 pieces of an item survives unchanged.  An Aho-Corasick
automaton finds all pieces in one pass over a text; around each hit, Myers' bit-parallel
algorithm computes the edit distance of the whole item.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edits allowed, as a share of an item's length.
ERROR_SHARE = 0.06
#: Items searched for in one pass over the documents; this bounds what each task holds.
BLOCK_ITEMS = 20_000


def normalised(text: str | None) -> str:
    """Lower case, with one blank for any white space."""
    return " ".join(text.lower().split()) if text else ""


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors`` + 1 pieces of nearly equal length, with their places."""
    cuts = [i * len(item) // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def edit_distance_within(item: str, text: str) -> int:
    """Least number of edits that turns ``item`` into some part of ``text``."""
    m = len(item)
    full, top = (1 << m) - 1, 1 << (m - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    plus, minus, distance = full, 0, m
    best = m
    for c in text:
        same = places.get(c, 0)
        diagonal = (((same & plus) + plus) ^ plus) | same | minus
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
        best = min(best, distance)
    return best


class ItemIndex:
    """Pieces of a block of items, ready for search."""

    def __init__(self, items: list[tuple[int, str]], error_share: float) -> None:
        self.items = [(i, t, int(error_share * len(t))) for i, t in items]
        found: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text, errors) in enumerate(self.items):
            for at, piece in pieces(text, errors):
                found.setdefault(piece, []).append((k, at))
        self.automaton = ahocorasick.Automaton()
        for piece, where in found.items():
            self.automaton.add_word(piece, (len(piece), where))
        if found:
            self.automaton.make_automaton()

    def matches(self, text: str) -> list[tuple[int, int]]:
        """(item id, edits) of each item that ``text`` holds."""
        starts: dict[int, set[int]] = {}
        if len(self.automaton):
            for end, (length, where) in self.automaton.iter(text):
                for k, at in where:
                    starts.setdefault(k, set()).add(end - length + 1 - at)
        found = []
        for k, places in starts.items():
            item, pattern, errors = self.items[k]
            best, done = errors + 1, -1
            for start in sorted(places):
                # Hits whose items would start within the error budget share one comparison.
                if start <= done and best > 0:
                    continue
                done = start + errors
                part = text[max(0, start - errors):start + len(pattern) + 2 * errors]
                best = min(best, edit_distance_within(pattern, part))
                if not best:
                    break
            if best <= errors:
                found.append((item, best))
        return found


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", error_share: float = ERROR_SHARE,
               block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``id_col``, ``item_id_col`` and ``edits`` for every document and item that it holds.

    A document holds an item if some part of it turns into the item with at most
    ``error_share`` of the item's length in edits; upper case and white space don't count.
    Null or blank texts and items match nothing.  Repeated items count once, repeated documents
    each time.
    """
    known = (items.select(F.col(item_id_col).alias("i"), F.col(item_text_col).alias("t"))
             .where("i IS NOT NULL AND trim(t) <> ''").distinct())
    blocks = -(-known.count() // block_items)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind, item_kind = (f.dataType.simpleString() for f in (rows.schema["id"], known.schema["i"]))
    schema = f"id {kind}, item {item_kind}, edits int"

    def search(block: int) -> DataFrame:
        part = known.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == block).collect()
        texts = sorted((i, n) for i, t in part if (n := normalised(t)))

        def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(texts, error_share)
            for batch in batches:
                found = [(i.as_py(), *m) for i, t in zip(batch.column(0), batch.column(1), strict=True)
                         for m in index.matches(normalised(t.as_py()))]
                ids, item, edits = zip(*found, strict=True) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, batch.column(0).type), pa.array(item), pa.array(edits, pa.int32())]
                    if found else [pa.array([], f.type) for f in pa.schema(
                        [("id", batch.column(0).type), ("item", pa.int64()), ("edits", pa.int32())])],
                    names=["id", "item", "edits"])

        return rows.mapInArrow(searched, schema)

    found = reduce(DataFrame.unionByName, map(search, range(blocks))) if blocks else \
        docs.sparkSession.createDataFrame([], schema)
    return found.withColumnsRenamed({"id": id_col, "item": item_id_col})
