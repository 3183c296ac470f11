"""Exact similarity join of documents in the metric space of Jaccard distances.

The distance of two documents is one minus the share of word shingles that they have in
common.  Whole texts are nearly all at distance 1 from each other, so regions around pivots
would hold everything.  Their shingles are therefore split into small classes first: documents
within the threshold agree on a whole class.  Those that do form a region around the smallest id
among them, its pivot.

1. Every document is compared with its pivots; those within the threshold are linked.
2. What a region still holds in several components is joined again.  By the triangle inequality,
   two documents can only be within the threshold if their distances to the pivot are.

   Both steps first compare sketches of about a bit for each shingle, which bound the distance
   from below.  Only what they leave open needs the shingles themselves.
3. All links lie inside components.  There, every two different sets are compared in blocks, which
   only add up the number of links of each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm import packs as P
from starweave.llm.components import connected_components
from starweave.llm.sketch_dedup import add_sketches, first_last, smallest_ids

SHINGLE_WORDS, SIMILARITY = 5, 0.8
BUCKET_BYTES = 8 << 20
#: Rows of a region that are compared with as many others at once.
BLOCK_ROWS = 2000
#: Rows and shingles of a component's block in which links are counted.
LINK_ROWS, LINK_SHINGLES = 4000, 2 << 20
#: 64-bit words of the shortest sketch that bounds how many shingles two sets differ in.
SKETCH_WORDS = 16
#: Sizes of neighbouring bands grow by this factor.
BAND = 1.25


def shingle_sets(pack: P.Pack, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Document number and code of every distinct shingle, sorted by document.

    A text with fewer than ``size`` words has one shingle: all of its words.
    """
    words = P.words_of(pack, lower=True)
    at, codes = P.word_windows(words, size)
    first = np.searchsorted(words.doc, np.arange(len(pack.ids) + 1))
    few = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < size))
    whole = P.span_codes(words.code, first[few], first[few + 1], P._STEP)
    doc, codes = np.concatenate([words.doc[at], few]), np.concatenate([codes, whole])
    order = np.lexsort((codes, doc))
    doc, codes = doc[order], codes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (codes[1:] != codes[:-1])
    return doc[new], codes[new]


def projections(doc: np.ndarray, codes: np.ndarray, sizes: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Codes of projections, one of which any two sets within the threshold share.

    Two sets of at most u shingles within the threshold differ in at most d = 2u(1-s)/(1+s) of
    them.  Split by hash into d + 1 + e classes, the sets agree in more than e classes.  A set
    takes part in each size band in which it may have a partner.  Agreeing on an empty class says
    nothing, so a set with more than e empty ones is split once more, with other hashes.
    """
    band = np.ceil(np.log(np.maximum(1, sizes)) / np.log(BAND) - 1e-9).astype(int)
    reach = np.ceil(np.log(np.maximum(1, sizes / similarity)) / np.log(BAND) + 1e-9).astype(int)
    found = []
    for step in range(int((reach - band).max(initial=0)) + 1):
        wanted = (sizes > 0) & (band + step <= reach)
        own = band + step
        limit = np.floor(BAND ** own.astype(float) + 1e-6)
        differ = np.floor(2 * limit * (1 - similarity) / (1 + similarity) + 1e-9).astype(np.int64)
        spare = np.where(differ > 0, differ // 8 + 1, 0)
        classes = differ + 1 + spare
        first = np.concatenate([[0], np.cumsum(classes)])
        for salt in range(1, 65):
            keep = wanted[doc]
            if not keep.any():
                break
            d, mixed = doc[keep], P.mix(codes[keep] + np.uint64(salt * 0x9E37))
            place = first[d] + ((mixed >> np.uint64(20)) % classes[d].astype(np.uint64)).astype(np.int64)
            order = np.argsort(place, kind="stable")
            place, mixed = place[order], P.mix(mixed[order] ^ np.uint64(salt))
            cut = np.flatnonzero(np.diff(place, prepend=-1))
            total, d = np.add.reduceat(mixed, cut), d[order][cut]
            kind = ((place[cut] - first[d]) * 1024 + own[d]) * 64 + salt - 1
            found.append((d, P.mix(total + P.mix(kind.astype(np.uint64)))))
            wanted = wanted & (np.bincount(d, minlength=len(sizes)) < classes - spare)
    if not found:
        return np.zeros(0, int), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _set_codes(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One code for the whole set of each document; 0 for an empty one."""
    whole = np.zeros(len(sizes), np.uint64)
    some = np.flatnonzero(sizes)
    if len(some):
        whole[some] = P.mix(np.add.reduceat(P.mix(codes), (np.cumsum(sizes) - sizes)[some]) + sizes[some].astype(np.uint64))
    return whole


def sketch_words(sizes: np.ndarray) -> np.ndarray:
    """Length of the sketch of each set: a power of two with a bit for each shingle at least."""
    bits = np.maximum(sizes, 64 * SKETCH_WORDS)
    return np.where(sizes > 0, 1 << np.ceil(np.log2(bits / 64)).astype(np.int64), 0)


def sketches(doc: np.ndarray, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each document, a bit for each cell: whether it holds an odd number of shingles."""
    words = sketch_words(sizes)
    first = 64 * (np.cumsum(words) - words)
    cell, times = np.unique(first[doc] + (P.mix(codes) % (64 * words[doc]).astype(np.uint64)).astype(np.int64),
                            return_counts=True)
    odd = np.zeros(64 * int(words.sum()), np.uint8)
    odd[cell[times % 2 > 0]] = 1
    return np.packbits(odd).view(np.uint64)


def folded(values: np.ndarray, words: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Sketches of ``words`` words each, as they are with the smaller number ``to`` of words."""
    row = np.repeat(np.arange(len(words)), words)
    place = np.arange(len(values)) - (np.cumsum(words) - words)[row]
    out = np.zeros(int(to.sum()), np.uint64)  # bits of negative numbers would be counted without their sign
    np.bitwise_xor.at(out, (np.cumsum(to) - to)[row] + place % to[row], values.view(np.uint64))
    return out


def _described(pack: P.Pack, shingle_words: int, similarity: float) -> P.Pack:
    """For each document: number of shingles, code of the whole set, its sketch, codes of its projections."""
    doc, codes = shingle_sets(pack, shingle_words)
    sizes = np.bincount(doc, minlength=len(pack.ids))
    whole = _set_codes(codes, sizes)
    where, found = projections(doc, codes, sizes, similarity)
    everyone = np.arange(len(sizes))
    where = np.concatenate([everyone, everyone, np.repeat(everyone, sketch_words(sizes)), where])
    found = np.concatenate([sizes.astype(np.uint64), whole, sketches(doc, codes, sizes), found])[
        np.argsort(where, kind="stable")]
    ends = np.cumsum(np.bincount(where, minlength=len(sizes)))
    return P.Pack(pack.ids, np.concatenate([[0], ends[:-1]]).astype(np.int64), ends, found)


def _regions(docs: DataFrame, shingle_words: int, similarity: float, id_col: str, text_col: str) -> DataFrame:
    """id, size, code of the set, its sketch, and the shared projections with the pivot of each.

    Most projections belong to one document.  A count of 32-bit values finds nearly all of these, so
    that whole codes and ids are only exchanged for the others.
    """
    packs = P.write_packs(docs, id_col, text_col, of=lambda p: _described(p, shingle_words, similarity))
    buckets = P.bucket_count(packs, BUCKET_BYTES)

    def entries(pack: P.Pack) -> tuple[np.ndarray, np.ndarray]:
        """Document and code of every projection; the whole set is one too."""
        data = pack.data.view(np.uint64)
        doc = np.repeat(np.arange(len(pack.ids)), pack.ends - pack.starts)
        sizes = data[pack.starts].astype(np.int64)
        place = np.arange(len(data)) - pack.starts[doc]
        real = ((place == 1) | (place >= 2 + sketch_words(sizes)[doc])) & (sizes > 0)[doc] & (pack.ids[doc] != P.NO_ID)
        return doc[real], data[real]

    def count(pack: P.Pack, _: list) -> Iterator[tuple[int, bytes]]:
        doc, found = entries(pack)
        codes, first, last = first_last(found, pack.ids[doc])
        for bucket, part in P.by_bucket(codes, buckets):
            yield bucket, codes[part].astype(np.uint32).tobytes() + np.packbits(first[part] < last[part]).tobytes()

    def ask(pack: P.Pack, answers: list[list[bytes]]) -> Iterator[tuple[int, bytes]]:
        doc, found = entries(pack)
        codes, first, last = first_last(found, pack.ids[doc])
        for (bucket, part), bits in zip(P.by_bucket(codes, buckets), answers[0], strict=True):
            some = np.unpackbits(np.frombuffer(bits, np.uint8), count=part.stop - part.start) > 0
            if some.any():
                yield bucket, np.stack([codes[part][some].view(np.int64), first[part][some], last[part][some]]).tobytes()

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pack, answers in P.read_packs(batches):
            data = pack.data.view(np.uint64)
            sizes, whole = data[pack.starts].astype(np.int64), data[pack.starts + 1]
            doc, found = entries(pack)
            known, pivot = np.concatenate([np.zeros((2, 0), np.int64)] + [
                np.frombuffer(a, np.int64).reshape(2, -1) for a in answers[-1]], axis=1)
            at = np.minimum(np.searchsorted(known.view(np.uint64), found), max(0, len(known) - 1))
            keep = (known.view(np.uint64)[at] == found) if len(known) else np.zeros(len(found), bool)
            doc, found, pivot = doc[keep], found[keep], pivot[at[keep]] if len(known) else pivot
            ends = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=len(sizes)))]).astype(np.int32)
            words = sketch_words(sizes)
            sketch = np.repeat(pack.starts + 2 - np.cumsum(words) + words, words) + np.arange(words.sum())
            yield pa.RecordBatch.from_arrays([
                pa.array(pack.ids, mask=pack.ids == P.NO_ID), pa.array(sizes), pa.array(whole.view(np.int64)),
                pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(words)]).astype(np.int32),
                                         pa.array(data[sketch].view(np.int64))),
                pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(pivot)], ["code", "pivot"]))],
                names=["id", "n", "whole", "sketch", "regions"])

    regions = P.stored(P.exchange(P.exchange(packs, count, add_sketches), ask, smallest_ids).mapInArrow(
        placed, "id long, n long, whole long, sketch array<long>, regions array<struct<code: long, pivot: long>>"))
    P.discard(packs)
    return regions


def _sets(docs: DataFrame, wanted: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """id, shingle codes and the code of the whole set of the documents that the pairs (a, b) name."""
    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pack in P.packs_of(batches):
            doc, codes = shingle_sets(pack, shingle_words)
            sizes = np.bincount(doc, minlength=len(pack.ids))
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(pack.ids), pa.ListArray.from_arrays(ends, pa.array(codes.view(np.int64))),
                pa.array(_set_codes(codes, sizes).view(np.int64))], names=["id", "codes", "set"])

    ids, few = P.stored_ids(wanted.select(F.explode(F.array("a", "b")).alias("id")), "id")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).join(
        ids, "id", "left_semi")
    return P.stored((texts.repartition("id") if few else texts).mapInArrow(
        listed, "id long, codes array<long>, set long"), "id")


def _likely(pairs: DataFrame, regions: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with ``most``, a share of common shingles that theirs can't exceed."""
    def bounded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(c) for c in ("a_sketch", "b_sketch"))
            words = [np.diff(x.offsets.to_numpy()) for x in (a, b)]
            to = np.minimum(*words)
            x, y = (folded(v.flatten().to_numpy(), w, to) for v, w in zip((a, b), words, strict=True))
            n, m = (batch.column(c).to_numpy() for c in ("a_n", "b_n"))
            odd = np.add.reduceat(np.bitwise_count(x ^ y).astype(np.int64), np.cumsum(to) - to) if len(to) else to
            apart = np.maximum(odd, np.abs(n - m))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array((n + m - apart) / (n + m + apart))],
                                             names=["a", "b", "most"])

    of = lambda x: regions.where("n > 0").select(F.col("id").alias(x), F.col("n").alias(f"{x}_n"), F.col("sketch").alias(f"{x}_sketch"))
    return P.stored(pairs.join(of("a"), "a").join(of("b"), "b").mapInArrow(bounded, "a long, b long, most double")
                    .groupBy("a", "b").agg(F.max("most").alias("most")))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with ``common`` and ``total``, the sizes of intersection and union."""
    of = lambda x: sets.select(F.col("id").alias(x), F.col("codes").alias(f"{x}_codes"))
    common = F.size(F.array_intersect("a_codes", "b_codes"))
    return (pairs.join(of("a"), "a").join(of("b"), "b")
            .select("a", "b", common.alias("common"), (F.size("a_codes") + F.size("b_codes")).alias("both"))
            .select("a", "b", "common", (F.col("both") - F.col("common")).alias("total")))


def _close_pairs(inner: DataFrame, least: int) -> DataFrame:
    """Pairs (a, b) of a region that may be within the threshold and are in different components.

    Each row's share of shingles in common with the pivot is between ``low`` and ``high``.  Cells that
    hold an odd number of shingles in one set only bound the number of shingles that two sets differ
    in from below.  A region of many rows is compared block by block.
    """
    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _groups(batches):
            block, i, j, ids, n, component, low, high = (part.column(c).to_numpy() for c in (
                "block", "i", "j", "id", "n", "component", "low", "high"))
            odd = folded(part.column("sketch").combine_chunks().flatten().to_numpy(), sketch_words(n),
                         np.full(len(ids), SKETCH_WORDS)).reshape(len(ids), -1)
            right = np.flatnonzero(block == j)
            for left in np.array_split(np.flatnonzero(block == i), -(-len(ids) // 64)):
                if not len(left):
                    continue
                apart = np.bitwise_count(odd[left, None] ^ odd[None, right]).sum(-1, dtype=np.int64)
                x, y = np.nonzero((component[left, None] != component[right])
                                  & (np.maximum(low[left, None] - high[right], low[right] - high[left, None])
                                     <= 1 - least / 1000 + 1e-9)
                                  & (apart * (1000 + least) <= (n[left, None] + n[right]) * (1000 - least)))
                a, b = ids[left[x]], ids[right[y]]
                yield pa.RecordBatch.from_pydict({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    block = F.pmod(F.xxhash64("id"), "blocks")
    rows = (inner.select("code", "id", "n", "component", "low", "high", "sketch", block.alias("block"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
            .select("code", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                    "block", "id", "n", "component", "low", "high", "sketch"))
    return (rows.repartition("code", "i", "j").sortWithinPartitions("code", "i", "j")
            .mapInArrow(compared, "a long, b long"))


def _common(codes: np.ndarray, row: np.ndarray, left: np.ndarray, right: np.ndarray, rows: int) -> np.ndarray:
    """How many codes each row of ``left`` shares with each of ``right``; ``row`` holds each code's row."""
    _, column, times = np.unique(codes, return_inverse=True, return_counts=True)
    shared = times > 1
    keep = shared[column]
    column, row = (np.cumsum(shared) - 1)[column[keep]], row[keep]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((len(left), len(right)), np.float32)
    width = 1024
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((rows, min(width, int(column[b - 1]) - start + 1)), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        common += held[left] @ held[right].T
    return common


def _link_counts(regions: DataFrame, found: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """``set``, ``own`` and ``n_links`` of every distinct set of a component.

    ``own`` is the id of rows that share theirs, which don't link to each other, and else
    ``NO_ID``.  Rows with equal sets are one row with a weight here.
    """
    nodes = P.stored(regions.where("n > 0").join(found, "id").groupBy("component", F.col("whole").alias("set"), "own").agg(
        F.min("id").alias("id"), F.min("n").alias("n"), F.count("*").alias("weight")))
    # The smallest id with a set is the one whose shingles are stored.
    equal = nodes.groupBy("set").agg(F.min("id").alias("first"), F.sum("weight").alias("total"))
    several = nodes.groupBy("component").agg(F.min("set").alias("x"), F.max("set").alias("y"), F.ceil(F.greatest(
        F.count("*") / LINK_ROWS, F.sum("n") / LINK_SHINGLES)).alias("blocks")).where("x < y").drop("x", "y")

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _groups(batches):
            # Rows that repeat both id and text are stored more than once.
            once = np.unique(np.stack([part.column(c).to_numpy() for c in ("set", "own")]), axis=1, return_index=True)[1]
            part = part if len(once) == part.num_rows else part.take(once)
            block, i, j, whole, own, n, weight = (part.column(c).to_numpy() for c in (
                "block", "i", "j", "set", "own", "n", "weight"))
            left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
            if not len(left) or not len(right):
                continue
            codes = part.column("codes").combine_chunks().flatten().to_numpy()
            common = _common(codes, np.repeat(np.arange(len(n)), n), left, right, len(n))
            links = np.zeros(len(n), np.int64)
            for at in np.array_split(np.arange(len(left)), -(-len(left) // 256)):
                x = left[at, None]
                linked = ((common[at].astype(np.int64) * (1000 + least) >= (n[x] + n[right]) * least)
                          & (whole[x] != whole[right]) & ((own[x] != own[right]) | (own[x] == P.NO_ID)))
                links[left[at]] += linked @ weight[right]
                if i[0] != j[0]:
                    links[right] += weight[left[at]] @ linked
            yield pa.RecordBatch.from_pydict({"set": whole, "own": own, "near": links})

    block = F.pmod(F.xxhash64("set", "own"), "blocks")
    # Not an equality of columns: the join on the id alone needs no shuffle of the sets.
    same = F.col("set").bitwiseXOR(F.col("other_set")) == 0
    rows = (nodes.drop("id").join(several, "component").join(equal.select("set", F.col("first").alias("id")), "set")
            .join(sets.select("id", "codes", F.col("set").alias("other_set")), "id").where(same)
            .select(F.col("component").alias("code"), "set", "own", "n", "weight", "codes", block.alias("block"),
                    F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
            .select("code", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                    "block", "set", "own", "n", "weight", "codes"))
    near = (rows.repartition("code", "i", "j").sortWithinPartitions("code", "i", "j")
            .mapInArrow(counted, "set long, own long, near long").groupBy("set", "own").agg(F.sum("near").alias("near")))
    others = F.col("total") - F.when(F.col("own") == P.NO_ID, 1).otherwise(F.col("weight"))
    counts = P.stored(nodes.join(equal, "set").join(near, ["set", "own"], "left").select(
        "set", "own", (others + F.coalesce("near", F.lit(0))).alias("n_links")))
    P.discard(nodes)
    return counts


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows with equal (code, i, j) of a sorted partition."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("code", "i", "j")])
        if rest and batch.num_rows and any(rest[-1].column(c)[-1] != batch.column(c)[0] for c in ("code", "i", "j")):
            yield pa.Table.from_batches(rest)
            rest = []
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if start:
                yield pa.Table.from_batches(rest)
                rest = []
            rest.append(batch.slice(start, end - start))
    if rest and sum(r.num_rows for r in rest):
        yield pa.Table.from_batches(rest)


def join_similar(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY,
                 id_col: str = "doc_id", text_col: str = "text", count_links: bool = True) -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    Two documents are linked if the shingles that they share are at least ``similarity`` (to
    three digits) of all that they have.  ``component_id`` is the smallest id that links lead
    to, the row's own included.  A-Z count as lower case.  A text with fewer words than a
    shingle has one shingle of all its words; a null or blank text has none and no link.  Rows
    that share an id share their component.  A row without an id is not linked, and its component
    is null.  ``n_links`` is the number of rows with another id that the row itself is linked to;
    ``count_links=False`` leaves this column out where only the components are needed.
    """
    regions = _regions(docs, shingle_words, similarity, id_col, text_col)
    # The code of a whole set is a region too: its pivot stands for all of its copies.
    copied = regions.withColumn("copied", F.filter("regions", lambda r: (r.code == F.col("whole")) & (r.pivot != F.col("id"))))
    copies = copied.where("size(copied) > 0").select(F.col("id").alias("a"), F.col("copied")[0].pivot.alias("b"))
    members = copied.where("size(copied) = 0").select("id", "n", "whole", F.explode("regions").alias("r")).select(
        "id", "n", "whole", F.col("r.code").alias("code"), F.col("r.pivot").alias("pivot"))
    near = members.where("id <> pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
    least = round(1000 * similarity)
    within = F.col("common") * 1000 >= F.col("total") * least
    possible = F.col("most") >= least / 1000 - 1e-9
    near = _likely(near, regions)
    # Links are counted in whole components, which need the shingles of all their documents.
    sets = _sets(docs, near if count_links else near.where(possible), shingle_words, id_col, text_col)

    measured = P.stored(_compared(near.where(possible), sets).groupBy("a", "b").agg(
        F.max(F.col("common") / F.col("total")).alias("share"), F.max(within).alias("linked")))
    links = measured.where("linked").select("a", "b").unionByName(copies.distinct())
    found = connected_components(links)

    # Regions with several components: one row for each distinct set.
    shares = near.join(measured.drop("linked"), ["a", "b"], "left").select(
        F.col("a").alias("id"), F.col("b").alias("pivot"), F.coalesce("share", F.lit(0.0)).alias("low"),
        F.coalesce("share", "most").alias("high"))
    inner = (members.join(shares, ["id", "pivot"]).join(found, "id", "left")
             .groupBy("code", "whole").agg(F.min("id").alias("id"), F.min("n").alias("n"), F.min("low").alias("low"),
                                           F.max("high").alias("high"), F.min(F.coalesce("component", "id")).alias("component")))
    mixed = inner.groupBy("code").agg(F.min("component").alias("x"), F.max("component").alias("y"),
                                      F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")).where("x < y")
    close = _likely(_close_pairs(inner.join(mixed.select("code", "blocks"), "code")
                                 .join(regions.select("id", "whole", "sketch").dropDuplicates(["id", "whole"]), ["id", "whole"]),
                                 least).distinct(), regions).where(possible)
    if not close.isEmpty():
        others = sets if count_links else _sets(docs, close, shingle_words, id_col, text_col)
        more = P.stored(_compared(close, others).where(within).select("a", "b"))
        if not count_links:
            P.discard(others)
        if not more.isEmpty():
            found = connected_components(links.unionByName(more))
    result = [F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")]
    if not count_links:
        P.discard(sets)
        return regions.join(found, "id", "left").select(result)
    repeated = regions.groupBy("id").agg(F.count("*").alias("rows")).where("rows > 1").select("id", F.col("id").alias("own"))
    rows = regions.select("id", "n", "whole").join(repeated, "id", "left").withColumn(
        "own", F.coalesce("own", F.lit(P.NO_ID)))
    counts = _link_counts(rows, found, sets, least)
    P.discard(sets)
    return (rows.join(found, "id", "left").join(counts.withColumnRenamed("set", "whole"), ["whole", "own"], "left")
            .select(*result, F.when(F.col("component").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).alias("n_links")))
