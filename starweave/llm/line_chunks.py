"""Removal of multi-line passages that an earlier document already holds.

Each line that isn't blank forms a chunk with the next such line and the blank lines in between.
The chunks overlap, so every passage of two or more lines consists of whole ones, wherever it
stands and whatever surrounds it.  Passages of few words stay: closing brackets, short headings and
the like repeat by chance.  Everything here is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shorter passages stay.
MIN_WORDS = 10
_LAST = (1 << 63) - 1


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), lambda v: use(v))[0]


def _with_lines(text: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use(lines, filled)``: the lines of the text, and the places of those that aren't blank."""
    filled = lambda lines: F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.get(lines, i).rlike(r"\S"))
    return once(F.split(text, "\n", -1), lambda lines: once(filled(lines), lambda at: use(lines, at)))


def chunks(text: Column) -> Column:
    """The overlapping chunks of the text, each from one line that isn't blank to the next."""
    return _with_lines(text, lambda lines, at: F.transform(
        F.slice(at, 1, F.greatest(F.size(at) - 1, F.lit(0))),
        lambda start, k: F.array_join(F.slice(lines, start + 1, F.get(at, k + 1) - start + 1), "\n")))


def _passages(lines: Column, at: Column, found: Column, min_words: int) -> Column:
    """Line numbers of each run of neighbouring chunks in ``found`` (ascending) with enough words."""
    starts = F.filter(found, lambda k, i: F.coalesce(F.get(found, i - 1) < k - 1, F.lit(True)))
    ends = F.filter(found, lambda k, i: F.coalesce(F.get(found, i + 1) > k + 1, F.lit(True)))
    runs = F.zip_with(starts, ends, lambda a, b: F.sequence(F.get(at, a), F.get(at, b + 1)))
    words = lambda run: F.regexp_count(F.array_join(F.slice(lines, run[0] + 1, F.size(run)), "\n"), F.lit(r"\S+"))
    return F.filter(runs, lambda run: words(run) >= min_words)


def _lines_outside(text: Column, found: Column, min_words: int) -> Column:
    """Lines outside the passages that the chunks in ``found`` form; none if only blank ones are left."""
    def kept(lines: Column, at: Column) -> Column:
        return once(F.flatten(_passages(lines, at, found, min_words)), lambda gone: F.when(
            F.size(F.array_except(at, gone)) > 0, F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i)))
            .otherwise(F.array().cast("array<string>")))

    return _with_lines(text, kept)


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the passages of two or more lines that a document with a smaller id holds too.

    Keeps every row and column and adds ``n_removed_lines``.  Passages count as equal only if all
    their bytes are, by SHA-256.  They start and end with a line that isn't blank; blank lines
    around them stay and keep paragraphs apart.  A passage of fewer than ``min_words`` words stays;
    repeated passages that touch count as one.  A null text stays null; a text of which nothing
    or only blank lines are left becomes empty.  Rows with the same id don't remove each other's
    passages, and a row without an id ranks last.
    """
    taken = {c.lower() for c in docs.columns}
    own, mark, found, count = (next(f"{n}{i or ''}" for i in range(len(taken) + 1) if f"{n}{i or ''}" not in taken)
                               for n in ("row_id", "row_hash", "repeated", "n_removed_lines"))
    keyed = docs.withColumns({own: F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)),
                              mark: F.xxhash64(text_col)})
    codes = F.transform(chunks(F.col(text_col)), lambda chunk: F.unhex(F.sha2(chunk, 256)))
    parts = keyed.where(F.col(text_col).contains("\n")).select(
        F.col(own).alias("id"), F.col(mark).alias("hash"), F.posexplode(codes).alias("number", "code"))
    repeated = (parts.groupBy("code").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                .where("first < last").select("code", "first"))
    late = (parts.join(repeated, "code").where("first < id")
            .groupBy("id", "hash").agg(F.sort_array(F.collect_set("number")).alias(found))
            .select(F.col("id").alias(own), F.col("hash").alias(mark), found))
    joined = keyed.join(late, [own, mark], "left").withColumn(
        mark, F.when(F.col(found).isNotNull(), _lines_outside(F.col(text_col), F.col(found), min_words)))
    gone = F.when(F.col(mark).isNull(), 0).otherwise(F.size(F.split(F.col(text_col), "\n", -1)) - F.size(mark))
    return joined.select(
        *[F.coalesce(F.array_join(mark, "\n"), F.col(c)).alias(c) if c == text_col else F.col(f"`{c}`")
          for c in docs.columns], gone.alias(count))
