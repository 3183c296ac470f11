"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Each language gets a raw-content
Zstandard dictionary made of sample texts; a text is encoded with every dictionary, block by
block, and the smallest result names its language.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Limits of what is learnt: bytes for each language, gathered from about so many texts.
DICTIONARY_BYTES = 96 << 10
SAMPLE_TEXTS = 200
#: A dictionary helps most at the start of a frame, so long texts are encoded in blocks.
BLOCK_BYTES = 4 << 10
#: Least saving over the runner-up, as a share of the encoded size, for a reliable answer.
MIN_MARGIN = 0.01
UNDETERMINED = "und"

#: Encoding effort; higher finds more of a language's word parts in the dictionary.
LEVEL = 6

_LETTER = re.compile(r"[^\W\d_]")
_BLANKS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


def letters_only(text: str) -> bytes:
    """Lower-case words with one blank between them; ASCII digits and signs count as blanks."""
    return b" ".join(text.lower().encode().translate(_BLANKS).split())


def learn_dictionaries(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", dictionary_bytes: int = DICTIONARY_BYTES,
                       sample_texts: int = SAMPLE_TEXTS) -> dict[str, bytes]:
    """Sample text of each language, at most ``dictionary_bytes`` long.

    Rows are drawn by a hash of their id, about ``sample_texts`` a language, so the driver
    receives a bounded amount for any table size.  Of each text it gets one piece of about twice
    ``dictionary_bytes / sample_texts`` characters, from a place that the hash chooses too, so that
    equal headers don't fill the dictionaries.  Rows without id, text or language don't count.
    """
    rows = labelled.select(F.col(id_col).alias("i"), F.col(text_col).alias("t"),
                           F.col(lang_col).alias("l")).where("i IS NOT NULL AND t IS NOT NULL AND l IS NOT NULL")
    share = 2 * dictionary_bytes // sample_texts
    place = (F.pmod(F.xxhash64("h"), F.greatest(F.length("t") - share, F.lit(0)) + 1) + 1).cast("int")
    drawn = (rows.join(F.broadcast(rows.groupBy("l").agg(F.count("*").alias("n"))), "l")
             .withColumn("h", F.xxhash64("i"))
             .where(F.pmod("h", F.lit(1 << 30)) * F.col("n") < F.lit(sample_texts << 30))
             .select("l", "h", F.substring("t", place, F.lit(share)).alias("t")).collect())
    found: dict[str, bytes] = {}
    for lang, _, text in sorted(drawn):
        found[lang] = (found.get(lang, b"") + letters_only(text) + b"\n")[:dictionary_bytes]
    return found


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id",
                      text_col: str = "text", min_margin: float = MIN_MARGIN) -> DataFrame:
    """``id_col``, ``lang_pred``, ``score`` (0 to 1) and ``reliable`` for each row.

    ``lang_pred`` is the language whose dictionary gives the smallest encoding of the whole
    text; ties go to the first in order of name.  ``reliable`` is false where the runner-up is
    closer than ``min_margin``.  A text that is null or has no letter gives ``und`` with score
    0.  Without any dictionary, so does every text.
    """
    names = sorted(dictionaries)

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = []
        for name in names:
            known = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            effort = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, source_size=BLOCK_BYTES, dict_size=len(dictionaries[name]),
                write_checksum=False, write_content_size=False, write_dict_id=False)
            known.precompute_compress(compression_params=effort)
            coders.append(zstandard.ZstdCompressor(dict_data=known, compression_params=effort).compress)
        for batch in batches:
            found = [judged(t.as_py(), coders) for t in batch.column(1)]
            lang, score, reliable = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                 pa.array(reliable, pa.bool_())], names=["id", "lang_pred", "score", "reliable"])

    def judged(text: str | None, coders: list) -> tuple[str, float, bool]:
        if not coders or not text or not any(m[0].isalpha() for m in _LETTER.finditer(text)):
            return UNDETERMINED, 0.0, False
        data = letters_only(text)
        blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = [sum(len(code(b)) for b in blocks) for code in coders]
        best = min(sizes)
        ranked = sorted(sizes)
        margin = (ranked[1] - best) / best if len(ranked) > 1 else 1.0
        score = 1 / sum(math.exp(max(-50.0, (best - s) / (0.02 * best))) for s in sizes)
        return names[sizes.index(best)], score, margin >= min_margin

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(encoded, f"id {kind}, lang_pred string, score double, reliable boolean")
            .withColumnRenamed("id", id_col))
