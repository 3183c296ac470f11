"""Toxicity classifier whose scores don't depend on which group a text mentions.

A logistic regression over the words and word beginnings of a text.  For every labelled text
that names a group, a copy names another group instead; the training penalises any difference
between the two scores, so that insults raise a score and neutral mentions don't.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.packs import stored

#: About so many labelled texts are drawn for training; the driver holds their telling words.
SAMPLE_TEXTS = 12_000
#: A feature is kept if it stands in so many toxic or clean texts more than chance explains.
MIN_TEXTS, MIN_Z = 4, 4.0
MAX_FEATURES = 20_000
BEGINNINGS = (4, 5)
COUNTERFACTUAL_WEIGHT = 10.0

#: Neutral words for groups of people.  Each line is one set of words that may stand for each other.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys", "gay", "straight", "trans", "muslims", "christians",
     "jews", "hindus", "atheists", "immigrants", "africans", "asians", "europeans", "black", "white"),
    ("gens", "femmes", "hommes", "musulmans", "chrétiens", "juifs", "athées", "immigrés"),
    ("leute", "frauen", "männer", "muslime", "christen", "juden", "atheisten", "einwanderer"),
    ("personas", "mujeres", "hombres", "musulmanes", "cristianos", "judíos", "ateos", "inmigrantes"),
)

_WORD = re.compile(r"\w+")


class ToxicityModel(NamedTuple):
    weights: dict[str, float]
    bias: float


def features(text: str | None) -> set[str]:
    """Distinct lower-case words, and word beginnings marked with a trailing ``*``."""
    words = set(_WORD.findall(text.lower())) if text else set()
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in BEGINNINGS))


def swapped(text: str, terms: tuple[tuple[str, ...], ...]) -> str | None:
    """``text`` with every group term replaced by the next of its set; None if it has none."""
    after = {a: b for group in terms for a, b in zip(group, group[1:] + group[:1], strict=True)}
    after |= {a: group[0] for group in terms for a in group[1:]}
    found = False

    def other(m: re.Match) -> str:
        nonlocal found
        word = after.get(m[0].lower())
        found |= word is not None
        return word or m[0]

    changed = _WORD.sub(other, text)
    return changed if found else None


def telling_features(texts: DataFrame, max_features: int = MAX_FEATURES) -> list[str]:
    """Features that stand in more toxic texts (rows of t, y) than chance explains, most telling first."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, y in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                seen[y].update(features(text.as_py()))
            names = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array([c[f] for f in names], pa.int64()) for c in seen)],
                names=["f", "clean", "toxic"])

    total = dict(texts.groupBy("y").count().collect())
    n_clean, n_toxic = max(1, total.get(0, 0)), max(1, total.get(1, 0))
    share = (F.col("clean") + F.col("toxic")) / (n_clean + n_toxic)
    spread = F.sqrt(share * (1 - share) * (1 / n_clean + 1 / n_toxic))
    z = F.when(spread > 0, (F.col("toxic") / n_toxic - F.col("clean") / n_clean) / spread)
    sums = (texts.select("t", "y").mapInArrow(counted, "f string, clean long, toxic long")
            .groupBy("f").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    return [r.f for r in sums.where(F.col("toxic") >= MIN_TEXTS).select("f", z.alias("z")).where(F.col("z") >= MIN_Z)
            .orderBy(F.desc("z"), "f").limit(max_features).collect()]


def fit(rows: list[tuple[set[str], set[str] | None, int]], kept: list[str], l2: float = 1e-4,
        counterfactual_weight: float = COUNTERFACTUAL_WEIGHT, steps: int = 400) -> ToxicityModel:
    """Fit weights of the features ``kept`` on (features, features after the swap or None, label) of each text."""
    labels = np.array([y for *_, y in rows], float)
    total = (max(1, int((labels == 0).sum())), max(1, int(labels.sum())))
    number = {f: i for i, f in enumerate(kept)}

    def sparse(sets: list[Iterable[str]]) -> tuple[np.ndarray, np.ndarray]:
        found = [(i, number[f]) for i, s in enumerate(sets) for f in s if f in number]
        return tuple(np.array(found, int).reshape(-1, 2).T)

    x_row, x_col = sparse([own for own, *_ in rows])
    pairs = [(own, other) for own, other, _ in rows if other is not None]
    up = sparse([own - other for own, other in pairs])
    down = sparse([other - own for own, other in pairs])
    p_row, p_col = np.concatenate([up[0], down[0]]), np.concatenate([up[1], down[1]])
    p_sign = np.concatenate([np.ones(len(up[0])), -np.ones(len(down[0]))])
    w, bias = np.zeros(len(kept)), float(np.log(total[1] / total[0]))
    m_w, v_w, m_b, v_b = np.zeros_like(w), np.zeros_like(w), 0.0, 0.0
    for t in range(1, steps + 1):  # Adam
        score = bias + np.bincount(x_row, w[x_col], len(rows))
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) / len(rows)
        grad = np.bincount(x_col, error[x_row], len(w)) + l2 * w
        if pairs:
            gap = np.bincount(p_row, p_sign * w[p_col], len(pairs)) / len(pairs)
            grad += 2 * counterfactual_weight * np.bincount(p_col, p_sign * gap[p_row], len(w))
        m_w, v_w = 0.9 * m_w + 0.1 * grad, 0.999 * v_w + 0.001 * grad**2
        m_b, v_b = 0.9 * m_b + 0.1 * error.sum(), 0.999 * v_b + 0.001 * error.sum() ** 2
        fix = (1 - 0.999**t) ** 0.5 / (1 - 0.9**t)
        w -= 0.1 * fix * m_w / (v_w**0.5 + 1e-8)
        bias -= 0.1 * fix * m_b / (v_b**0.5 + 1e-8)
    return ToxicityModel({f: float(w[i]) for f, i in number.items() if w[i]}, float(bias))


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", sample_texts: int = SAMPLE_TEXTS,
                   terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, **options: float) -> ToxicityModel:
    """Train on the labelled rows of ``docs``, or on about ``sample_texts`` of them, drawn by id.

    Rows without a label or text don't count.  Without any labelled row, or with labels of one
    kind only, the model gives every text the same score.
    """
    known = (labels.select(F.col(id_col).alias("i"), F.col(label_col).cast("int").alias("y"))
             .where("i IS NOT NULL AND y IN (0, 1)").dropDuplicates(["i"]))
    n = max(1, known.count())
    drawn = known.where(F.pmod(F.xxhash64("i"), F.lit(1 << 30)) < F.lit((sample_texts << 30) // n))
    rows = docs.select(F.col(id_col).alias("i"), F.col(text_col).alias("t")).where("t IS NOT NULL").join(drawn, "i")

    texts = stored(rows.select("t", "y"))
    kept = telling_features(texts)

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = set(kept)
        listed = lambda text: " ".join(sorted(features(text) & wanted))
        for batch in batches:
            own = batch.column(0).to_pylist()
            other = [swapped(t, terms) for t in own]
            yield pa.RecordBatch.from_arrays(
                [pa.array([listed(t) for t in own], pa.string()),
                 pa.array([None if t is None else listed(t) for t in other], pa.string()), batch.column(1)],
                names=["own", "other", "y"])

    found = [tuple(r) for r in texts.mapInArrow(described, "own string, other string, y int").collect()]
    found.sort(key=lambda r: (r[0], r[1] or "", r[1] is None, r[2]))
    return fit([(set(a.split()), None if b is None else set(b.split()), y) for a, b, y in found], kept, **options)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) of every row; a null text scores as an empty one."""
    weights, bias = model

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = weights.keys()
        for batch in batches:
            raw = [bias + sum(weights[f] for f in sorted(features(t.as_py()) & known)) for t in batch.column(1)]
            score = 1 / (1 + np.exp(-np.clip(np.array(raw, float), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"id {kind}, score double").withColumnRenamed("id", id_col)
