"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  For each bit a binary classifier over
hashed byte n-grams learns to tell the languages with a one from those with a
zero; a text gets the language whose codeword loses least against the
classifiers' margins, each weighted by how well its bit separates.  A single
wrong bit does not change the answer.  Texts whose two best codewords lie close
together are marked ambiguous.

Defined results: ``und`` with score 0 for a null text or one without letters;
rows without a language are not learned from; with no training rows at all every
text is ``und``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from censuskit.llm.shared import releasing, row_chunks, utf8

GRAMS = 1 << 14
SLICE = 1 << 16  # n-grams weighed at a time
UNKNOWN = "und"
LOWER = np.arange(256, dtype=np.uint32)
LOWER[65:91] += 32
LOWER[np.arange(256) < 65] = 32  # digits, signs and white space only end words


@dataclass(frozen=True)
class LanguageCodes:
    languages: list[str]
    codewords: np.ndarray  # languages x bits, +1 or -1
    weights: np.ndarray  # n-grams x bits: log odds of a one
    trust: np.ndarray  # per bit


def grams(data: np.ndarray) -> np.ndarray:
    """Hashed three-byte gram that starts at each byte; the last two bytes wrap."""
    b = LOWER[data]
    code = b * np.uint32(65_599) + np.roll(b, -1) * np.uint32(31_337_131) + np.roll(b, -2) * np.uint32(2_654_435_761)
    return (code ^ code >> np.uint32(15)) * np.uint32(2_246_822_519) >> np.uint32(32 - GRAMS.bit_length() + 1)


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """Rows of +1 and -1, far apart: all splits for few languages, else the best of random codes."""
    if languages <= 2:
        return np.array([[1], [-1]])[:languages]
    if languages <= 6:
        return np.array([(1, *rest) for rest in product([1, -1], repeat=languages - 1) if -1 in rest]).T
    rng, bits = np.random.default_rng(seed), int(np.ceil(10 * np.log2(languages)))
    codes = [rng.choice([-1, 1], (languages, bits)) for _ in range(200)]
    return min((c for c in codes if (np.abs(c.sum(0)) < languages).all()), key=lambda c: (c @ c.T - bits * np.eye(languages)).max())


def fit(df: DataFrame, text: str = "text", language: str = "lang") -> LanguageCodes:
    """Learn from all rows of ``df`` that have a language: one pass that counts n-grams per language."""

    @releasing
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            names, rows = batch.column(1).to_pylist(), np.arange(batch.num_rows)
            for a, b in row_chunks(offsets):
                code = grams(data[offsets[a] : offsets[b]])
                for name in set(names[a:b]):
                    mine = np.array([n == name for n in names[a:b]])
                    part = code[np.repeat(mine, np.diff(offsets[a : b + 1]))]
                    seen[name] = seen.get(name, 0) + np.bincount(part, minlength=GRAMS)
        for name, n in seen.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(n[at])], ["language", "gram", "n"])

    labelled = df.filter(F.col(language).isNotNull()).select(F.col(text).alias("_text"), F.col(language).cast("string").alias("_language"))
    counted = labelled.mapInArrow(count, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    table = counted.toPandas()  # at most GRAMS rows per language
    names = sorted(table["language"].unique())
    totals = np.full((len(names), GRAMS), 0.5)
    totals[table["language"].map({n: i for i, n in enumerate(names)}).to_numpy(int), table["gram"].to_numpy(int)] += table["n"].to_numpy(float)
    return from_counts(names, totals)


def from_counts(names: list[str], totals: np.ndarray) -> LanguageCodes:
    """The binary classifiers from n-gram counts (languages x n-grams); languages weigh alike."""
    code = codewords(len(names))
    if len(names) < 2:
        return LanguageCodes(names, code, np.zeros((GRAMS, code.shape[1] if len(names) else 0), np.float32), np.ones(code.shape[1] if len(names) else 0))
    share = totals / totals.sum(axis=1, keepdims=True)
    one = (code > 0).T @ share / (code > 0).sum(axis=0)[:, None]
    zero = (code < 0).T @ share / (code < 0).sum(axis=0)[:, None]
    weights = np.log(one / zero)
    margins = share @ weights.T * code  # expected margin of each language at each bit
    return LanguageCodes(names, code, weights.T.astype(np.float32).copy(), np.maximum(margins.min(axis=0), 1e-3))


def decode(model: LanguageCodes, margins: np.ndarray, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best language and the probability of every language, from summed margins over ``evidence`` n-grams."""
    mean = margins / (evidence[:, None] + 4)
    scaled = np.clip(mean / model.trust, -3, 3)  # about 1 for a typical text of either side
    loss = np.log1p(np.exp(-2 * scaled[:, None, :] * model.codewords)) @ (model.trust / model.trust.sum())
    odds = np.exp(-6 * (loss - loss.min(axis=1, keepdims=True)))
    return loss.argmin(axis=1), odds / odds.sum(axis=1, keepdims=True)


def _summed(weights: np.ndarray, code: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of the n-grams' weights of every row, a slice of the text at a time."""
    margins = np.zeros((len(at) - 1, weights.shape[1]))
    for i in range(0, len(code), SLICE):
        part = code[i : i + SLICE]
        rows = np.arange(np.searchsorted(at, i, "right") - 1, np.searchsorted(at, i + len(part)))
        first = np.maximum(at[rows], i)
        held = at[rows + 1] > first  # rows without a byte have no n-grams
        margins[rows[held]] += np.add.reduceat(weights[part], first[held] - i, axis=0)
    return margins


def identify(model: LanguageCodes, texts: pa.Array, closest: float = 0.1) -> list[pa.Array]:
    """Language, score and whether the answer is ambiguous, for every text."""
    names = np.array([*model.languages, UNKNOWN], object)
    data, offsets = utf8(texts)
    letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    best, score, close = np.full(len(texts), len(names) - 1), np.zeros(len(texts)), np.zeros(len(texts), bool)
    for a, b in row_chunks(offsets):
        full = np.flatnonzero(letters[a:b])
        if len(full) and len(model.languages):
            at = offsets[a : b + 1] - offsets[a]
            margins = _summed(model.weights, grams(data[offsets[a] : offsets[b]]), at)
            found, odds = decode(model, margins[full], np.diff(at)[full].astype(float))
            best[a + full], score[a + full] = found, odds.max(axis=1)
            second = np.sort(odds, axis=1)[:, -2] if odds.shape[1] > 1 else 0
            close[a + full] = odds.max(axis=1) - second < closest
    return [pa.array(names[best], pa.string()), pa.array(score), pa.array(close)]


def predict(df: DataFrame, model: LanguageCodes, text: str = "text", keep: list[str] | None = None, closest: float = 0.1) -> DataFrame:
    """Columns ``keep`` (default: all) with ``lang_pred``, ``score`` and ``ambiguous``.

    A text is ambiguous when the second language is within ``closest`` of the first.
    """
    kept = [c for c in (df.columns if keep is None else keep) if c not in ("lang_pred", "score", "ambiguous")]
    shared = df.sparkSession.sparkContext.broadcast(model)
    plain = df.select(df[text].alias("_text"), *(df[c] for c in kept))
    added = "lang_pred string, score double, ambiguous boolean"

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *identify(shared.value, batch.column(0), closest)], [*kept, "lang_pred", "score", "ambiguous"])

    fields = [*plain.drop("_text").schema.fields, *df.sparkSession.createDataFrame([], added).schema.fields]
    return plain.mapInArrow(run, type(plain.schema)(fields))


def language_of(spark: SparkSession, model: LanguageCodes) -> Callable[[str], Column]:
    """Column function: the language of a text column.  Only the languages come back from Python, not the texts."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def language(texts: pa.Array) -> pa.Array:
        return identify(shared.value, texts)[0]

    return language
