"""A quality score learned from labelled documents, as a sum of lookup tables.

The model is additive: each feature of a text has a table with one value per
bin, and a few pairs of features have one with a value per pair of bins.
Boosting learns the tables in turn, round after round, with small steps, so
that features which tell the same share the credit.  A score is the sum of the
looked-up values, and shows what each feature added.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.text import BLANK, whole, words, written


@dataclass(frozen=True)
class Settings:
    """``max_rows`` is how many labelled rows, give or take a few in a thousand, the tables are learned from at most; all rows are scored."""

    max_rows: int = 100_000
    bins: int = 32
    pair_bins: int = 8
    pairs: int = 6
    rounds: int = 150
    step: float = 0.15
    prior_rows: float = 5.0


def features(text: Column) -> dict[str, Column]:
    """Measures of a text, which all are numbers, also for an empty one."""

    def count(kept: str) -> Column:
        return F.length(F.regexp_replace("body", kept, ""))

    n, length = F.greatest(F.size("tokens"), F.lit(1)), F.greatest(F.length("body"), F.lit(1))
    lines = F.size(F.split("body", "\n"))
    return {
        "words": F.log1p(F.size("tokens")),
        "word_length": count(f"{BLANK}+") / n,
        "different_words": F.size(F.array_distinct("tokens")) / n,
        "capitals": count(r"[^\p{Lu}]+") / length,
        "symbols": count(r"[\p{L}\p{N}\s.,]+") / length,
        "digits": count(r"[^0-9]+") / length,
        "stops": count(r"[^.,]+") / n,
        "line_words": F.log1p(F.size("tokens") / lines),
        "different_lines": F.size(F.array_distinct(F.split("body", "\n"))) / lines,
    }


def measured(docs: DataFrame, text: str, carry: dict[str, Column]) -> DataFrame:
    """``features``, an array of doubles for each row's whole text, beside the carried columns."""
    body = whole(docs[text])
    base = docs.select(*[c.alias(n) for n, c in carry.items()], body.alias("body"), words(body).alias("tokens"))
    return base.select(*carry, F.array(*[c.cast("double") for c in features(F.col("body")).values()]).alias("features"))


@dataclass
class Model:
    """``base`` plus one value of each table gives the log-odds of a good text."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for column, edges, table in zip(x.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, column, side="right")]
        if self.pairs:
            places = [np.searchsorted(e, c, side="right") for e, c in zip(self.coarse, x.T)]
            for (i, j), table in self.pairs.items():
                total += table[places[i], places[j]]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(x)))


def _quantiles(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.arange(1, bins) / bins, method="higher"))


def _splits(gradient: np.ndarray, weight: np.ndarray, prior: float, depth: int) -> np.ndarray:
    """A shallow tree over neighbouring bins: the step for each of them."""

    def gain(g: np.ndarray, w: np.ndarray) -> np.ndarray:
        return g * g / (w + prior)

    g, w = np.cumsum(gradient), np.cumsum(weight)
    if depth and len(g) > 1:
        gains = gain(g[:-1], w[:-1]) + gain(g[-1] - g[:-1], w[-1] - w[:-1])
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > gain(g[-1], w[-1]) + 1e-12:
            sides = (slice(None, cut), slice(cut, None))
            return np.concatenate([_splits(gradient[s], weight[s], prior, depth - 1) for s in sides])
    return np.full(len(g), g[-1] / (w[-1] + prior))


def _grid_splits(gradient: np.ndarray, weight: np.ndarray, prior: float) -> np.ndarray:
    """A tree that cuts the grid once across the first feature, and each side once across the second."""
    best, found = -1.0, np.zeros_like(gradient)
    for cut in range(1, len(gradient)):
        out = np.empty_like(gradient)
        for s in (slice(None, cut), slice(cut, None)):
            out[s] = _splits(gradient[s].sum(axis=0), weight[s].sum(axis=0), prior, 1)
        value = float((out * gradient).sum())
        if value > best:
            best, found = value, out
    return found


def fit(x: np.ndarray, good: np.ndarray, s: Settings = Settings()) -> Model:
    """Tables learned from features and labels (0 or 1).

    Single features come first, one small tree a round for each in turn; the
    pairs whose grids explain most of what is left follow in the same way.
    Without rows of both labels the score is the same for every text.
    """
    share = (good.sum() + 0.5) / (len(good) + 1)
    model = Model(base=float(np.log(share / (1 - share))))
    if len(np.unique(good)) < 2:
        return model
    model.edges = [_quantiles(c, s.bins) for c in x.T]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    model.coarse = [_quantiles(c, s.pair_bins) for c in x.T]
    total = np.full(len(good), model.base)

    def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(at, good - p, size), np.bincount(at, p * (1 - p), size)

    bins = [np.searchsorted(e, c, side="right") for e, c in zip(model.edges, x.T)]
    for _ in range(s.rounds):
        for at, table in zip(bins, model.tables):
            change = s.step * _splits(*sums(at, len(table)), s.prior_rows, depth=2)
            table += change
            total += change[at]

    places = [np.searchsorted(e, c, side="right") for e, c in zip(model.coarse, x.T)]
    grids = {}
    for i, j in combinations(range(x.shape[1]), 2):
        shape = (len(model.coarse[i]) + 1, len(model.coarse[j]) + 1)
        at = places[i] * shape[1] + places[j]
        gradient, weight = sums(at, shape[0] * shape[1])
        grids[i, j] = (float((gradient**2 / (weight + s.prior_rows)).sum()), at, shape)
    chosen = sorted(grids, key=lambda pair: -grids[pair][0])[: s.pairs]
    model.pairs = {pair: np.zeros(grids[pair][2]) for pair in chosen}
    for _ in range(s.rounds // 3):
        for pair, table in model.pairs.items():
            _, at, shape = grids[pair]
            gradient, weight = (v.reshape(shape) for v in sums(at, table.size))
            change = s.step * _grid_splits(gradient, weight, s.prior_rows)
            table += change
            total += change.ravel()[at]
    return model


def score(
    docs: DataFrame, labels: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", settings: Settings = Settings(),
) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for every row.

    ``held_out`` is a condition on the rows of ``docs``; the labels of rows for
    which it holds are never read.  ``labels`` has ``doc_id`` and ``quality``; rows without a
    quality of 0 or 1 teach nothing, and repeated ones count again.  A NULL
    text is an empty one and is scored as such.  An empty table gives an empty
    result; without labels every score is 0.5.
    """
    rows = written(measured(docs, text, {"doc_id": docs[doc_id], "held_out": F.coalesce(held_out, F.lit(False))}), "features")
    known = labels.where("quality IN (0, 1)").select(F.col("doc_id").alias("of"), F.col("quality").cast("int").alias("good"))
    taught = rows.where("NOT held_out").join(known, F.col("doc_id") == F.col("of")).select("doc_id", "features", "good")
    # A sample of bounded size, drawn by a hash of the id, is all that reaches the driver.
    share = min(1.0, settings.max_rows / max(1, taught.count()))
    drawn = taught.where(F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5 <= share)
    sample = drawn.toArrow().sort_by([("doc_id", "ascending"), ("good", "ascending")])  # reruns then agree to the last digit
    x = np.array(sample.column("features").combine_chunks().flatten()).reshape(len(sample), -1) if len(sample) else np.zeros((0, 1))
    model = fit(x, sample.column("good").to_numpy().astype(float), settings)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(len(batch), -1) if len(batch) else np.zeros((0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(model.score(x))], names=["doc_id", "held_out", "score"])

    scored = rows.mapInArrow(apply, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
