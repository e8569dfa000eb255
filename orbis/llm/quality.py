"""Document quality from text statistics, scored by gradient-boosted histogram trees."""

from __future__ import annotations

import operator
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from orbis.llm.common import slices, texts_of

#: Character classes, as the ASCII characters of each; all other bytes form the last class.
CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:?'\"()-", "!",
           "|", "#$%&*@^~+=<>{}[]\\/_`"]
CLASS_OF = np.full(256, len(CLASSES), np.uint8)
for _number, _characters in enumerate(CLASSES):
    CLASS_OF[list(_characters.encode())] = _number
#: Classes whose densest stretch matters too, as junk may fill only a part of a long text.
LOCAL = [1, 2, 6, 7, 8]
STRETCH = 256


def text_statistics(text: str | None) -> list[float]:
    """Numbers that describe a whole text; a null text counts as empty."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    kinds = CLASS_OF[np.frombuffer(data, np.uint8)]
    size = max(1, len(kinds))
    shares = np.bincount(kinds, minlength=len(CLASSES) + 1) / size
    rows = kinds[: len(kinds) // STRETCH * STRETCH].reshape(-1, STRETCH)
    last = kinds[-STRETCH:]
    dense = [float(max((rows == c).mean(axis=1).max(initial=0), (last == c).mean())) if len(kinds) else 0.0 for c in LOCAL]
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    return [
        *shares, *dense,
        np.log1p(len(words)), len(text) / n, len(set(words)) / n,
        sum(map(operator.eq, words, words[1:])) / n,
        len(set(lines)) / len(lines), len(zlib.compress(data, 1)) / size,
    ]


@dataclass
class Trees:
    """Complete binary trees of one depth, flattened: row t of each array is tree t.

    The children of node i are 2i + 1 and 2i + 2; ``value`` holds the leaves.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row, with all rows and trees moving down together."""
        node = np.zeros((len(x), len(self.feature)), np.int64)
        tree, row = np.arange(len(self.feature)), np.arange(len(x))[:, None]
        for _ in range(int(np.log2(self.value.shape[1]))):
            right = x[row, self.feature[tree, node]] > self.threshold[tree, node]
            node = 2 * node + 1 + right
        total = self.base + self.value[tree, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, n_trees: int = 60, depth: int = 4, n_bins: int = 64,
              rate: float = 0.2, penalty: float = 1.0, least_weight: float = 2.0) -> Trees:
    """Boosts trees for the logistic loss on binned columns."""
    rows, columns = x.shape
    nodes = 2**depth - 1
    base = float(np.log((y.sum() + 1) / (rows - y.sum() + 1)))
    trees = Trees(np.zeros((n_trees, nodes), np.int64), np.full((n_trees, nodes), np.inf),
                  np.zeros((n_trees, nodes + 1)), base)
    if not rows:
        return trees
    cuts = np.quantile(x, np.linspace(0, 1, n_bins + 1)[1:-1], axis=0)
    bins = np.stack([np.searchsorted(cuts[:, c], x[:, c]) for c in range(columns)], axis=1)
    offsets = np.arange(columns) * n_bins
    total = np.full(rows, base)
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(rows, np.int64)
        for level in range(depth):
            first, n = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * (columns * n_bins) + offsets + bins).ravel()
            shape = (n, columns, n_bins)
            g, h = (np.bincount(cell, np.repeat(v, columns), n * columns * n_bins).reshape(shape).cumsum(axis=2)
                    for v in (slope, curve))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
            gain[(h < least_weight) | (all_h - h < least_weight)] = 0
            best = gain[:, :, :-1].reshape(n, -1).argmax(axis=1)
            feature, cut = np.divmod(best, n_bins - 1)
            splits = gain[np.arange(n), feature, cut] > 1e-9
            trees.feature[t, first:first + n] = feature
            trees.threshold[t, first:first + n] = np.where(splits, cuts[cut, feature], np.inf)
            node = 2 * node + 1 + (x[np.arange(rows), trees.feature[t, node]] > trees.threshold[t, node])
        leaf = node - nodes
        g, h = (np.bincount(leaf, v, nodes + 1) for v in (slope, curve))
        trees.value[t] = rate * g / (h + penalty)
        total += trees.value[t, leaf]
    return trees


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> Trees:
    """Learns ``quality`` (0 or 1) of ``labels`` from the texts of ``docs``, matched by doc_id.

    At most ``max_rows`` labels are used, drawn by a hash of the id; that bounds
    both the rows sent to one place and the broadcast ids.  Labels without an
    id, a value or a document are ignored; without any, every text scores 0.5.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [text_statistics(x) for x in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"quality": batch["quality"], "x": pa.array(found, pa.list_(pa.float64()))})

    drawn = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", F.col("quality").cast("double"))
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    known = texts_of(docs).join(F.broadcast(drawn), "doc_id").select("text", "quality")
    rows = known.mapInArrow(describe, "quality double, x array<double>").orderBy("x").toPandas()
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, len(text_statistics(""))))
    return fit_trees(x, rows["quality"].to_numpy(float))


def quality_score(model: Trees) -> Column:
    """Score of the column ``text`` from 0 to 1; higher means label 1 is likelier.  Null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_statistics(x) for x in texts])) if len(texts) else [], dtype=float)

    return score("text")


def held_out(column: str = "doc_id") -> Column:
    """True for the quarter of ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 4 == 2, F.lit(False))
