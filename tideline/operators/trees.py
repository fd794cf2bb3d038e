"""Per-row feature contributions of Spark tree-ensemble models.

The fitted trees of a ``GBTClassificationModel`` / ``RandomForestClassificationModel``
are read once into flat arrays (a few thousand nodes at most, independent of
the data size).  Each row's prediction is then decomposed along its decision
path: every split adds (value of the child taken - value of the node) to the
split feature (path attribution).  The decomposition runs in ``mapInPandas``
where the rows live.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def _flatten(root) -> dict:
    feat, thr, left, right, value, cats = [], [], [], [], [], []

    def visit(node) -> int:
        idx = len(feat)
        feat.append(-1), thr.append(0.0), left.append(-1), right.append(-1), value.append(float(node.prediction()))
        cats.append(None)
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            feat[idx] = int(split.featureIndex())
            if split.getClass().getSimpleName() == "ContinuousSplit":
                thr[idx] = float(split.threshold())
            else:
                cats[idx] = [float(c) for c in split.leftCategories()]
            left[idx] = visit(node.leftChild())
            right[idx] = visit(node.rightChild())
        return idx

    visit(root)
    return {"feature": np.array(feat), "threshold": np.array(thr), "left": np.array(left), "right": np.array(right),
            "value": np.array(value), "cats": cats}


def extract_trees(model) -> tuple[list[dict], np.ndarray]:
    """Flat node arrays of every tree and the tree weights of the ensemble."""
    trees = [_flatten(t._java_obj.rootNode()) for t in model.trees]
    return trees, np.asarray(model.treeWeights, dtype=float)


def path_contributions(x: np.ndarray, trees: list[dict], weights: np.ndarray, n_features: int) -> np.ndarray:
    """(rows × features) contributions; row sums equal prediction minus the weighted root values."""
    out = np.zeros((len(x), n_features))
    for tree, w in zip(trees, weights):
        node = np.zeros(len(x), dtype=np.int64)
        while True:
            f = tree["feature"][node]
            inner = f >= 0
            if not inner.any():
                break
            idx = np.flatnonzero(inner)
            fi = f[idx]
            cur = node[idx]
            go_left = x[idx, fi] <= tree["threshold"][cur]
            for j, c in enumerate(cur):
                cats = tree["cats"][c]
                if cats is not None:
                    go_left[j] = x[idx[j], fi[j]] in cats
            nxt = np.where(go_left, tree["left"][cur], tree["right"][cur])
            np.add.at(out, (idx, fi), w * (tree["value"][nxt] - tree["value"][cur]))
            node[idx] = nxt
    return out


def contributions(df: DataFrame, model, feature_names: list[str], features_col: str = "features_array",
                  id_col: str = "application_id") -> DataFrame:
    """Long table (id, feature, contribution) for every row of ``df``.

    ``df`` must hold the model's input vector as a double array in
    ``features_col`` (``vector_to_array`` of the assembled features).
    """
    trees, weights = extract_trees(model)
    n = len(feature_names)
    names = np.array(feature_names)
    id_type = dict(df.dtypes)[id_col]

    def explain(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.vstack(pdf[features_col].to_numpy())
            c = path_contributions(x, trees, weights, n)
            yield pd.DataFrame({id_col: np.repeat(pdf[id_col].to_numpy(), n), "feature": np.tile(names, len(pdf)),
                                "contribution": c.ravel()})

    return df.select(id_col, features_col).mapInPandas(
        explain, f"{id_col} {id_type}, feature string, contribution double")
