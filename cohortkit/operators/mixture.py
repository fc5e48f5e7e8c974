"""Gaussian mixtures over many datasets at once, by expectation maximisation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Numbers that one task holds at a time while it shares out points.
BLOCK = 2_000_000


@dataclass
class Mixture:
    """The components of one dataset, a row each."""

    ids: np.ndarray
    weights: np.ndarray
    centers: np.ndarray
    covariances: np.ndarray

    def densities(self, rest: np.ndarray) -> np.ndarray:
        """Logarithm of weight x density; ``rest`` has each point's difference to each center."""
        with np.errstate(divide="ignore"):  # a component can lose all its points
            weights = np.log(self.weights)
        _, size = np.linalg.slogdet(self.covariances)
        far = np.einsum("nkd,kde,nke->nk", rest, np.linalg.inv(self.covariances), rest)
        return weights - 0.5 * (far + size + rest.shape[2] * np.log(2 * np.pi))

    def moved(self, sums: dict[int, np.ndarray]) -> Mixture:
        """The components after a round, from the sums that :func:`_shared_moments` describes."""
        dims, total = self.centers.shape[1], sum(found[0] for found in sums.values())
        new = Mixture(self.ids, np.zeros(len(self.ids)), self.centers.copy(), self.covariances.copy())
        for i, found in sums.items():
            if found[0] > 0:
                shift, square = found[1 : 1 + dims] / found[0], found[1 + dims : 1 + dims + dims * dims] / found[0]
                new.weights[i] = found[0] / total
                new.centers[i] += shift
                new.covariances[i] = square.reshape(dims, dims) - np.outer(shift, shift) + np.eye(dims)
        return new


def _shared_moments(models, width: int, by_label: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's part of one round: per component, sums over its points weighted by their shares.

    These are the shares themselves, the differences to the present center, and their products; differences
    keep the sums exact wherever the points lie. The last column has the log-likelihood of all points, in the
    row of the first component.
    """

    def sums_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column("dataset").dictionary_encode()
            codes = names.indices.to_numpy()
            for code, name in enumerate(names.dictionary.to_pylist()):
                model = models.value[name]
                count, dims = model.centers.shape
                rows = pa.array(np.flatnonzero(codes == code))
                points = batch.column("features").take(rows).flatten().to_numpy().reshape(-1, dims)
                labels = batch.column("cluster_id").take(rows).to_numpy()
                total = totals.setdefault(name, np.zeros((count, width + 1)))
                step = max(1, BLOCK // (count * dims))
                for at in range(0, len(points), step):
                    rest = points[at : at + step, None, :] - model.centers
                    if by_label:
                        shares = (labels[at : at + step, None] == model.ids).astype(float)
                    else:
                        dense = model.densities(rest)
                        top = dense.max(axis=1, keepdims=True)
                        all_of = top + np.log(np.exp(dense - top).sum(axis=1, keepdims=True))
                        shares = np.exp(dense - all_of)
                        total[0, width] += all_of.sum()
                    total[:, 0] += shares.sum(axis=0)
                    total[:, 1 : 1 + dims] += np.einsum("nk,nkd->kd", shares, rest)
                    squares = np.einsum("nk,nkd,nke->kde", shares, rest, rest)
                    total[:, 1 + dims : 1 + dims + dims * dims] += squares.reshape(count, -1)
        for name, total in totals.items():
            columns = {"dataset": [name] * len(total), "i": np.arange(len(total), dtype=np.int32)}
            yield pa.RecordBatch.from_pydict(columns | {f"s{c}": total[:, c] for c in range(width + 1)})

    return sums_of


def fit_mixtures(labelled: DataFrame, centers: DataFrame, rounds: int) -> DataFrame:
    """Describe the points of every dataset by overlapping normal components.

    ``labelled`` has ``dataset, cluster_id, features`` and ``centers`` a point near each cluster. Each cluster
    with points starts a component, to which they belong whole. Then each of ``rounds`` rounds gives every
    point new shares in all components of its dataset, proportional to weight x density, and computes the
    components from these. A covariance has 1 added on its diagonal. A component that lost all its shares
    stays where it is, with weight 0.

    Returns ``dataset, cluster_id, weight, center, covariance`` (row after row) and ``log_likelihood``, the mean
    over the dataset's points. A round is one pass over the points, which stay in place; only sums per
    component are shuffled. The components of all datasets have to fit into a task.
    """
    spark = labelled.sparkSession
    used = labelled.select("dataset", "cluster_id").distinct()
    starts: dict[str, list] = {}
    for row in centers.join(used, ["dataset", "cluster_id"]).select("dataset", "cluster_id", "center").collect():
        starts.setdefault(row["dataset"], []).append((row["cluster_id"], row["center"]))
    models = {}
    for name, found in starts.items():
        ids, places = zip(*sorted(found))
        count, dims = len(ids), len(places[0])
        models[name] = Mixture(np.array(ids), np.full(count, 1 / count), np.array(places), np.tile(np.eye(dims), (count, 1, 1)))
    most = max((model.centers.shape[1] for model in models.values()), default=0)
    width = 1 + most + most * most
    names = [f"s{c}" for c in range(width + 1)]
    schema = "dataset string, i int, " + ", ".join(f"{name} double" for name in names)
    points = labelled.select("dataset", "cluster_id", "features")
    fits: dict[str, float] = {}
    for number in range(rounds + 2):  # the start, the rounds, and the likelihood of the last components
        sent = spark.sparkContext.broadcast(models)
        parts = points.mapInArrow(_shared_moments(sent, width, by_label=number == 0), schema)
        sums: dict[str, dict[int, np.ndarray]] = {}
        for row in parts.groupBy("dataset", "i").agg(*[F.sum(name).alias(name) for name in names]).collect():
            sums.setdefault(row["dataset"], {})[row["i"]] = np.array(row[2:])
        sent.destroy()
        if number <= rounds:
            models = {name: model.moved(sums[name]) for name, model in models.items()}
        else:
            fits = {name: found[0][width] / sum(each[0] for each in found.values()) for name, found in sums.items()}
    rows = [
        (name, int(model.ids[i]), float(model.weights[i]), model.centers[i].tolist(), model.covariances[i].ravel().tolist(),
         float(fits[name]))
        for name, model in models.items() for i in range(len(model.ids))
    ]
    return spark.createDataFrame(
        rows, "dataset string, cluster_id int, weight double, center array<double>, covariance array<double>, log_likelihood double"
    )
