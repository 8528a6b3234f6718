"""Decision trees and forests that are finished in tasks.

Features are binned once. Nodes with many rows are split by counts per bin, which
Spark sums over all rows. As soon as a node holds few rows, they are dealt to one task,
which grows the whole subtree below it. The subtrees are kept in a table, and rows are
scored where the subtree that they reach is, so no process holds the whole forest.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_grid.session import new_work_path, ship_package

BINS = 64
# MLlib's deepest tree; "no limit" maps to it.
MAX_DEPTH = 30
# A node with at most this many rows is finished in one task.
TASK_ROWS = 200_000
NODE = ["tree", "node"]
SUBTREE = "tree int, node long, feature array<int>, cut array<int>, left array<int>, value array<double>, "\
          "size array<double>"


def cut_points(values: DataFrame) -> list[list[float]]:
    """Where each feature is cut into bins: between all its values if they are few, else at its quantiles."""
    each = values.select(F.posexplode("x").alias("i", "v"))
    few = [row.i for row in each.groupBy("i").agg(F.count_distinct("v").alias("n")).collect() if row.n <= BINS]
    some = F.col("i").isin(few)
    found = {row.i: row for row in each.groupBy("i").agg(
        F.collect_set(F.when(some, F.col("v"))).alias("all"),
        F.percentile_approx(F.when(~some, F.col("v")), [k / BINS for k in range(1, BINS)], 10000).alias("cuts")).collect()}

    def between(v: list[float]) -> list[float]:
        return [(a + b) / 2 for a, b in zip(v, v[1:])] or v
    return [sorted({c for c in row.cuts or between(sorted(row.all)) if math.isfinite(c)}) or [0.0]
            for _, row in sorted(found.items())]


def binned(rows: DataFrame, cuts: list[list[float]]) -> DataFrame:
    """``rows`` with the bin of each feature of ``fv`` in the columns b0, b1 and so on."""
    names = range(len(cuts))
    x = vector_to_array("fv")
    # A value equal to a cut belongs to its left side; the bins of Bucketizer hold their lower end.
    above = [[math.nextafter(c, math.inf) for c in some] for some in cuts]
    wide = rows.withColumns({f"_x{i}": x[i] for i in names})
    cutter = Bucketizer(splitsArray=[[-math.inf, *c, math.inf] for c in above], inputCols=[f"_x{i}" for i in names],
                        outputCols=[f"b{i}" for i in names], handleInvalid="keep")
    return (cutter.transform(wide).withColumns({f"b{i}": F.col(f"b{i}").cast("tinyint") for i in names})
            .drop(*[f"_x{i}" for i in names]))


def drawn_times(seed: int) -> F.Column:
    """How often a tree's bootstrap sample holds a row: Poisson with mean 1, fixed by tree and row."""
    u = F.pmod(F.xxhash64(F.lit(seed), "tree", "row"), F.lit(1 << 52)) / float(1 << 52)
    below, times = 0.0, F.lit(0)
    for k in range(12):
        below += math.exp(-1) / math.factorial(k)
        times = times + (u >= below).cast("int")
    return times


def best_cuts(node, bins, weight, value, classes, least):
    """The best cut of one feature in each of the nodes 0, 1 and so on: its gain and its highest bin on the left.

    The gain is the fall of the squared error or, with ``classes``, of the Gini impurity,
    times the node's weight. ``value`` is the label's sum; ``least`` the smallest weight of a side.
    """
    order = np.argsort(node * 128 + bins, kind="stable")
    n, b = node[order], bins[order]
    first = np.flatnonzero(np.r_[True, n[1:] != n[:-1]])
    last = np.r_[first[1:], len(n)] - 1

    def running(x):
        total = np.cumsum(x[order])
        total = total - np.r_[0.0, total[last[:-1]]][n]
        return total, total[last][n]
    left, whole = running(weight)
    if classes is None:
        on_left, all_of = running(value)
        same, other, both = on_left ** 2, (all_of - on_left) ** 2, all_of ** 2
    else:
        # Squares of the class weights, summed up as rows pass from the right side to the left.
        classes = classes.astype(np.int64)
        by = np.argsort((node * (classes.max() + 1) + classes) * 128 + bins, kind="stable")
        w = weight[by]
        start = np.flatnonzero(np.r_[True, (node[by][1:] != node[by][:-1]) | (classes[by][1:] != classes[by][:-1])])
        size = np.diff(np.r_[start, len(by)])
        before = np.cumsum(w) - w
        step, cross = np.empty(len(w)), np.empty(len(w))
        step[by] = w * (2 * (before - np.repeat(before[start], size)) + w)
        cross[by] = w * np.repeat(np.add.reduceat(w, start), size)
        same, both = running(step)
        other = both - 2 * running(cross)[0] + same
    right = whole - left
    ends = np.r_[(n[1:] == n[:-1]) & (b[1:] != b[:-1]), False] & (left >= least) & (right >= least)
    gain = np.full(len(n), -np.inf)
    gain[ends] = (same[ends] / left[ends] + other[ends] / right[ends] - both[ends] / whole[ends])
    best = np.maximum.reduceat(gain, first)
    # Of cuts that are equal but for rounding, the first.
    hits = np.flatnonzero(gain >= (best - np.abs(best) * 1e-9)[n])
    return best, b[hits[np.unique(n[hits], return_index=True)[1]]]


def leaf_values(node, weight, label, classify):
    """The mean label of each node, or its most frequent class (the smallest of several)."""
    if not classify:
        return np.bincount(node, weight * label) / np.bincount(node, weight)
    by = np.lexsort((label, node))
    start = np.flatnonzero(np.r_[True, (node[by][1:] != node[by][:-1]) | (label[by][1:] != label[by][:-1])])
    n, c, w = node[by][start], label[by][start], np.add.reduceat(weight[by], start)
    top = np.lexsort((c, -w, n))
    return c[top][np.unique(n[top], return_index=True)[1]]


def grow(bins, label, weight, rule: dict, depth: int, rng) -> tuple[np.ndarray, ...]:
    """Grow the subtree of one node, level by level; feature -1 marks a leaf, the right child follows the left."""
    features, cuts, lefts, values, sizes = [], [], [], [], []
    node, made = np.zeros(len(label), np.int64), 1
    while len(node):
        m = int(node.max()) + 1
        values.append(leaf_values(node, weight, label, rule["classify"]))
        sizes.append(np.bincount(node, weight))
        gain, feature, cut = np.zeros(m), np.full(m, -1), np.zeros(m, np.int64)
        low, high = np.full(m, np.inf), np.full(m, -np.inf)
        np.minimum.at(low, node, label)
        np.maximum.at(high, node, label)
        may = (low < high) & (sizes[-1] >= rule["split"]) & (depth < rule["depth"])
        keep = may[node]
        bins, label, weight, node = bins[keep], label[keep], weight[keep], node[keep]
        if len(node):
            # Only the nodes that may be split, numbered anew.
            at = np.flatnonzero(may)
            short = (np.cumsum(may) - 1)[node]
            chosen = rng.random((len(at), bins.shape[1])).argsort(1).argsort(1) < rule["features"]
            # Labels around the node's mean, which keeps the sums exact enough to tell cuts apart.
            value = weight * (label - (0 if rule["classify"] else values[-1][node]))
            for f in range(bins.shape[1]):
                some = chosen[:, f]
                if not some.any():
                    continue
                rows = some[short]
                best, where = best_cuts((np.cumsum(some) - 1)[short[rows]], bins[rows, f], weight[rows],
                                        value[rows], label[rows] if rule["classify"] else None, rule["leaf"])
                nodes = at[some]
                better = best > gain[nodes] * (1 + 1e-9)
                gain[nodes[better]], feature[nodes[better]], cut[nodes[better]] = best[better], f, where[better]
        split = feature >= 0
        child = np.cumsum(split) * 2 - 2
        features.append(feature)
        cuts.append(cut)
        lefts.append(np.where(split, made + child, -1))
        made += 2 * int(split.sum())
        keep = split[node]
        bins, label, weight, node = bins[keep], label[keep], weight[keep], node[keep]
        node = child[node] + (bins[np.arange(len(node)), feature[node]] > cut[node])
        depth += 1
    return tuple(np.concatenate(x) for x in (features, cuts, lefts, values, sizes))


def reached(bins, feature, cut, left, value) -> np.ndarray:
    """The value of the leaf that each row of bins reaches."""
    node = np.zeros(len(bins), np.int64)
    going = np.flatnonzero(feature[node] >= 0)
    while len(going):
        at = node[going]
        node[going] = left[at] + (bins[going, feature[at]] > cut[at])
        going = going[feature[node[going]] >= 0]
    return value[node]


def _bins(rows: pd.DataFrame, width: int) -> np.ndarray:
    return rows[[f"b{i}" for i in range(width)]].to_numpy(np.int64)


def routed(rows: DataFrame, levels: list[list[tuple]], width: int) -> DataFrame:
    """``rows`` of one or more trees at the node that the splits of the upper levels send them to."""
    bins = F.array(*[f"b{i}" for i in range(width)])
    for splits in levels:
        table = rows.sparkSession.createDataFrame(splits, "tree int, node long, f int, cut int")
        side = (bins[F.col("f")] > F.col("cut")).cast("long")
        rows = (rows.join(F.broadcast(table), NODE, "left")
                .withColumn("node", F.when(F.col("f").isNull(), F.col("node")).otherwise(F.col("node") * 2 + side))
                .drop("f", "cut"))
    return rows


def upper_levels(rows: DataFrame, width: int, rule: dict, task_rows: int) -> tuple[list[list[tuple]], list[tuple], int]:
    """Splits of all nodes with more than ``task_rows`` rows, level by level; also which of them
    stay leaves, and the number of nodes that are left to finish."""
    levels, leaves = [], []
    bins = F.array(*[f"b{i}" for i in range(width)])
    classify, least = rule["classify"], rule["leaf"]
    by = [*NODE, "f", "bin"] + (["label"] if classify else [])

    def cut(part: pd.DataFrame) -> pd.DataFrame:
        gain, where = best_cuts(np.zeros(len(part), np.int64), part["bin"].to_numpy(np.int64), part["w"].to_numpy(float),
                                part["s"].to_numpy(float), part["class"].to_numpy() if classify else None, least)
        head = part.iloc[0]
        return pd.DataFrame({"tree": [head["tree"]], "node": [head["node"]], "f": [head["f"]], "gain": gain, "cut": where,
                             "mixed": [part["low"].min() < part["high"].max()]})
    while True:
        at = routed(rows, levels, width)
        sizes = at.groupBy(*NODE).count().collect()
        done = set(leaves)
        large = [(r.tree, r.node) for r in sizes if r["count"] > task_rows and (r.tree, r.node) not in done]
        if not large:
            return levels, leaves, len(sizes)
        here = at.join(F.broadcast(rows.sparkSession.createDataFrame(large, "tree int, node long")), NODE)
        counts = here.select(*NODE, "label", "weight", F.posexplode(bins).alias("f", "bin")).groupBy(*by).agg(
            F.sum("weight").alias("w"), F.sum(F.col("weight") * F.col("label")).alias("s"),
            F.min("label").alias("low"), F.max("label").alias("high"), F.first("label").alias("class"))
        found: dict[tuple, list] = {}
        for r in counts.groupBy(*NODE, "f").applyInPandas(
                cut, "tree int, node long, f int, gain double, cut int, mixed boolean").collect():
            found.setdefault((r.tree, r.node), []).append(r)
        splits = []
        for key, cuts in found.items():
            chosen = np.random.default_rng([rule["seed"], *key]).permutation(width)[:rule["features"]]
            best = max((r for r in cuts if r.f in chosen), key=lambda r: (r.gain, -r.f))
            deep = key[1].bit_length() > rule["depth"]
            if best.gain > 0 and best.mixed and not deep:
                splits.append((*key, best.f, best.cut))
            else:
                leaves.append(key)
        if splits:
            levels.append(splits)


class Forest(Estimator):
    """Trees on ``fv`` by squared error or, with ``classify``, by Gini impurity.

    ``features`` is the number of features among which each split chooses (None: all).
    A node is split if it holds ``split`` rows or more, each side ``leaf`` or more.
    """

    def __init__(self, trees: int = 1, classify: bool = False, label: str = "label", bootstrap: bool = False,
                 features: str | None = None, depth: int | None = None, split: int = 2, leaf: int = 1, seed: int = 42,
                 task_rows: int = TASK_ROWS):
        super().__init__()
        self.trees, self.label, self.bootstrap, self.features = trees, label, bootstrap, features
        self.rule = {"classify": classify, "depth": depth or MAX_DEPTH, "split": split, "leaf": leaf, "seed": seed}
        self.task_rows = task_rows

    def _fit(self, dataset: DataFrame) -> ForestModel:
        spark = dataset.sparkSession
        ship_package(spark)
        cuts = cut_points(dataset.select(vector_to_array("fv").alias("x")))
        width = len(cuts)
        some = {None: width, "sqrt": math.ceil(math.sqrt(width)), "log2": max(1, math.ceil(math.log2(width)))}[self.features]
        rule = self.rule | {"features": some}
        names = [f"b{i}" for i in range(width)]
        # Written once: the samples depend on the numbers that the rows get here.
        kept = new_work_path(spark, "binned-rows")
        rows = binned(dataset.select("fv", F.col(self.label).cast("double").alias("label")), cuts).drop("fv")
        if self.bootstrap:
            rows = rows.withColumns({"row": F.monotonically_increasing_id(), "weight": F.lit(1)})
        else:
            rows = rows.groupBy(*names, "label").agg(F.count("*").alias("weight"))
        rows.write.parquet(kept)
        rows = spark.read.parquet(kept)
        n = rows.count()
        if self.trees > 1:
            # The rows may lie in one file; each is about to become one for every tree.
            rows = rows.repartition(spark.sparkContext.defaultParallelism)
        rows = rows.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(self.trees - 1)))).withColumn("node", F.lit(1).cast("long"))
        if self.bootstrap:
            rows = rows.withColumn("weight", drawn_times(rule["seed"])).filter("weight > 0").drop("row")
        levels, leaves, nodes = [], [], self.trees
        if n > self.task_rows:
            levels, leaves, nodes = upper_levels(rows, width, rule, self.task_rows)
            rows = routed(rows, levels, width)
            if leaves:
                # Rows of a large leaf need no features any more, so that few are left of them.
                done = spark.createDataFrame(leaves, "tree int, node long").withColumn("done", F.lit(True))
                rows = rows.join(F.broadcast(done), NODE, "left").withColumns(
                    {b: F.when(F.col("done"), F.lit(0)).otherwise(F.col(b)).cast("tinyint") for b in names})
            rows = rows.groupBy(*NODE, *names, "label").agg(F.sum("weight").alias("weight"))

        def finish(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
            tree, node = (int(k) for k in key)
            # Rows in a fixed order, so that sums and draws do not depend on their way here.
            part = part.sort_values([*names, "label", "weight"])
            found = grow(_bins(part, width), part["label"].to_numpy(float), part["weight"].to_numpy(float), rule,
                         node.bit_length() - 1, np.random.default_rng([rule["seed"], tree, node]))
            return pd.DataFrame([(tree, node, *found)], columns=["tree", "node", "feature", "cut", "left", "value", "size"])
        path = new_work_path(spark, "forest")
        (rows.repartition(min(nodes, 2000), *NODE).groupBy(*NODE).applyInPandas(finish, SUBTREE)
         .write.parquet(path))
        return ForestModel(path, {"cuts": cuts, "levels": levels, "trees": self.trees, "nodes": nodes,
                                  "classify": rule["classify"]})


class ForestModel(Model, MLWritable, MLReadable):
    """A fitted forest: a table of subtrees and the splits above them."""

    def __init__(self, path: str, shape: dict):
        super().__init__()
        self.path, self.shape = path, shape

    def _votes(self, rows: DataFrame, fewest: list[int]) -> DataFrame:
        """What each tree says of every combination of bins in ``rows``, in v0, v1 and so on: a column
        for each number in ``fewest``, below which a node's rows are not split."""
        ship_package(rows.sparkSession)
        width = len(self.shape["cuts"])
        names, tasks = [f"b{i}" for i in range(width)], min(self.shape["nodes"], 2000)
        each = rows.select(*names).repartition(rows.sparkSession.sparkContext.defaultParallelism, *names).distinct().withColumn(
            "tree", F.explode(F.sequence(F.lit(0), F.lit(self.shape["trees"] - 1)))).withColumn("node", F.lit(1).cast("long"))
        each = routed(each, self.shape["levels"], width).repartition(tasks, *NODE)
        subtrees = rows.sparkSession.read.parquet(self.path).repartition(tasks, *NODE)
        told = [f"v{i}" for i in range(len(fewest))]

        def score(part: pd.DataFrame, subtree: pd.DataFrame) -> pd.DataFrame:
            if part.empty or subtree.empty:
                return part[["tree", *names]].head(0).assign(**dict.fromkeys(told, 0.0))
            feature, cut, left, value, size = (np.asarray(subtree[c].iloc[0]) for c in ("feature", "cut", "left", "value", "size"))
            bins = _bins(part, width)
            return part[["tree", *names]].assign(**{
                v: reached(bins, np.where(size < least, -1, feature), cut, left, value) for v, least in zip(told, fewest)})
        schema = ", ".join(["tree int", *(f"{b} tinyint" for b in names), *(f"{v} double" for v in told)])
        return each.groupBy(*NODE).cogroup(subtrees.groupBy(*NODE)).applyInPandas(score, schema)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """``dataset`` with its ``prediction``: the trees' mean, or the class that most of them name."""
        if not self.shape["classify"]:
            return self.smaller_forests(dataset, {"prediction": (self.shape["trees"], 0)})
        rows = binned(dataset, self.shape["cuts"])
        names = [f"b{i}" for i in range(len(self.shape["cuts"]))]
        votes = self._votes(rows, [0]).groupBy(*names, "v0").count().groupBy(*names).agg(
            F.max_by("v0", F.struct("count", -F.col("v0"))).alias("prediction"))
        return rows.join(votes, names).drop(*names)

    def smaller_forests(self, dataset: DataFrame, forests: dict[str, tuple[int, int]]) -> DataFrame:
        """``dataset`` with a column for each of ``forests``: the mean of the first trees, whose nodes are
        not split below a number of rows.

        A tree does not depend on the trees after it, nor a split on what is below it. So these
        are the predictions of forests fitted with such numbers.
        """
        rows = binned(dataset, self.shape["cuts"])
        names = [f"b{i}" for i in range(len(self.shape["cuts"]))]
        fewest = sorted({least for _, least in forests.values()})
        means = [F.avg(F.when(F.col("tree") < trees, F.col(f"v{fewest.index(least)}"))).alias(name)
                 for name, (trees, least) in forests.items()]
        return rows.join(self._votes(rows, fewest).groupBy(*names).agg(*means), names).drop(*names)

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


class _ForestWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        spark = SparkSession.active()
        DefaultParamsWriter.saveMetadata(self.model, path, spark, extraMetadata={"shape": json.dumps(self.model.shape)})
        spark.read.parquet(self.model.path).write.parquet(f"{path}/subtrees")


class _ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, SparkSession.active())
        return ForestModel(f"{path}/subtrees", json.loads(metadata["shape"]))
