"""Boosted trees over numbers and categories with very many values, fitted on all rows.

The trees are those of MLlib's ``GBTClassifier``: regression trees on the gradient of the logistic loss, with one indicator
for each category value. MLlib keeps a number for every row and feature, which a category such as the device rules out.
Here a row keeps one code for each category instead. Rows lie in packed blocks, and all rows of a rare
value in the same block, so a task finds the best split on rare values by itself. Numbers and frequent values are counted
in a bounded table for each tree level. The fitted model is saved, and loaded, as an MLlib model.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.ml.param import Param
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.session import cut_lineage, new_table_path

_BLOCK_ROWS = 1 << 16
_FEW_VALUES = 1000  # A category with no more values is counted as a whole.
_FREQUENT = 256  # So is a value that at least one row in so many has.
_FRESH_START = 20  # Rounds after which scores are computed from the stored blocks again, which keeps lineages short.
_TEST_ROUNDS = 10  # Validation rows are scored after so many rounds, for each of them.
_END = np.iinfo(np.int32).max
_NODES = ("treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, rawCount long, "
          "gain double, leftChild int, rightChild int, split struct<featureIndex int, leftCategoriesOrThreshold array<double>, "
          "numCategories int>>")


class Bins(NamedTuple):
    """Upper borders of the bins of each number, and for each category its frequent slots and whether it has others."""

    cuts: list[np.ndarray]
    frequent: list[np.ndarray]
    wide: list[bool]

    def sizes(self) -> list[int]:
        return [len(c) + 1 for c in self.cuts] + [len(s) + 2 for s in self.frequent]


class Block(NamedTuple):
    """Rows side by side: a bin or code for each column, the label as 1 or -1, a draw, the score and the tree's target."""

    values: np.ndarray
    label: np.ndarray
    draw: np.ndarray
    counted: bool
    column: int  # The category whose rare values are complete in this block, if any.
    rare: np.ndarray  # Codes of these values.
    place: np.ndarray  # Place of each row's value in ``rare``.
    score: np.ndarray | None = None
    target: np.ndarray | None = None
    used: np.ndarray | None = None


class Tree(NamedTuple):
    """Nodes by number. A row goes right if its value of ``column`` is above ``low`` and at most ``high``."""

    column: np.ndarray
    low: np.ndarray
    high: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def leaves(self, values: np.ndarray, levels: int) -> np.ndarray:
        n = values.shape[1]
        node, row, flat, line = np.zeros(n, np.intp), np.arange(n), values.ravel(), self.column.astype(np.intp) * n
        for _ in range(levels):
            x = flat.take(line.take(node) + row)
            node = self.left.take(node) + ((x > self.low.take(node)) & (x <= self.high.take(node)))
        return node


def _uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    """A number in [0, 1) for each key, fixed by key and salt."""
    x = (keys.astype(np.uint64) + np.uint64(salt * 0x9E3779B1 & (1 << 62) - 1)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((x ^ (x >> np.uint64(32))) >> np.uint64(11)) * 2.0 ** -53


def fit_bins(rows: DataFrame, max_bins: int) -> Bins:
    """Borders between all values of a number that has few, else at quantiles; and the frequent category values."""
    first = rows.select(F.size("numbers"), F.size("codes")).first()
    columns = [F.col("numbers")[i].alias(f"n{i}") for i in range(first[0])]
    numbers, shares = rows.select(*columns), [i / max_bins for i in range(1, max_bins)]
    quantiles = numbers.approxQuantile(numbers.columns, shares, 0.1 / max_bins)
    values = numbers.agg(*[F.approx_count_distinct(c).alias(c) for c in numbers.columns]).first()
    cuts = []
    for name, found in zip(numbers.columns, quantiles):
        if values[name] <= 1.2 * max_bins:
            few = sorted(r[0] for r in numbers.select(name).distinct().collect())
            found = [(a + b) / 2 for a, b in zip(few, few[1:])] if len(few) <= max_bins else found
        cuts.append(np.array(sorted(set(found))))
    if not first[1]:
        return Bins(cuts, [], [])
    counts = rows.select(F.posexplode("codes").alias("k", "slot")).where("slot is not null").groupBy("k", "slot").count().persist()
    sizes = counts.groupBy("k").agg(F.count(F.lit(1)).alias("slots"))
    least = rows.count() / _FREQUENT
    slots = {r.k: r.slots for r in sizes.collect()}
    frequent = counts.join(F.broadcast(sizes), "k").where((F.col("slots") <= _FEW_VALUES) | (F.col("count") >= least)).collect()
    counts.unpersist()
    by_category = [np.array(sorted(r.slot for r in frequent if r.k == k), np.int64) for k in range(first[1])]
    return Bins(cuts, by_category, [slots.get(k, 0) > len(s) for k, s in enumerate(by_category)])


def _narrow(values: np.ndarray) -> np.ndarray:
    """The same values in the smallest type that holds them: each round reads and stores all blocks."""
    most = values.max(initial=0)
    return values.astype(np.uint8 if most < 1 << 8 else np.uint16 if most < 1 << 16 else np.int32)


def _narrowed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stored blocks in small types. Files keep the large ones: their sizes set the order of blocks, which decides between equal splits."""
    for packed in (x for batch in batches for x in batch["block"]):
        b = Block(*pickle.loads(packed))
        small = b._replace(values=_narrow(b.values), place=_narrow(b.place if b.column >= 0 else b.place[:0]))
        yield pd.DataFrame({"block": [pickle.dumps(tuple(small), protocol=5)]})


def _pack(bins: Bins, counted: bool, column: int):
    """Pack sorted rows into blocks; a block ends where the rare value changes."""
    def block(rows: pd.DataFrame) -> pd.DataFrame:
        values = [np.searchsorted(c, rows[f"n{i}"].to_numpy(), side="left") for i, c in enumerate(bins.cuts)]
        for k, known in enumerate(bins.frequent):
            slot = rows[f"c{k}"].to_numpy()
            at = np.searchsorted(known, slot)
            common = np.append(known, -2)[at] == slot
            values.append(np.where(slot < 0, 0, np.where(common, at + 1, slot + len(known) + 2)))
        rare, place = np.unique(rows["rare"].to_numpy(), return_inverse=True)
        if column >= 0:
            rare = np.where(rare < 0, -1, rare + len(bins.frequent[column]) + 2)
        packed = Block(np.array(values, np.int32), np.where(rows["label"] > 0, 1, -1).astype(np.int8),
                       (rows["key"].to_numpy() & 0xFFFFFFFF).astype(np.uint32), counted, column, rare, place.astype(np.int32))
        return pd.DataFrame({"block": [pickle.dumps(tuple(packed), protocol=5)]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for rows in batches:
            held.append(rows)
            n += len(rows)
            if n >= _BLOCK_ROWS:
                rows = pd.concat(held, ignore_index=True)
                rare = rows["rare"].to_numpy()
                end = n if rare[-1] < 0 else int(np.searchsorted(rare, rare[-1]))
                if end:
                    yield block(rows.iloc[:end])
                held, n = [rows.iloc[end:]], n - end
        if n:
            yield block(pd.concat(held, ignore_index=True))
    return run


def _blocks(rows: DataFrame, bins: Bins, search: bool) -> DataFrame:
    """Stored blocks of ``rows``. To search splits, each category with rare values needs blocks of its own."""
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    codes = [F.coalesce(F.col("codes")[k], F.lit(-1)).alias(f"c{k}") for k in range(len(bins.frequent))]
    flat = rows.select("label", F.xxhash64(*rows.columns).alias("key"),
                       *[F.col("numbers")[i].alias(f"n{i}") for i in range(len(bins.cuts))], *codes)
    wide = [k for k, more in enumerate(bins.wide) if more] if search else []
    parts = []
    for i, k in enumerate(wide or [-1]):
        rare = F.lit(-1) if k < 0 else F.when(F.col(f"c{k}").isin(bins.frequent[k].tolist()), -1).otherwise(F.col(f"c{k}"))
        placed = flat.withColumn("rare", rare)
        task = F.when(F.col("rare") < 0, F.hash("key")).otherwise(F.hash("rare"))
        parts.append(placed.repartition(tasks, task).sortWithinPartitions("rare", "key").mapInPandas(_pack(bins, i == 0, k), "block binary"))
    return cut_lineage(reduce(DataFrame.union, parts)).mapInPandas(_narrowed, "block binary")


def _advance(trees: list[tuple[Tree, float]], depth: int, rate: float, salt: int):
    """Add the trees to the scores, and set the next tree's targets and rows."""
    def run(b: Block) -> Block:
        score = np.zeros(len(b.label)) if b.score is None else b.score.copy()
        for tree, weight in trees:
            score += weight * tree.value[tree.leaves(b.values, depth)]
        first = b.score is None and not trees
        target = b.label.astype(float) if first else 4.0 * b.label / (1.0 + np.exp(2.0 * b.label * score))
        used = _uniform(b.draw, salt) < rate if rate < 1 else np.ones(len(score), bool)
        return b._replace(score=score, target=target.astype(np.float32), used=used)
    return run


def _totals(b: Block) -> np.ndarray:
    """Rows and sum of targets of the next tree."""
    return np.array([b.used.sum(), b.target[b.used].sum(dtype=float)]) if b.counted else np.zeros(2)


def _losses(trees: list[tuple[Tree, float]], depth: int, known: int):
    """Rows, and the sum of their log-loss after each round that follows the ``known`` ones."""
    def run(b: Block) -> np.ndarray:
        score, found = np.zeros(len(b.label)), [len(b.label)]
        for i, (tree, weight) in enumerate(trees):
            score += weight * tree.value[tree.leaves(b.values, depth)]
            if i >= known:
                found.append(np.logaddexp(0, -2.0 * b.label * score).sum())
        return np.array(found, float)
    return run


def _gain(n, s, n_right, s_right, least: int):
    """Fall of the squared error if rows with these counts and sums go right; none if a side has too few rows."""
    n_left = n - n_right
    fits = (n_right >= least) & (n_left >= least)
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(fits, s_right ** 2 / n_right + (s - s_right) ** 2 / n_left - s ** 2 / n, -np.inf)


class Level(NamedTuple):
    """The open nodes of a level: their numbers, rows and sums of targets, a salt for the features each may use, and how ties end."""

    nodes: np.ndarray
    n: np.ndarray
    s: np.ndarray
    salt: int
    by_slot: bool

    def allowed(self, slots: np.ndarray, node: np.ndarray, share: float) -> np.ndarray:
        return _uniform(slots * 1024 + node, self.salt) < share if share < 1 else np.ones(np.broadcast(slots, node).shape, bool)


def _search(tree: Tree, depth: int, level: Level, bins: Bins, share: float, least: int):
    """Counts and sums by open node and bin of a task's blocks, and each node's best split on a rare value."""
    m, sizes = len(level.nodes), bins.sizes()
    opened = np.full(len(tree.left), m, np.int32)
    opened[level.nodes] = np.arange(m)

    def run(blocks: Iterator[Block]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        table = [np.zeros((2, (m + 1) * size)) for size in sizes]
        best = np.tile([-np.inf, 0, 0, 0, 0], (m, 1))  # Gain, column, code, rows and sum of each node.
        for b in blocks:
            node = np.where(b.used, opened[tree.leaves(b.values, depth)], m)
            target = b.target.astype(float)
            if b.counted:
                for values, size, cells in zip(b.values, sizes, table):
                    key = node * size + np.minimum(values.astype(np.intp), size - 1)
                    cells[0] += np.bincount(key, minlength=cells.shape[1])
                    cells[1] += np.bincount(key, target, cells.shape[1])
            if b.column >= 0 and b.rare[-1] >= 0:
                key, width = node * len(b.rare) + b.place, len(b.rare)
                n, s = np.bincount(key, minlength=m * width)[:m * width], np.bincount(key, target, m * width)
                at = np.flatnonzero(n >= least)
                of, code = at // width, b.rare[at % width]
                gain = _gain(level.n[of], level.s[of], n[at], s[at], least)
                slot = code - len(bins.frequent[b.column]) - 2
                gain[(code < 0) | ~level.allowed(slot, of, share)] = -np.inf
                order = np.lexsort((-code, gain, of))
                last = order[np.flatnonzero(np.diff(of[order], append=m))]
                mine = np.tile([-np.inf, 0, 0, 0, 0], (m, 1))
                mine[of[last]] = np.column_stack([gain[last], np.full(len(last), b.column), code[last], n[at][last], s[at][last]])
                best = _better(best, mine, level.by_slot)
        yield table, best
    return run


def _better(one: np.ndarray, other: np.ndarray, by_slot: bool) -> np.ndarray:
    """The better split on a rare value for each node. Of equal ones the first, or the one on the lowest slot."""
    ahead = other[:, 0] > one[:, 0]
    if by_slot:
        lower = (other[:, 1] < one[:, 1]) | ((other[:, 1] == one[:, 1]) & (other[:, 2] < one[:, 2]))
        ahead |= (other[:, 0] == one[:, 0]) & lower
    return np.where(ahead[:, None], other, one)


def _merge(by_slot: bool):
    return lambda one, other: ([a + b for a, b in zip(one[0], other[0])], _better(one[1], other[1], by_slot))


def _best_splits(level: Level, found, bins: Bins, share: float, least: int) -> np.ndarray:
    """Gain, column, low, high, rows and sum of the right side for the best split of every open node."""
    table, rare = found
    m, numbers = len(level.nodes), len(bins.cuts)
    category = numbers + rare[:, 1]
    best = np.column_stack([rare[:, 0], category, rare[:, 2] - 1, rare[:, 2], rare[:, 3], rare[:, 4]])
    for j, (size, cells) in enumerate(zip(bins.sizes(), table)):
        n, s = cells.reshape(2, m + 1, size)[:, :m]
        if j < numbers:
            n, s = (x[:, ::-1].cumsum(1)[:, ::-1][:, 1:] for x in (n, s))
            slots, low = np.full(size - 1, j), np.arange(size - 1)
            high = np.full(size - 1, _END)
        else:
            n, s = n[:, 1:-1], s[:, 1:-1]
            slots, low, high = bins.frequent[j - numbers], np.arange(size - 2), np.arange(1, size - 1)
        if not len(slots):
            continue
        gain = _gain(level.n[:, None], level.s[:, None], n, s, least)
        gain[~level.allowed(slots[None], np.arange(m)[:, None], share)] = -np.inf
        at, row = gain.argmax(1), np.arange(m)
        mine = np.column_stack([gain[row, at], np.full(m, j), low[at], high[at], n[row, at], s[row, at]])
        best = np.where(mine[:, :1] > best[:, :1], mine, best)
    return best


def _grow(blocks: RDD, n: float, s: float, bins: Bins, depth: int, share: float, least: int, salt: int,
          by_slot: bool) -> tuple[Tree, list[tuple]]:
    """One regression tree, level by level, and its nodes as MLlib saves them."""
    nodes = [[0, _END, _END, 0, n, s, -1.0]]  # Column, low, high, left child, rows, sum, gain.

    def tree() -> Tree:
        column, low, high, left, rows, sums, _ = zip(*nodes)
        return Tree(*(np.array(x, np.int32) for x in (column, low, high, left)), np.array(sums) / np.maximum(rows, 1))

    opened = [0]
    for reached in range(depth):
        opened = [i for i in opened if nodes[i][4] >= 2 * least]
        if not opened:
            break
        level = Level(np.array(opened), *(np.array([nodes[i][c] for i in opened]) for c in (4, 5)), salt * 64 + reached, by_slot)
        found = blocks.mapPartitions(_search(tree(), reached, level, bins, share, least)).reduce(_merge(by_slot))
        following = []
        for i, (gain, column, low, high, n_right, s_right) in zip(opened, _best_splits(level, found, bins, share, least)):
            rows, sums = nodes[i][4:6]
            if gain <= 1e-12 * rows:
                continue
            left = len(nodes)
            nodes[i][:4], nodes[i][6] = [int(column), int(low), int(high), left], gain / rows
            nodes += [[0, _END, _END, left, rows - n_right, sums - s_right, -1.0], [0, _END, _END, left + 1, n_right, s_right, -1.0]]
            following += [left, left + 1]
        opened = following
    saved = []
    for i, (column, low, high, left, rows, sums, gain) in enumerate(nodes):
        split, children = (-1, [], -1), (-1, -1)
        if left != i:
            children = (left, left + 1)
            if column < len(bins.cuts):
                split = (column, [float(bins.cuts[column][low])], -1)
            else:
                known = bins.frequent[column - len(bins.cuts)]
                split = (int(known[high - 1]) if high <= len(known) else high - len(known) - 2, [0.5], -1)
        # MLlib also saves the squared error of a node, which nothing reads from a fitted model.
        saved.append((i, float(sums / max(rows, 1)), -1.0, [float(rows), float(sums), float("nan")], int(rows), float(gain), *children, split))
    return tree(), saved


def save_trees(learner: GBTClassifier | RandomForestClassifier, number: Param, nodes: DataFrame, weights: list[float], width: int,
               path: str) -> None:
    """Save tree ``nodes`` as an MLlib model. All but the trees comes from a model with one tree, fitted on two rows.

    ``number`` is the learner's parameter for the number of trees.
    """
    spark = nodes.sparkSession
    two = spark.createDataFrame([(0.0, Vectors.dense([0.0])), (1.0, Vectors.dense([1.0]))], ["label", "features"])
    small = new_table_path(spark)
    learner.copy({number: 1, learner.featuresCol: "features", learner.labelCol: "label"}).fit(two).write().save(small)
    about = json.loads(spark.read.text(f"{small}/metadata").first()[0])
    about["numTrees"] = about["paramMap"][number.name] = len(weights)
    about["numFeatures"] = width
    about["paramMap"]["featuresCol"] = learner.getFeaturesCol()
    one = spark.read.parquet(f"{small}/treesMetadata")
    about_tree = one.first()[1]
    spark.createDataFrame([(i, about_tree, w) for i, w in enumerate(weights)], one.schema).coalesce(1).write.parquet(f"{path}/treesMetadata")
    nodes.write.parquet(f"{path}/data")
    spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(f"{path}/metadata")


def fit_boosted(learner: GBTClassifier, train: DataFrame, width: int, path: str, valid: DataFrame | None = None,
                patience: int | None = None, by_slot: bool = True) -> list[float]:
    """Fit with the settings of ``learner``, and save the model with its ``width`` feature slots to the new folder ``path``.

    Rows have ``label``, ``numbers`` (the values of the first slots) and ``codes`` (for each category the slot of its
    value, or NULL). Returns the log-loss on ``valid`` after each round. Fitting ends when it has been at least ``patience``
    rounds since the lowest, which is looked up every few rounds, so a few more trees may follow. Of equally good splits on rare
    values the one on the lowest slot is taken; without ``by_slot`` the first in stored order, as in all models saved so far.
    """
    spark, depth, rate = train.sparkSession, learner.getMaxDepth(), learner.getSubsamplingRate()
    strategy, least, seed = learner.getFeatureSubsetStrategy(), learner.getMinInstancesPerNode(), learner.getSeed()
    share = 1.0 if strategy in ("all", "auto") else float(strategy)
    bins = fit_bins(train, learner.getMaxBins())

    def stored(rows: DataFrame, search: bool) -> RDD:
        return _blocks(rows, bins, search).rdd.map(lambda r: Block(*pickle.loads(r.block)))

    start, now, trees, saved, losses = stored(train, True), None, [], [], []
    tested = None if valid is None else stored(valid, False).persist(StorageLevel.MEMORY_AND_DISK)
    for done in range(learner.getMaxIter()):
        fresh = done % _FRESH_START == 0
        step = _advance(trees if fresh else trees[-1:], depth, rate, seed * 1000 + done)
        ahead = (start if fresh else now).map(step).persist(StorageLevel.MEMORY_AND_DISK)
        n, s = ahead.map(_totals).fold(np.zeros(2), np.add)
        if now is not None:
            now.unpersist()
        now = ahead
        tree, nodes = _grow(now, n, s, bins, depth, share, least, seed * 1000 + done, by_slot)
        trees.append((tree, 1.0 if done == 0 else learner.getStepSize()))
        saved.append(nodes)
        if tested is not None and (len(trees) % _TEST_ROUNDS == 0 or len(trees) == learner.getMaxIter()):
            found = tested.map(_losses(trees, depth, len(losses))).fold(np.zeros(1 + len(trees) - len(losses)), np.add)
            losses += (found[1:] / max(found[0], 1)).tolist()
            if patience is not None and any(i - int(np.argmin(losses[:i + 1])) >= patience for i in range(len(losses))):
                break
    for blocks in (now, tested):
        if blocks is not None:
            blocks.unpersist()
    nodes = spark.createDataFrame([(i, node) for i, tree in enumerate(saved) for node in tree], _NODES).coalesce(1)
    save_trees(learner, learner.maxIter, nodes, [weight for _, weight in trees], width, path)
    return losses
