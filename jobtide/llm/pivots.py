"""Near-duplicate vectors through a pivot-permutation index.

Every vector is described by its nearest reference vectors (pivots) in order of
closeness. Similar vectors see nearly the same pivots, so candidates are read
from inverted lists: a list holds the vectors of one label that share two given
pivots among their nearest ones. Candidates are then compared by cosine in
double precision.

Equal vectors are compared once, whatever the number of copies. A long list is
cut into tiles and compared tile against tile, so no task holds a whole list and
pairs are never written out: each tile returns link counts and which members
hang together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import linked_components
from ..session import stored
from ..sources.tables import read_table

# Reference vectors.
PIVOTS = 128
# Vectors looked at for each pivot; the only sample that the index is fitted on.
SAMPLED = 16
# Least angle between pivots, in angles at which vectors still link.
APART = 3
# Nearest pivots that describe a vector.
NEAREST = 4
# Most members of a tile.
TILE = 256
# Rows that one call of the comparing function gets on average.
ROWS_PER_CALL = 4096


def _usable(vector: Column) -> Column:
    """True for vectors with a direction: not null, only finite components, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_pivots(classes: DataFrame, count: int, threshold: float) -> dict[int, np.ndarray]:
    """``count`` unit rows for each length of vectors, which lie well apart.

    They are taken from vectors picked by a hash of their id, leaving out any that
    is close to one already taken: several pivots inside one family would be
    almost equally near to all its members, which would then see different ones.
    Where too few vectors lie apart, random directions fill up.
    """
    ranked = classes.select(F.size("vector").alias("dims"), "vector", F.xxhash64("rep").alias("pick"))
    lengths = [r["dims"] for r in ranked.select("dims").distinct().collect()]
    apart = math.cos(min(APART * math.acos(min(threshold, 1.0)), math.pi / 3))
    pivots = {}
    for dims in lengths:
        picked = _unit(np.array([r["vector"] for r in ranked.where(F.col("dims") == dims).orderBy("pick").limit(SAMPLED * count).collect()]))
        taken = np.empty((0, dims))
        for row in picked:
            if len(taken) < count and (taken @ row < apart).all():
                taken = np.vstack([taken, row])
        random = np.random.default_rng(dims).normal(size=(count - len(taken), dims))
        pivots[dims] = np.vstack([taken, _unit(random)]) if len(random) else taken
    return pivots


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = np.asarray(rows, np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _describe(classes: DataFrame, pivots: dict[int, np.ndarray], nearest: int) -> DataFrame:
    """Adds ``seen``: the numbers of the nearest pivots, closest first."""

    def order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = pd.Series([None] * len(batch), index=batch.index, dtype=object)
            for dims, rows in batch.groupby(batch["vector"].map(len)):
                closeness = _unit(np.stack(rows["vector"].to_list())) @ pivots[dims].T
                best = np.argsort(-closeness, axis=1, kind="stable")[:, :nearest].astype(np.int32)
                seen[rows.index] = list(best)
            yield batch.assign(seen=seen)

    return classes.mapInPandas(order, "label string, rep long, copies long, vector array<float>, seen array<int>")


def _settle(linked: np.ndarray) -> np.ndarray:
    """Position of the first member that each member hangs together with."""
    roots = np.arange(len(linked))
    while True:
        lower = np.where(linked, roots[None, :], len(linked)).min(axis=1)
        lower = np.minimum(lower, roots)
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def _compare(first: int, second: int, rows: pd.DataFrame, within: bool, threshold: float) -> pd.DataFrame | None:
    """Links of one tile pair of the list of pivots ``first`` and ``second``."""
    unit = _unit(np.stack(rows["vector"].to_list()))
    linked = unit @ unit.T >= threshold
    # A pair may share several lists; it counts in that of its two smallest shared pivots.
    earlier = np.zeros((len(rows), second + 1))
    for at, seen in enumerate(rows["seen"]):
        earlier[at, [p for p in seen if p < second and p != first]] = 1
    linked &= earlier @ earlier.T == 0
    np.fill_diagonal(linked, False)
    if not within:
        linked &= rows["tile"].to_numpy()[:, None] != rows["tile"].to_numpy()[None, :]
    if not linked.any():
        return None
    rep = rows["rep"].to_numpy()
    found = pd.DataFrame({"rep": rep, "links": linked @ rows["copies"].to_numpy(), "hub": rep[_settle(linked)]})
    return found[linked.any(axis=1)]


def _links(described: DataFrame, threshold: float, tile: int) -> DataFrame:
    """(rep, links, hub) for each class and tile pair in which it has links."""
    pairs = F.array(*[F.array_sort(F.array(F.get("seen", F.lit(i)), F.get("seen", F.lit(j)))) for i, j in combinations(range(NEAREST), 2)])
    lists = described.withColumn("pivots", F.explode(F.filter(pairs, lambda p: p[1].isNotNull())))
    key = ["label", "dims", "pivots"]
    lists = lists.withColumn("dims", F.size("vector"))
    sizes = lists.groupBy(key).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    tiles = F.ceil(F.col("members") / F.lit(tile)).cast("int")
    member = lists.join(sizes, key).withColumn("tiles", tiles).withColumn("tile", F.pmod(F.xxhash64("rep"), F.col("tiles")).cast("int"))
    # A tile meets itself and every other tile of its list.
    met = member.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    met = met.select(
        *key, "rep", "copies", "vector", "seen", "tile",
        F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
    )
    met = stored(met, "pivot-lists")
    calls = max(1, met.count() // ROWS_PER_CALL)

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.assign(first=batch["pivots"].str[0], second=batch["pivots"].str[1])
        found = [
            _compare(at[2], at[3], rows, at[4] == at[5], threshold)
            for at, rows in batch.groupby(["label", "dims", "first", "second", "low", "high"], sort=False)
            if len(rows) > 1
        ]
        found = [f for f in found if f is not None]
        return pd.concat(found) if found else pd.DataFrame({"rep": [], "links": [], "hub": []}, dtype="int64")

    dealt = F.pmod(F.xxhash64(*key, "low", "high"), F.lit(calls)).alias("call")
    return met.groupBy(dealt).applyInPandas(compare, "rep long, links long, hub long")


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    pivots: int = PIVOTS,
    tile: int = TILE,
) -> DataFrame:
    """(id, n_links, component_id) of every row.

    Rows link when their labels are equal and not null and the cosine of their
    vectors is at least ``threshold``. ``n_links`` counts the other rows linked
    directly, copies included; ``component_id`` is the smallest id reachable.
    Null, empty and zero vectors and those with null or non-finite components
    link with nothing, nor do vectors of different lengths.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<float>").alias("vector"))
    rows = rows.withColumn("usable", _usable(F.col("vector")) & F.col("label").isNotNull())
    # Two differently seeded hashes stand for the vector, so copies meet without moving it.
    rows = rows.withColumn("same", F.when(F.col("usable"), F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b"))))
    usable = rows.where("usable")
    classes = stored(
        usable.groupBy("label", "same").agg(F.min(F.struct("id", "vector")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("label", F.col("first.id").alias("rep"), "copies", F.col("first.vector").alias("vector"), "same"),
        "vector-classes",
    )
    described = _describe(classes.drop("same"), fit_pivots(classes, pivots, threshold), NEAREST)
    found = stored(_links(described, threshold, tile), "vector-links")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    components = linked_components(found.select("rep", "hub").where("rep <> hub").distinct(), "hub", "rep")
    joined = classes.select("label", "same", "rep", "copies").join(links, "rep", "left").join(
        components.withColumnRenamed("item", "rep"), "rep", "left"
    ).select(
        "label", "same",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"),
    )
    own = rows.drop("vector").join(joined, ["label", "same"], "left")
    return own.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding: same label and a cosine of 0.98 or more."""
    found = near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), threshold=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
