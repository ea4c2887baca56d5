"""Even shards that keep linked documents together, by balanced label propagation.

Linked documents start evenly dealt over the shards. In every round each one
asks to move to the shard that holds most of its neighbours. A shard takes in as
many as it has room for plus as many as it sends back the same way, those that
gain most first, so no shard ever exceeds its quota. When nothing moves any
more, documents without links fill the shards up to exactly even counts.

Documents are linked through shared keys, never as pairs: neighbours are counted
per key and shard, so a key that a third of all documents share costs no more
than its rows.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from ..sources.tables import read_table
from .ranks import numbered


def quotas(rows: int, shards: int) -> list[int]:
    """Documents that each shard takes; at most one apart."""
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def _requests(links: DataFrame, placed: DataFrame, closed: list[int]) -> DataFrame:
    """(id, shard, target, gain) of documents that would rather be in another shard."""
    here = links.join(placed, "id")
    tallies = here.groupBy("key", "shard").agg(F.count(F.lit(1)).alias("n")).withColumnRenamed("shard", "at")
    pulls = here.join(tallies, "key").groupBy("id", "shard", "at").agg(F.sum("n").alias("n"), F.min("key").alias("key"))
    open_ = ~F.col("at").isin(closed)
    # Members of a group break ties alike, for shards with room, so that two halves don't swap places for ever.
    choice = F.struct("n", open_.alias("open"), F.xxhash64("key", "at").alias("tie"), "at")
    best = F.max(F.when((F.col("at") == F.col("shard")) | open_, choice)).alias("best")
    own = F.max(F.when(F.col("at") == F.col("shard"), F.col("n"))).alias("own")
    wants = pulls.groupBy("id", "shard").agg(best, own)
    return wants.where("best.at <> shard").select("id", "shard", F.col("best.at").alias("target"), (F.col("best.n") - F.col("own")).alias("gain"))


def _admitted(flows: Counter, loads: Counter, quota: list[int]) -> dict[tuple[int, int], int]:
    """Moves allowed for each pair of shards: what comes back the same way, then what there is room for."""
    allowed = {pair: min(n, flows[pair[::-1]]) for pair, n in flows.items()}
    for (source, target), wanted in sorted(flows.items()):
        more = min(wanted - allowed[source, target], quota[target] - loads[target])
        allowed[source, target] += more
        loads[target] += more
    return allowed


def balanced_shards(documents: DataFrame, links: DataFrame, shards: int, rounds: int = 20) -> DataFrame:
    """(id, shard) of every document, counts at most one apart.

    ``documents`` holds distinct ``id`` values and ``links`` rows of (id, key):
    documents with a key in common are linked. Counts are even after any number
    of ``rounds``; more of them only bring more neighbours together.
    """
    quota = quotas(documents.count(), shards)
    shared = links.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    links = stored(links.join(shared, "key"), "shard-links")
    linked = stored(links.select("id").distinct().withColumn("all", F.lit(0)), "shard-linked")
    placed = stored(numbered(linked, "all", "id", "at").select("id", (F.col("at") % shards).cast("int").alias("shard")), "shard-round")

    closed: list[int] = []
    for _ in range(rounds):
        loads = Counter({r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()})
        asked = stored(_requests(links, placed, closed), "shard-requests")
        flows = Counter({(r["shard"], r["target"]): r["count"] for r in asked.groupBy("shard", "target").count().collect()})
        allowed = _admitted(flows, loads, quota)
        if not any(allowed.values()):
            full = [s for s in range(shards) if loads[s] >= quota[s]]
            if full == closed or not flows:
                break
            closed = full  # Look for the best shard that still has room.
            continue
        pair = F.col("shard") * shards + F.col("target")
        ranked = numbered(asked.withColumn("pair", pair), "pair", "id", "rank", -F.col("gain"))
        bound = F.create_map(*[F.lit(v) for (a, b), n in allowed.items() for v in (a * shards + b, n)])
        moves = ranked.where(F.col("rank") < bound[F.col("pair")]).select("id", "target")
        placed = stored(placed.join(moves, "id", "left").select("id", F.coalesce("target", "shard").alias("shard")), "shard-round")

    loads = Counter({r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()})
    room = [quota[s] - loads[s] for s in range(shards)]
    free = stored(documents.select("id").join(placed, "id", "left_anti").withColumn("all", F.lit(0)), "shard-free")
    ends = [sum(room[: s + 1]) for s in range(shards - 1)]
    shard = sum([F.when(F.col("at") >= end, 1).otherwise(0) for end in ends], F.lit(0))
    return placed.unionByName(numbered(free, "all", "id", "at").select("id", shard.cast("int").alias("shard")))


# Stands for a missing id inside the joins, where null would match nothing.
NO_ID = -(1 << 63)


def text_shards(documents: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) of every document, linked by equal texts.

    ``size`` is the text's UTF-8 bytes plus one. ``slot`` numbers the documents of
    a shard from 0 without gaps. Null texts have size 1, no checksum and no links;
    rows that repeat an id count once.
    """
    data: Column = F.col(text_col).cast("binary")
    slim = documents.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
        (F.coalesce(F.octet_length(data), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.sha2(data, 256).alias("key"),
    )
    slim = stored(slim.groupBy("id").agg(F.min(F.struct("size", "text_crc32", "key")).alias("d")).select("id", "d.*"), "shard-documents")
    links = slim.where(F.col("key").isNotNull()).select("id", "key")
    placed = stored(balanced_shards(slim, links, shards), "shard-placed")
    slots = numbered(placed, "shard", "id", "slot").join(slim, "id")
    return slots.select(F.nullif("id", F.lit(NO_ID)).alias(id_col), "size", "text_crc32", "shard", "slot")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents dealt over eight shards with equal counts, copies of a text together."""
    placed = text_shards(read_table(spark, tables_dir, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )
