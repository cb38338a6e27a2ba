"""Graph iterations expressed as DataFrame joins.

Both algorithms run a driver loop of distributed steps. Each step's result is
written as a Parquet table under the session's ``spark.checkpoint.dir`` and
read back, so lineage stays short, a lost executor only recomputes one step,
and each step is computed once (an eager ``checkpoint()`` would compute it
twice: once to count, once to write). Only a few numbers per step reach the
driver.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.workspace import run_folder

ROOT, OK, BROKEN, CYCLE = "root", "ok", "broken", "cycle"


class _Steps:
    """Numbered step tables under one run folder."""

    def __init__(self, spark, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self.counter = itertools.count()

    def cut(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/step-{next(self.counter):05d}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def resolve_roots(links: DataFrame, id_col: str = "id", parent_col: str = "parent") -> DataFrame:
    """Follow parent links from every node to the root of its chain.

    ``links`` has one row per node with its parent (NULL for none). Returns
    id, root_id, depth, status: 'root' (no parent), 'ok' (root reached),
    'broken' (the chain reaches an id that is not a node) or 'cycle' (the
    chain returns to a node already visited); root_id and depth are NULL for
    the last two.

    Pointer jumping: every pending node points some distance ahead along its
    chain; each round it either finds a resolved node there (and takes its
    answer) or jumps to where that node points, doubling the distance. A
    chain of length d resolves in about log2(d) rounds. While finite chains
    remain, every round resolves at least one node (the last pending node of
    each chain), so a round that resolves nothing leaves only nodes that lead
    into a cycle."""
    steps = _Steps(links.sparkSession, "resolve_roots")
    nodes = links.select(F.col(id_col).alias("id"), F.col(parent_col).alias("ptr"))
    known = nodes.select(F.col("id").alias("ptr"), F.lit(True).alias("_known"))
    start = steps.cut(nodes.join(known, "ptr", "left"))
    is_terminal = F.col("ptr").isNull() | F.col("_known").isNull()
    resolved = start.where(is_terminal).select(
        "id",
        F.when(F.col("ptr").isNull(), F.col("id")).alias("root_id"),
        F.when(F.col("ptr").isNull(), F.lit(0)).alias("depth"),
        F.when(F.col("ptr").isNull(), F.lit(ROOT)).otherwise(F.lit(BROKEN)).alias("status"),
    )
    pending = start.where(~is_terminal).select("id", "ptr", F.lit(1).alias("dist"))
    parts = [resolved]
    held = []
    for round_no in itertools.count(1):
        state = resolved.select(
            "id", "root_id", "depth", "status", F.lit(None).cast("bigint").alias("ptr"), F.lit(None).cast("int").alias("dist")
        ).unionByName(
            pending.select(
                "id", F.lit(None).cast("bigint").alias("root_id"), F.lit(None).cast("int").alias("depth"),
                F.lit(None).cast("string").alias("status"), "ptr", "dist",
            )
        )
        step = pending.alias("u").join(state.alias("s"), F.col("u.ptr") == F.col("s.id")).select(
            F.col("u.id").alias("id"), F.col("u.dist").alias("dist"), F.col("s.status").alias("s_status"),
            F.col("s.root_id").alias("s_root"), F.col("s.depth").alias("s_depth"), F.col("s.ptr").alias("s_ptr"),
            F.col("s.dist").alias("s_dist"),
        )
        # Persist each round and write a table every third round: the plan
        # stays a few rounds deep and each round is computed once.
        if round_no % 3 == 0:
            step = steps.cut(step)
        else:
            step = step.persist()
            held.append(step)
        counts = {r[0]: r[1] for r in step.groupBy(F.col("s_status").isNull()).count().collect()}
        if counts.get(False, 0) == 0:
            if counts.get(True, 0):
                parts.append(
                    pending.select(
                        "id", F.lit(None).cast("bigint").alias("root_id"), F.lit(None).cast("int").alias("depth"),
                        F.lit(CYCLE).alias("status"),
                    )
                )
            break
        reached = F.col("s_status").isin(ROOT, OK)
        newly = step.where(F.col("s_status").isNotNull()).select(
            "id",
            F.when(reached, F.col("s_root")).alias("root_id"),
            F.when(reached, F.col("dist") + F.col("s_depth")).alias("depth"),
            F.when(reached, F.lit(OK)).otherwise(F.col("s_status")).alias("status"),
        )
        parts.append(newly)
        resolved = resolved.unionByName(newly)
        pending = step.where(F.col("s_status").isNull()).select(
            "id", F.col("s_ptr").alias("ptr"), (F.col("dist") + F.col("s_dist")).alias("dist")
        )
        if counts.get(True, 0) == 0:
            break
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    result = steps.cut(out.select("id", "root_id", F.col("depth").cast("int"), "status"))
    for df in held:
        df.unpersist()
    return result


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 300,
    checkpoint_every: int = 5,
) -> DataFrame:
    """PageRank over weighted edges (repeated edges add weight).

    Each node passes ``damping`` of its rank along its out-edges in
    proportion to weight; nodes without out-edges spread theirs evenly over
    all nodes; every node also gets ``(1 - damping) / N``. Iterates until the
    L1 change of the rank vector is below ``tol``, and fails if that takes more
    than ``max_iter`` iterations. Returns node, rank.

    Edges are aggregated once and kept where their source's rank is kept, so an
    iteration shuffles only what nodes pass on, already summed per task. A
    single-row aggregate (change and dangling mass) returns to the driver."""
    spark = edges.sparkSession
    steps = _Steps(spark, "pagerank")
    weighted = edges.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(F.count(F.lit(1)).alias("w"))
    out_w = weighted.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = steps.cut(weighted.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("share")))
    # as many partitions as joins and aggregates use: then Spark needs no other shuffle for them
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    nodes = steps.cut(
        links.select(F.col("src").alias("node")).union(links.select(F.col("dst").alias("node"))).distinct()
        .join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node", "left")
        .select("node", F.col("dangling").isNull().alias("dangling"))
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node BIGINT, rank DOUBLE")
    placed = links.repartition(parts, "src").persist()
    current = nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank")).repartition(parts, "node").persist()
    dangling_mass = current.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for i in range(1, max_iter + 1):
        contrib = placed.join(current.select(F.col("node").alias("src"), "rank"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.sum(F.col("share") * F.col("rank")).alias("c"))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = current.join(contrib, "node", "left").select(
            "node", "dangling", (F.lit(base) + damping * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank"), F.col("rank").alias("old")
        )
        # the plan grows by one step per iteration and is cut by checkpoints
        new = (steps.cut(new).repartition(parts, "node") if i % checkpoint_every == 0 else new).persist()
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("dmass"),
        ).first()
        current.unpersist()
        current = new
        dangling_mass = stats["dmass"]
        if stats["delta"] < tol:
            placed.unpersist()
            return current.select("node", "rank")
    raise RuntimeError(f"the ranks still changed by {stats['delta']} after {max_iter} iterations")
