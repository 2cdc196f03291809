"""Euclidean similarity joins: random-projection LSH and an exact grid join.

``lsh_hash`` and ``approx_similarity_join`` use Spark ML's bucketed random projection
LSH: rows are joined only when they share a bucket in some hash table, and every
returned pair carries its exact distance, so precision is 1 while recall depends on the
bucket length and the number of tables.

``radius_pairs`` is exact: with grid cells of side ``r``, any two points closer than
``r`` lie in the same or adjacent cells, so each point is matched against the 9 cells
around it with an equi-join on cell coordinates. Repeated identical points make their
pairs inherently quadratic; a hot cell is split by adaptive skew handling.

``radius_links`` tells the same links by row: how many each row has and which rows they
connect. Pairs are counted in the tasks that find them, so what is shuffled and written
grows with the rows and not with the pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import BucketedRandomProjectionLSH
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.operators.model import assemble


def scaled(df: DataFrame, cols: Sequence[str], scales: Sequence[float] | None) -> DataFrame:
    """Divide each feature column by its constant (no scaling when ``scales`` is None)."""
    if scales is None:
        return df
    for c, s in zip(cols, scales):
        df = df.withColumn(c, F.col(c) / F.lit(float(s)))
    return df


def _lsh(cols: Sequence[str], bucket_length: float, num_tables: int, seed: int) -> BucketedRandomProjectionLSH:
    return BucketedRandomProjectionLSH(inputCol="features", outputCol="hashes", bucketLength=bucket_length,
                                       numHashTables=num_tables, seed=seed)


def lsh_hash(df: DataFrame, cols: Sequence[str], key: str = "quote_id", bucket_length: float = 1.0,
             num_tables: int = 1, seed: int = 42) -> DataFrame:
    """Bucket ids ``floor(x . v_j / bucket_length)`` of each row, one per hash table ``j``."""
    vec = assemble(df.select(key, *cols), cols)
    model = _lsh(cols, bucket_length, num_tables, seed).fit(vec)
    out = model.transform(vec)
    hashes = F.transform("hashes", lambda h: vector_to_array(h)[0])
    return out.select(key, *cols, hashes.alias("hashes"))


def _distance(cols: Sequence[str], a: str, b: str) -> Column:
    total = None
    for c in cols:
        d = F.col(f"{a}.{c}") - F.col(f"{b}.{c}")
        total = d * d if total is None else total + d * d
    return F.sqrt(total)


def approx_similarity_join(df: DataFrame, cols: Sequence[str], key: str = "quote_id", threshold: float = 0.5,
                           bucket_length: float = 1.0, num_tables: int = 1, seed: int = 42,
                           pairs: str = "all", right: DataFrame | None = None) -> DataFrame:
    """Approximate join: rows closer than ``threshold`` that share an LSH bucket.

    Joins ``df`` with ``right``, or with itself.

    ``pairs="all"`` returns ordered pairs, both orientations and self pairs included;
    ``pairs="unique"`` returns each pair of different rows once, ``key_a < key_b``.
    Distances are exact Euclidean distances over ``cols``.
    """
    vec = assemble(df.select(key, *cols), cols)
    model = _lsh(cols, bucket_length, num_tables, seed).fit(vec)
    hashed = model.transform(vec)
    other = hashed if right is None else model.transform(assemble(right.select(key, *cols), cols))
    joined = model.approxSimilarityJoin(hashed, other, threshold, distCol="_dist")
    out = joined.select(F.col(f"datasetA.{key}").alias(f"{key}_a"), F.col(f"datasetB.{key}").alias(f"{key}_b"),
                        _distance(cols, "datasetA", "datasetB").alias("distance"))
    out = out.where(F.col("distance") < F.lit(threshold))
    if right is None and pairs == "unique":
        out = out.where(F.col(f"{key}_a") < F.col(f"{key}_b"))
    return out


def radius_pairs(df: DataFrame, cols: Sequence[str], key: str = "quote_id", radius: float = 0.5,
                 pairs: str = "unique", right: DataFrame | None = None) -> DataFrame:
    """Exact pairs of rows closer than ``radius`` (strict) over two feature columns.

    With ``right``, pairs every row of ``df`` with the close rows of that table; else the
    rows of ``df`` with each other. ``pairs="unique"`` gives each pair of different rows once (``key_a < key_b``);
    ``pairs="all"`` gives ordered pairs including self pairs.
    """
    if len(cols) != 2:
        raise ValueError("the grid join works on two feature columns")
    x, y = cols

    def in_cells(of: DataFrame) -> DataFrame:
        return of.select(key, x, y, F.floor(F.col(x) / radius).alias("_cx"), F.floor(F.col(y) / radius).alias("_cy"))
    cells = in_cells(df)
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    probe = cells.select(F.col(key).alias("_ka"), F.col(x).alias("_xa"), F.col(y).alias("_ya"),
                         F.explode(offsets).alias("_o"), "_cx", "_cy")
    probe = probe.select("_ka", "_xa", "_ya", (F.col("_cx") + F.col("_o.dx")).alias("_cx"),
                         (F.col("_cy") + F.col("_o.dy")).alias("_cy"))
    build = (cells if right is None else in_cells(right)).select(F.col(key).alias("_kb"), F.col(x).alias("_xb"), F.col(y).alias("_yb"), "_cx", "_cy")
    joined = probe.join(build, on=["_cx", "_cy"])
    if right is None and pairs == "unique":
        joined = joined.where(F.col("_ka") < F.col("_kb"))
    dist = F.sqrt(F.pow(F.col("_xa") - F.col("_xb"), 2) + F.pow(F.col("_ya") - F.col("_yb"), 2))
    return (joined.select(F.col("_ka").alias(f"{key}_a"), F.col("_kb").alias(f"{key}_b"), dist.alias("distance"))
            .where(F.col("distance") < F.lit(radius)))


def radius_links(df: DataFrame, cols: Sequence[str], key: str = "quote_id", radius: float = 0.5) -> DataFrame:
    """``key, n_links, component_id`` for every row of ``df`` without nulls in ``cols``.

    ``n_links`` is the number of other rows closer than ``radius`` (strict), and
    ``component_id`` the smallest key reachable over such links, the row's own included.
    Equal points are joined once. Points in one part, a square whose diagonal is shorter
    than ``radius``, are all linked, so components follow from links between parts.
    """
    # Only this function needs the text subpackage, which may be left out.
    from tickflow.llm.components import connected_components
    from tickflow.llm.groups import saved

    x, y = cols
    points = (df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(x, y)
              .agg(F.count(F.lit(1)).alias("size"), F.min(key).alias("first"))
              .withColumns({"px": F.floor(F.col(x) * 1.5 / radius), "py": F.floor(F.col(y) * 1.5 / radius)}))
    points = saved(points.withColumn("point", F.monotonically_increasing_id()), "points")
    parts = saved(points.groupBy("px", "py").agg(F.min("first").alias("first")).withColumn("part", F.monotonically_increasing_id()), "point-parts")
    placed = points.join(parts.select("px", "py", "part"), ["px", "py"])
    near = radius_pairs(placed.select(x, y, F.struct("point", "part", "size").alias("at")), cols, key="at", radius=radius, pairs="all")
    near = saved(near.groupBy("at_a.point", F.col("at_a.part").alias("a"), F.col("at_b.part").alias("b")).agg(F.sum("at_b.size").alias("n")), "near-parts")
    roots = connected_components(near.select("a", "b")).select(F.col("node").alias("part"), "root")
    rooted = saved(parts.join(roots, "part", "left").withColumn("root", F.coalesce("root", "part")), "rooted-parts")
    components = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("px", "py", "component_id")
    links = points.join(near.groupBy("point").agg((F.sum("n") - 1).alias("n_links")), "point").join(components, ["px", "py"])
    return df.join(links.select(x, y, "n_links", "component_id"), [x, y]).select(key, "n_links", "component_id")
