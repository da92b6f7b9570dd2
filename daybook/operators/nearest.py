"""Exact nearest neighbours between two tables of points, without comparing all pairs.

Points are dealt to cells, each around one of them. A query first looks into the cells
around it that hold enough points. The distance found there bounds its search: cells that
lie wholly beyond it are left out. Few cells remain, and no neighbour is missed.
What is left to compare is dealt over tasks in blocks of queries and points, and a
block sends on only the best points of each query.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from daybook.session import run_folder
from daybook.shipping import ship_by_value

ship_by_value(__name__)

#: Cells at most; with fewer than its square of points, their square root. More cells hold fewer points each.
MOST_CELLS = 4096
#: Queries measured against all cells at a time, which bounds a worker's memory.
AT_ONCE = 256
#: Queries and points of a cell that one call compares at most, on average; fuller cells are dealt over several.
BLOCK = 8192
#: Room for rounding when a cell is left out.
ROUNDING = 1e-9


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row of ``a`` to each of ``b``."""
    return np.sqrt(sum(np.subtract.outer(x, y) ** 2 for x, y in zip(a.T, b.T)))


def distance(a: str, b: str, dims: int) -> Column:
    return F.sqrt(reduce(Column.__add__, [(F.col(a)[i] - F.col(b)[i]) * (F.col(a)[i] - F.col(b)[i]) for i in range(dims)]))


def in_blocks(measure: Callable[..., list], at: pd.Series, *others: pd.Series) -> pd.Series:
    """``measure`` over a few positions at a time."""
    blocks = range(0, len(at), AT_ONCE)
    return pd.Series([x for i in blocks for x in measure(np.stack(at[i:i + AT_ONCE]), *[o[i:i + AT_ONCE].to_numpy() for o in others])], dtype=object)


def pick_centres(points: DataFrame) -> np.ndarray:
    """Positions of some points, spread like the points; equal positions count once, so crowded ones take no extra cell."""
    places = points.select("at").distinct()
    wanted = min(MOST_CELLS, int(places.count() ** 0.5) + 1)
    return np.array([row.at for row in places.orderBy(F.xxhash64("at"), "at").limit(wanted).collect()])


def deal_to_cells(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """``points`` with the ``cell`` of the nearest centre."""
    @F.pandas_udf("int")
    def cell(at: pd.Series) -> pd.Series:
        return in_blocks(lambda block: distances(block, centres).argmin(1).tolist(), at).astype("int32")

    return points.withColumn("cell", cell("at"))


def first_cells(centres: np.ndarray, sizes: np.ndarray) -> Callable[..., Column]:
    """The cells nearest to a query that together hold at least the points it needs."""
    def pick(block: np.ndarray, needed: np.ndarray) -> list:
        order = distances(block, centres).argsort(1)
        held = sizes[order].cumsum(1)
        return [cells[:np.searchsorted(total, n) + 1].tolist() for cells, total, n in zip(order, held, needed)]

    @F.pandas_udf("array<int>")
    def cells(at: pd.Series, needed: pd.Series) -> pd.Series:
        return in_blocks(pick, at, needed)

    return cells


def cells_within(centres: np.ndarray, radii: np.ndarray) -> Callable[..., Column]:
    """The cells that can hold a point within a query's bound.

    A cell is out of reach if its farthest point still leaves a gap, or if the border
    with the query's own cell is farther than the bound.
    """
    def pick(block: np.ndarray, bound: np.ndarray) -> list:
        away = distances(block, centres)
        own = away.argmin(1)
        apart = distances(centres[own], centres)
        nearest = away[np.arange(len(block)), own][:, None]
        border = np.divide(away ** 2 - nearest ** 2, 2 * apart, out=np.zeros_like(away), where=apart > 0)
        reach = bound[:, None] + ROUNDING * (1 + bound[:, None])
        return [np.flatnonzero(row).tolist() for row in (away - radii <= reach) & (border <= reach)]

    @F.pandas_udf("array<int>")
    def cells(at: pd.Series, bound: pd.Series) -> pd.Series:
        return in_blocks(pick, at, bound)

    return cells


def best_in_block(k: int, dims: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` points of a block nearest to each of its queries, within their bounds and without those they pass over."""
    def positions(rows: pa.Table) -> np.ndarray:
        return rows["at"].combine_chunks().flatten().to_numpy().reshape(-1, dims)

    def best(queries: pa.Table, points: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if queries.num_rows and points.num_rows:
            points = points.sort_by("point_no")
            there, number = positions(points), points["point_no"].to_numpy()
            there_squared = (there ** 2).sum(1)
            for first in range(0, queries.num_rows, AT_ONCE):
                some = queries.slice(first, AT_ONCE)
                at, bound, query = positions(some), some["bound"].to_numpy(), some["query_no"].to_numpy()
                total = (at ** 2).sum(1)[:, None] + there_squared
                # The product is quick but rounds; what it lets through is measured exactly.
                near = total - 2 * (at @ there.T) <= bound[:, None] ** 2 * (1 + ROUNDING) + ROUNDING * total
                passed = some["passed"].combine_chunks()
                row, passed = np.repeat(np.arange(len(at)), passed.value_lengths().to_numpy()), passed.flatten().to_numpy()
                column = np.minimum(np.searchsorted(number, passed), len(number) - 1)
                here = number[column] == passed
                near[row[here], column[here]] = False
                row, column = np.nonzero(near)
                away = np.sqrt(sum((x[row] - y[column]) ** 2 for x, y in zip(at.T, there.T)))
                order = np.lexsort((column, away, row))
                order = order[away[order] <= bound[row[order]]]
                order = order[np.arange(len(order)) - np.searchsorted(row[order], row[order]) < k]
                found.append((query[row[order]], number[column[order]], away[order]))
        return pa.table(dict(zip(("query_no", "point_no", "distance"), map(np.concatenate, zip(*found)))))

    return best


def nearest(queries: DataFrame, points: DataFrame, dims: int, k: int = 1, skip: DataFrame | None = None) -> DataFrame:
    """The ``k`` points nearest to each query: ``query, rank, point, distance``.

    ``queries`` has ``query, at`` and ``points`` has ``point, at``, where ``at`` is an array of
    ``dims`` finite doubles; ``query`` and ``point`` are unique. Points at the same distance rank by
    ``point``. Pairs ``query, point`` in ``skip`` are passed over. A query gets fewer rows if there
    are fewer points, and none without points. Many queries or points in one cell are dealt over several tasks.
    """
    spark = points.sparkSession
    run = run_folder(spark, "nearest")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    def numbered(rows: DataFrame, key: str) -> DataFrame:
        """``rows`` with numbers in the order of their key, in as many files as tasks: there is little to read but much to compute."""
        rows = rows.repartitionByRange(tasks, key).sortWithinPartitions(key)
        return stored(rows.withColumn(f"{key}_no", F.monotonically_increasing_id()), key)

    points = numbered(points, "point")
    centres = pick_centres(points)
    if not len(centres):
        return queries.crossJoin(points.select("point").limit(0)).select(
            "query", F.lit(1).alias("rank"), "point", F.lit(0.0).alias("distance"))
    queries = numbered(queries, "query")
    placed = stored(deal_to_cells(points, centres), "placed")
    middle = F.element_at(F.lit(centres.tolist()), F.col("cell") + 1)
    cells = stored(placed.withColumn("middle", middle).groupBy("cell")
                   .agg(F.count("*").alias("n"), F.max(distance("at", "middle", dims)).alias("radius")), "cells")
    known = cells.toPandas()
    sizes, radii = np.zeros(len(centres), np.int64), np.zeros(len(centres))
    sizes[known["cell"]], radii[known["cell"]] = known["n"], known["radius"]

    needed = queries.withColumn("needed", F.lit(k).cast("long"))
    if skip is not None:
        passed = stored(skip.join(queries.select("query", "query_no"), "query").join(placed.select("point", "point_no", "cell"), "point")
                        .groupBy("query_no", "cell").agg(F.collect_set("point_no").alias("passed")), "passed")
        count = passed.groupBy("query_no").agg(F.sum(F.size("passed")).alias("count"))
        needed = queries.join(count, "query_no", "left").withColumn("needed", F.coalesce("count", F.lit(0)) + k)

    def ranked(search: DataFrame) -> DataFrame:
        """The k nearest points in the given cells of each query, within its bound."""
        looked = search.select("query_no", "at", "bound", F.explode("cells").alias("cell"))
        parts = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
        grid = F.broadcast(looked.groupBy("cell").agg(F.count("*").alias("asked")).join(cells, "cell")
                           .select("cell", parts("asked").alias("rows"), parts("n").alias("columns")))
        none = F.array().cast("array<long>")
        looked = looked.join(passed, ["query_no", "cell"], "left") if skip is not None else looked.withColumn("passed", none)
        dealt = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
        each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        block = ["cell", "row", "column"]
        asked = (looked.join(grid, "cell").withColumn("row", dealt("query_no", "rows")).withColumn("column", each("columns"))
                 .select(*block, "query_no", "at", "bound", F.coalesce("passed", none).alias("passed")))
        there = (placed.join(grid, "cell").withColumn("column", dealt("point_no", "columns")).withColumn("row", each("rows"))
                 .select(*block, "point_no", "at"))
        pairs = (asked.repartition(tasks, *block).groupBy(*block).cogroup(there.repartition(tasks, *block).groupBy(*block))
                 .applyInArrow(best_in_block(k, dims), "query_no long, point_no long, distance double"))
        order = Window.partitionBy("query_no").orderBy("distance", "point_no")
        return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    unbound = F.lit(float("inf"))
    start = stored(needed.select("query_no", "at", unbound.alias("bound"), first_cells(centres, sizes)("at", "needed").alias("cells")), "start")
    bounds = ranked(start).where(F.col("rank") == k).select("query_no", F.col("distance").alias("bound"))
    bounded = stored(start.select("query_no", "at").join(bounds, "query_no", "left")
                     .select("query_no", "at", F.coalesce("bound", unbound).alias("bound")).repartition(tasks), "bounded")
    search = stored(bounded.withColumn("cells", cells_within(centres, radii)("at", "bound")), "search")
    return (ranked(search).join(queries.select("query", "query_no"), "query_no").join(points.select("point", "point_no"), "point_no")
            .select("query", "rank", "point", "distance"))
