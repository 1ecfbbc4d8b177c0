"""The route network: airports are nodes, flown routes are edges.

Flights are first reduced to one row per directed route, so the iterative
algorithms below run over a graph whose size is bounded by routes, not by
flights. Each iteration is a join and an aggregate; lineage is cut with a
reliable checkpoint every few iterations so plans stay short and a lost
executor recomputes at most those few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import is_one
from tarmac.operators import known
from tarmac.operators.components import connected_groups
from tarmac.plans.normalize import flights_table
from tarmac.session import cut_lineage, stored
from tarmac.sources.readers import read_table


def route_weights(flights: DataFrame) -> DataFrame:
    """Directed edges ``src, dst, w``: flight records per route, both codes
    known and different."""
    rows = flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull()
                         & (F.col("origin") != F.col("dest")))
    return rows.groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst")).agg(
        F.count(F.lit(1)).alias("w"))


def airport_pagerank(flights: DataFrame, damping: float = 0.85, tol: float = 1e-9,
                     max_iter: int = 300, check_every: int = 10) -> DataFrame:
    """PageRank of airports, each route weighted by its flight records.

    rank(b) = (1-d)/N + d * (sum_a rank(a) w(a,b) / W(a) + D/N), where D is the
    rank held by airports with no departures. We iterate the equation without
    the D term, y = (1-d)/N + d * P'y, which needs no global sum per step, and
    divide by sum(y) at the end: that gives exactly the solution with D spread
    evenly. Convergence is checked every ``check_every`` steps, for which the
    last two are written, so no step runs twice. Ranks that have not settled
    after ``max_iter`` steps are an error.
    """
    edges = cut_lineage(route_weights(flights))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    trans = cut_lineage(edges.join(out_w, "src").select(
        "src", "dst", (F.col("w") / F.col("out_weight")).alias("p")))
    nodes = cut_lineage(edges.select(F.col("src").alias("node")).union(
        edges.select(F.col("dst").alias("node"))).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("airport"), F.lit(0.0).alias("rank"))
    base = (1.0 - damping) / n
    ranks = nodes.select("node", F.lit(1.0 / n).alias("y"))
    teleport = nodes.select("node", F.lit(base).alias("c"))
    for step in range(1, max_iter + 1):
        contrib = ranks.join(trans, ranks.node == trans.src).select(
            F.col("dst").alias("node"), (F.lit(damping) * F.col("y") * F.col("p")).alias("c"))
        new = teleport.unionByName(contrib).groupBy("node").agg(F.sum("c").alias("y"))
        if step % check_every == check_every - 1:
            new = cut_lineage(new)
        if step % check_every == 0:
            new = cut_lineage(new)
            delta = new.alias("n").join(ranks.alias("o"), "node").agg(
                F.max(F.abs(F.col("n.y") - F.col("o.y")))).first()[0]
            ranks = new
            if delta is not None and delta < tol:
                break
        else:
            ranks = new
    else:
        raise RuntimeError(f"ranks have not settled within {max_iter} steps")
    total = ranks.agg(F.sum("y")).scalar()
    return ranks.select(F.col("node").alias("airport"), (F.col("y") / total).alias("rank"))


def flown_routes(flights: DataFrame) -> DataFrame:
    """Distinct directed routes with at least one flight not cancelled."""
    operated = ~F.coalesce(is_one(F.col("cancelled")), F.lit(False))
    return flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull() & operated).select(
        F.col("origin").alias("src"), F.col("dest").alias("dst")).distinct()


def airport_reachability(flights: DataFrame, start: str) -> DataFrame:
    """Fewest legs from ``start`` to every airport reachable over flown routes
    (breadth-first, one join per level); unreachable airports are absent."""
    edges = cut_lineage(flown_routes(flights))
    present = edges.where((F.col("src") == start) | (F.col("dst") == start)).limit(1).count() > 0
    spark = flights.sparkSession
    if not present:
        return spark.createDataFrame([], "airport string, legs int")
    visited = cut_lineage(spark.range(1).select(F.lit(start).alias("airport"), F.lit(0).alias("legs")))
    frontier = visited
    level = 0
    while True:
        level += 1
        reached = frontier.join(edges, frontier.airport == edges.src).select(
            F.col("dst").alias("airport")).distinct()
        new = reached.join(visited, "airport", "left_anti").select("airport", F.lit(level).alias("legs"))
        new = cut_lineage(new)
        if new.limit(1).count() == 0:
            break
        visited = cut_lineage(visited.unionByName(new))
        frontier = new
    return visited.select("airport", F.col("legs").cast("int"))


def connected_airport_groups(flights: DataFrame) -> DataFrame:
    """Groups of airports connected by flights in either direction; each
    airport gets the smallest code of its group (by code point)."""
    rows = flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
    routes = cut_lineage(rows.select("origin", "dest").distinct())
    airports = routes.select(F.col("origin").alias("airport")).union(routes.select("dest")).distinct()
    groups = connected_groups(routes)
    return airports.join(groups, F.col("airport") == F.col("node"), "left").select(
        "airport", F.coalesce("group", "airport").alias("group_id"))


def busiest_origin(flights: DataFrame) -> str:
    """The airport with the most departures (ties by code); one row to the driver."""
    row = (flights.where(F.col("origin").isNotNull()).groupBy("origin").count()
           .orderBy(F.col("count").desc(), "origin").first())
    if row is None:
        raise ValueError("no flights with an origin")
    return row[0]


def airport_core_levels(flights: DataFrame) -> DataFrame:
    """How busy a group of airports, all busy with each other, each airport belongs to.

    ``links`` counts an airport's flights from and to others. ``core`` is the largest k
    for which it lies in a group where every airport has at least k links within.
    Levels start at ``links`` and sink: each round an airport keeps the largest k for
    which its links to airports of level k or more number at least k. They settle at
    the core. A round reads one row for each pair of airports, not each flight.
    """
    flown = known(flights, "origin", "dest").where(F.col("origin") != F.col("dest")).groupBy("origin", "dest").count()
    ends = F.explode(F.array(F.struct(F.col("origin").alias("airport"), F.col("dest").alias("other")),
                             F.struct(F.col("dest").alias("airport"), F.col("origin").alias("other"))))
    pairs = stored(flown.select(ends.alias("x"), "count").groupBy("x.airport", "x.other").agg(F.sum("count").alias("n")))
    links = pairs.groupBy("airport").agg(F.sum("n").alias("links"))
    levels = stored(links.select("airport", F.col("links").alias("core")))
    above = Window.partitionBy("airport").orderBy(F.col("core").desc())
    total = None
    while (now := levels.agg(F.sum("core")).first()[0]) != total:
        total = now
        met = pairs.join(levels.select(F.col("airport").alias("other"), "core"), "other")
        # Other airports of one level count together: the window takes in all ties.
        reached = met.withColumn("k", F.least("core", F.sum("n").over(above)))
        levels = stored(reached.groupBy("airport").agg(F.max("k").alias("core")))
    return links.join(levels, "airport").select("airport", "links", "core")


def run_airport_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return airport_pagerank(flights_table(spark, folder))


def run_airport_reachability(spark: SparkSession, folder: str) -> DataFrame:
    flights = flights_table(spark, folder, extra=["cancelled"])
    return airport_reachability(flights, busiest_origin(flights))


def run_connected_airport_groups(spark: SparkSession, folder: str) -> DataFrame:
    return connected_airport_groups(flights_table(spark, folder))


def run_airport_core_levels(spark: SparkSession, folder: str) -> DataFrame:
    return airport_core_levels(read_table(spark, folder, "ontime"))
