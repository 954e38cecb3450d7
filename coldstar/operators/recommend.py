"""Recommendations for (user, category, postcode) queries.

``recommend_nearby`` answers "the best open business of this category near
this postcode" without pairing queries with candidate businesses:

1. Candidates are reduced to the single best business per (category,
   postcode): highest review stars, then business stars (NULL last), then
   business id.
2. For each query the nearest candidate postcode below and above its own is
   found with running ``last(..., ignorenulls)`` windows over the union of
   queries and candidates ordered by postcode (an as-of lookup in both
   directions).  Queries are salted across several window partitions per
   category and the small candidate table is copied to each salt, so a hot
   category is spread over many tasks.
3. When the query's user has rated a candidate at the query's own postcode,
   that user's best such business wins; this is an equi-join on
   (user, category, postcode).

``recommend_unseen`` ranks the unreviewed businesses of the query's own
group by clipped bias-baseline prediction, again without pairing a query
with every business of its group (see its docstring).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldstar.functions import columns as C
from coldstar.operators import prepare


def candidate_businesses(businesses: DataFrame) -> DataFrame:
    """Open businesses with a postcode, one row per listed category."""
    b = businesses.filter((F.col("open") == F.lit(True))).select(
        "business_id", "name", "city", F.col("stars").alias("b_stars"),
        C.numeric_postcode("full_address").alias("zip"),
        F.explode(F.array_distinct("categories")).alias("category"),
    )
    return b.filter(F.col("zip").isNotNull() & F.col("category").isNotNull())


def _rank_key(r_stars: str, b_stars: str, business_id: str) -> list:
    """Sort key (ascending) for: review stars desc, business stars desc NULL last, id asc."""
    return [
        (-F.col(r_stars)).alias("__k1"),
        F.col(b_stars).isNull().alias("__k2"),
        (-F.coalesce(F.col(b_stars), F.lit(0.0))).alias("__k3"),
        F.col(business_id).alias("__k4"),
    ]


def best_per_zip(candidates: DataFrame, rated: DataFrame) -> DataFrame:
    """The best business per (category, postcode), with its best review stars."""
    best_review = rated.groupBy("business_id").agg(F.max("stars").alias("r_stars"))
    c = candidates.join(best_review, "business_id", "inner")
    packed = F.struct(
        *_rank_key("r_stars", "b_stars", "business_id"),
        "business_id", "name", "city", "r_stars", "b_stars",
    )
    return c.groupBy("category", "zip").agg(F.min(packed).alias("c"))


def nearest(queries: DataFrame, best: DataFrame, salts: int = 16) -> DataFrame:
    """For each query, the nearest-postcode candidate; ties by rank key.

    ``queries`` has ``query_id, category, qzip``; ``best`` is ``best_per_zip``.
    """
    salt_ids = F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    cand = best.select("category", F.col("zip").alias("z"), F.lit(0).alias("kind"), "c", salt_ids.alias("salt"))
    q = queries.select(
        "category", F.col("qzip").alias("z"), F.lit(1).alias("kind"), "query_id",
        F.pmod(F.xxhash64("query_id"), F.lit(salts)).cast("int").alias("salt"),
    )
    rows = cand.unionByName(q, allowMissingColumns=True)
    part = Window.partitionBy("category", "salt")
    below = part.orderBy(F.asc("z"), F.asc("kind")).rowsBetween(Window.unboundedPreceding, 0)
    above = part.orderBy(F.desc("z"), F.asc("kind")).rowsBetween(Window.unboundedPreceding, 0)
    withc = F.when(F.col("kind") == 0, F.struct(F.col("z").alias("zip"), "c"))
    looked = rows.select(
        "query_id", "kind", "z",
        F.last(withc, ignorenulls=True).over(below).alias("lo"),
        F.last(withc, ignorenulls=True).over(above).alias("hi"),
    ).filter(F.col("kind") == 1)

    def option(side: str) -> F.Column:
        s = F.col(side)
        return F.when(
            s.isNotNull(),
            F.struct(
                F.abs(F.col("z") - s["zip"]).alias("distance"),
                s["c"]["__k1"].alias("__k1"), s["c"]["__k2"].alias("__k2"),
                s["c"]["__k3"].alias("__k3"), s["c"]["__k4"].alias("__k4"),
                s["zip"].alias("zip_code"), s["c"]["business_id"].alias("business_id"),
                s["c"]["name"].alias("name"), s["c"]["city"].alias("city"),
                s["c"]["r_stars"].alias("r_stars"), s["c"]["b_stars"].alias("b_stars"),
            ),
        )

    lo, hi = option("lo"), option("hi")
    pick = F.when(lo.isNull(), hi).when(hi.isNull(), lo).otherwise(F.least(lo, hi))
    return looked.select("query_id", pick.alias("p")).filter(F.col("p").isNotNull())


def rated_candidates(candidates: DataFrame, rated: DataFrame) -> DataFrame:
    """Every rated review of a candidate business, per category."""
    return rated.select("user_id", "business_id", F.col("stars").alias("r_stars")).join(candidates, "business_id")


def own_choice(queries: DataFrame, mine: DataFrame) -> DataFrame:
    """The query user's best rated candidate at the query's own postcode.

    ``mine`` is ``rated_candidates``.
    """
    q = queries.filter(F.col("user_id").isNotNull()).select(
        "query_id", "user_id", "category", F.col("qzip").alias("zip")
    )
    joined = q.join(mine, ["user_id", "category", "zip"])
    packed = F.struct(
        F.lit(0).cast("bigint").alias("distance"),
        *_rank_key("r_stars", "b_stars", "business_id"),
        F.col("zip").alias("zip_code"), "business_id", "name", "city", "r_stars", "b_stars",
    )
    return joined.groupBy("query_id").agg(F.min(packed).alias("p"))


def parsed_queries(queries: DataFrame) -> DataFrame:
    """Queries with a valid numeric postcode ``qzip``; others are dropped."""
    return queries.select("query_id", "user_id", "category", C.query_postcode("zip_code").alias("qzip")).filter(
        F.col("qzip").isNotNull()
    )


OUTPUT = ["query_id", "business_id", "name", "city", "zip_code", "distance", "r_stars", "b_stars"]


def nearby_index(rated: DataFrame, businesses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The static side of nearby lookups: (best per postcode, rated candidates)."""
    cands = candidate_businesses(businesses)
    return best_per_zip(cands, rated), rated_candidates(cands, rated)


def recommend_nearby(queries: DataFrame, rated: DataFrame, businesses: DataFrame, salts: int = 16) -> DataFrame:
    """One best nearby business per query that has any candidate."""
    best, mine = nearby_index(rated, businesses)
    return recommend_nearby_with(queries, best, mine, salts)


def recommend_nearby_with(queries: DataFrame, best: DataFrame, mine: DataFrame, salts: int = 16) -> DataFrame:
    """``recommend_nearby`` against a prepared ``nearby_index``."""
    q = parsed_queries(queries)
    near = nearest(q, best, salts)
    own = own_choice(q, mine)
    chosen = near.join(own.withColumnRenamed("p", "own"), "query_id", "full_outer").select(
        "query_id", F.coalesce("own", "p").alias("p")
    )
    return chosen.select(
        "query_id", "p.business_id", "p.name", "p.city", F.col("p.zip_code").cast("bigint").alias("zip_code"),
        F.col("p.distance").cast("bigint").alias("distance"), F.col("p.r_stars").cast("bigint").alias("r_stars"),
        F.col("p.b_stars").cast("double").alias("b_stars"),
    )


def _dyadic_blocks(lo: F.Column, hi: F.Column, levels: int) -> F.Column:
    """The canonical aligned blocks covering positions [lo, hi), as an array of
    ``(level, block)`` structs: block b of level j covers [b * 2^j, (b + 1) * 2^j).

    At most two blocks per level, the leftmost and rightmost ones inside the
    range whose parent block is not inside it.
    """

    def shl(c: F.Column, j: F.Column) -> F.Column:
        return F.call_function("shiftleft", c, j)

    def shr(c: F.Column, j: F.Column) -> F.Column:
        return F.call_function("shiftright", c, j)

    def inside(b: F.Column, j: F.Column) -> F.Column:
        return (shl(b, j) >= lo) & (shl(b + 1, j) <= hi)

    def at_level(j: F.Column) -> F.Column:
        first = shr(lo + shl(F.lit(1).cast("bigint"), j) - 1, j)
        last = shr(hi, j) - 1
        ends = F.array_distinct(F.array(first, last))
        kept = F.filter(ends, lambda b: inside(b, j) & ~inside(shr(b, F.lit(1)), j + 1))
        return F.transform(kept, lambda b: F.struct(j.alias("level"), b.alias("block")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels - 1)), at_level))


def recommend_unseen(
    queries: DataFrame,
    reviews: DataFrame,
    businesses: DataFrame,
    user_bias: DataFrame,
    business_bias: DataFrame,
    mu: DataFrame,
    k: int = 3,
    levels: int = 40,
) -> DataFrame:
    """Top k open businesses in the query's category and postcode the user has
    not reviewed, by clipped bias-baseline prediction, then business id.

    No query is paired with every business of its group.  For a user with
    x = mu + user bias, the prediction clip(x + business bias) orders a
    (category, postcode) group as: businesses clipped at 5 by id, then the
    unclipped ones by bias (descending) and id, then those clipped at 1 by id.
    In the group's bias order (descending, then id) the three parts are
    contiguous ranges, found per query with as-of counts.  The top k unseen
    lie among the first m = k + s of the prediction order, s the user's reviewed
    businesses in the group, so each query takes only: the m smallest ids of
    each clipped range, read from aligned power-of-two blocks of the bias
    order ranked by id (at most two blocks per level), and the first m
    unclipped positions.  Work per query is O(m log n) rows for a group of n
    businesses; exact up to distinct biases closer than the sum's rounding.
    """
    g = ["category", "zip"]
    cands = candidate_businesses(businesses).select("business_id", "category", "zip")
    biz = cands.join(business_bias, "business_id", "left").select(
        *g, "business_id", F.coalesce("bb", F.lit(0.0)).alias("bb")
    )
    pos = prepare.running_sum_within(biz, g, [F.desc("bb"), F.asc("business_id")], F.lit(1), "pos")
    pos = pos.withColumn("pos", F.col("pos") - 1)
    sizes = biz.groupBy(*g).agg(F.count("*").alias("n"))
    runs = pos.groupBy(*g, "bb").agg(F.min("pos").alias("run_start"), F.max("pos").alias("run_end"))
    pos = pos.join(runs, g + ["bb"]).join(sizes, g)

    seen = reviews.select("user_id", "business_id").distinct()
    seen_here = seen.join(biz.select(*g, "business_id"), "business_id").groupBy("user_id", *g).agg(
        F.count("*").alias("s")
    )
    qs = (
        parsed_queries(queries)
        .withColumnRenamed("qzip", "zip")
        .join(user_bias, "user_id", "left")
        .crossJoin(F.broadcast(mu))
        .join(seen_here, ["user_id", *g], "left")
        .select(
            "query_id", "user_id", *g,
            (F.col("mu") + F.coalesce("ub", F.lit(0.0))).alias("x"),
            (F.lit(k) + F.coalesce("s", F.lit(0))).cast("bigint").alias("m"),
        )
    )

    # As-of counts over the union of biases and thresholds: top = #(bb >= 5 - x),
    # rest = #(bb > 1 - x), both in the bias order.
    keyed = pos.select(*g, F.col("bb").alias("v"), F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("query_id"))
    top_q = qs.select(*g, (F.lit(5.0) - F.col("x")).alias("v"), F.lit(1).alias("kind"), "query_id")
    rest_q = qs.select(*g, (F.lit(1.0) - F.col("x")).alias("v"), F.lit(-1).alias("kind"), "query_id")
    counted = prepare.running_sum_within(
        keyed.unionByName(top_q).unionByName(rest_q), g, [F.desc("v"), F.asc("kind")],
        F.when(F.col("kind") == 0, 1).otherwise(0), "c",
    ).filter(F.col("kind") != 0)
    bounds = counted.groupBy("query_id").agg(
        F.max(F.when(F.col("kind") == 1, F.col("c"))).alias("top_t"),
        F.max(F.when(F.col("kind") == -1, F.col("c"))).alias("rest_t"),
    )
    qb = qs.join(bounds, "query_id")

    # Settle each boundary with the exact prediction at its two neighbours:
    # equal biases share a side, so a boundary moves by whole runs.
    probe = qb.select(
        "query_id", *g,
        F.explode(F.array(
            F.struct(F.lit("top_in").alias("tag"), (F.col("top_t") - 1).alias("p")),
            F.struct(F.lit("top_out").alias("tag"), F.col("top_t").alias("p")),
            F.struct(F.lit("rest_in").alias("tag"), (F.col("rest_t") - 1).alias("p")),
            F.struct(F.lit("rest_out").alias("tag"), F.col("rest_t").alias("p")),
        )).alias("pr"),
    ).select("query_id", *g, "pr.tag", F.col("pr.p").alias("pos"))
    looked = probe.join(pos.select(*g, "pos", "bb", "run_start", "run_end"), g + ["pos"]).groupBy("query_id").pivot(
        "tag", ["top_in", "top_out", "rest_in", "rest_out"]
    ).agg(F.first(F.struct("bb", "run_start", "run_end")))
    qb = qb.join(looked, "query_id", "left")
    x = F.col("x")
    top = (
        F.when(F.col("top_in").isNotNull() & ~(x + F.col("top_in.bb") >= 5.0), F.col("top_in.run_start"))
        .when(F.col("top_out").isNotNull() & (x + F.col("top_out.bb") >= 5.0), F.col("top_out.run_end") + 1)
        .otherwise(F.col("top_t"))
    )
    rest = (
        F.when(F.col("rest_in").isNotNull() & (x + F.col("rest_in.bb") <= 1.0), F.col("rest_in.run_start"))
        .when(F.col("rest_out").isNotNull() & ~(x + F.col("rest_out.bb") <= 1.0), F.col("rest_out.run_end") + 1)
        .otherwise(F.col("rest_t"))
    )
    n_of = pos.select(*g, "n").distinct()
    qb = qb.select("query_id", "user_id", *g, "x", "m", top.cast("bigint").alias("top"), rest.cast("bigint").alias("rest")).join(
        n_of, g
    ).withColumn("rest", F.greatest("rest", "top"))

    # Blocks of the bias order, each ranked by id.
    blocks = pos.select(
        *g, "business_id", "bb", "pos",
        F.explode(F.sequence(F.lit(0), F.ceil(F.log2(F.col("n"))).cast("int"))).alias("level"),
    ).withColumn("block", F.call_function("shiftright", F.col("pos"), F.col("level")))
    blocks = prepare.running_sum_within(blocks, g + ["level", "block"], [F.asc("business_id")], F.lit(1), "r")
    blocks = blocks.withColumn("r", (F.col("r") - 1).cast("bigint"))
    ranges = qb.select(
        "query_id", "user_id", *g, "m",
        F.explode(F.concat(_dyadic_blocks(F.lit(0).cast("bigint"), F.col("top"), levels),
                           _dyadic_blocks(F.col("rest"), F.col("n"), levels))).alias("b"),
    ).select(
        "query_id", "user_id", *g, F.col("b.level").alias("level"), F.col("b.block").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("m") - 1)).alias("r"),
    )
    clipped = ranges.join(blocks, g + ["level", "block", "r"]).select("query_id", "user_id", "business_id", "bb")
    middle = qb.filter(F.col("rest") > F.col("top")).select(
        "query_id", "user_id", *g,
        F.explode(F.sequence(F.col("top"), F.least(F.col("top") + F.col("m"), F.col("rest")) - 1)).alias("pos"),
    ).join(pos.select(*g, "pos", "business_id", "bb"), g + ["pos"]).select("query_id", "user_id", "business_id", "bb")

    picked = clipped.unionByName(middle).dropDuplicates(["query_id", "business_id"])
    unseen = picked.join(seen, ["user_id", "business_id"], "left_anti")
    scored = unseen.join(qs.select("query_id", "x"), "query_id").select(
        "query_id", "business_id", C.clip(F.col("x") + F.col("bb")).alias("predicted")
    )
    w = Window.partitionBy("query_id").orderBy(F.desc("predicted"), F.asc("business_id"))
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "business_id", "predicted")
