"""Profiling jobs: the numbers behind the data exploration charts.

Each job takes a Spark session and the folder holding the tables and returns
a small result table.  The SQL constants state the same results over the raw
tables and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstar.functions import columns as C
from coldstar.functions.stats import guarded_corr
from coldstar.operators import prepare, profiling
from coldstar.sources.tables import Tables, one_request_per_review

QUANTILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def main_measures(t: Tables) -> DataFrame:
    """The main numeric columns in long form, as given (not repaired)."""
    b = profiling.long_form(
        t.businesses_in("training"),
        {"business.stars": F.col("stars"), "business.review_count": F.col("review_count")},
    )
    u = profiling.long_form(
        t.reviewers_in("training"),
        {"user.average_stars": F.col("average_stars"), "user.review_count": F.col("review_count")},
    )
    r = profiling.long_form(t.reviews, {"review.stars": F.col("stars")})
    c = profiling.long_form(t.checkins_in("training"), {"checkin.total": C.checkin_total("checkin_info")})
    return prepare.stack(b, u, r, c)


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sd, min, median, max of the main numeric columns."""
    return profiling.summarize(main_measures(Tables(spark, data_dir)))


MEASURES_CTE = """
b AS (SELECT DISTINCT ON (business_id) * FROM businesses WHERE split = 'training'),
u AS (SELECT DISTINCT ON (user_id) * FROM reviewers WHERE split = 'training'),
r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
c AS (SELECT DISTINCT ON (business_id) * FROM checkins WHERE split = 'training'),
m AS (
  SELECT 'business.stars' AS measure, stars::DOUBLE AS value FROM b
  UNION ALL SELECT 'business.review_count', review_count::DOUBLE FROM b
  UNION ALL SELECT 'user.average_stars', average_stars::DOUBLE FROM u
  UNION ALL SELECT 'user.review_count', review_count::DOUBLE FROM u
  UNION ALL SELECT 'review.stars', stars::DOUBLE FROM r
  UNION ALL SELECT 'checkin.total',
     list_sum(list_transform(map_values(checkin_info), lambda x: coalesce(x, 0)))::DOUBLE FROM c)
"""

COLUMN_SUMMARY_SQL = f"""
WITH {MEASURES_CTE}
SELECT measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min,
       median(value) AS median, max(value) AS max
FROM m GROUP BY measure
"""


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the main numeric columns, rank error under 0.001 n."""
    return profiling.approx_quantiles(main_measures(Tables(spark, data_dir)), QUANTILE_PROBS)


def cold_start_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, known and new users and businesses among the final requests."""
    t = Tables(spark, data_dir)
    req = t.requests.filter(F.col("split") == "final")

    def count(key: str, profiles: DataFrame, entity: str) -> DataFrame:
        ids = req.select(key).distinct()
        known = profiles.select(key).distinct().withColumn("__k", F.lit(1))
        return ids.join(known, key, "left").agg(
            F.count("*").alias("n_distinct"), F.count("__k").alias("n_known")
        ).select(
            F.lit(entity).alias("entity"), "n_distinct", "n_known",
            (F.col("n_distinct") - F.col("n_known")).alias("n_new"),
        )

    return count("user_id", t.reviewers_in("training"), "user").unionByName(
        count("business_id", t.businesses_in("training"), "business")
    )


COLD_START_ENTITIES_SQL = """
WITH q AS (SELECT * FROM requests WHERE split = 'final')
SELECT 'user' AS entity, count(DISTINCT user_id) AS n_distinct,
       count(DISTINCT user_id) FILTER (WHERE user_id IN (SELECT user_id FROM reviewers WHERE split = 'training')) AS n_known,
       count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (WHERE user_id IN (SELECT user_id FROM reviewers WHERE split = 'training')) AS n_new
FROM q
UNION ALL
SELECT 'business', count(DISTINCT business_id),
       count(DISTINCT business_id) FILTER (WHERE business_id IN (SELECT business_id FROM businesses WHERE split = 'training')),
       count(DISTINCT business_id) - count(DISTINCT business_id) FILTER (WHERE business_id IN (SELECT business_id FROM businesses WHERE split = 'training'))
FROM q
"""


def cold_start_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of final requests per known/new user and business."""
    t = Tables(spark, data_dir)
    req = t.final_requests()
    u = t.reviewers_in("training").select("user_id").distinct().withColumn("user_known", F.lit(True))
    b = t.businesses_in("training").select("business_id").distinct().withColumn("business_known", F.lit(True))
    flagged = req.join(u, "user_id", "left").join(b, "business_id", "left").select(
        F.coalesce("user_known", F.lit(False)).alias("user_known"),
        F.coalesce("business_known", F.lit(False)).alias("business_known"),
    )
    counts = flagged.groupBy("user_known", "business_known").agg(F.count("*").alias("n"))
    grid = spark.createDataFrame(
        [(a, b) for a in (True, False) for b in (True, False)], "user_known boolean, business_known boolean"
    )
    total = flagged.agg(F.count("*").alias("__t"))
    return (
        grid.join(counts, ["user_known", "business_known"], "left")
        .crossJoin(F.broadcast(total))
        .select(
            "user_known", "business_known",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            F.try_divide(F.coalesce("n", F.lit(0)).cast("double"), F.col("__t")).alias("share"),
        )
    )


def category_set_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each whole, ordered category list of training businesses."""
    b = Tables(spark, data_dir).businesses_in("training")
    return b.groupBy("categories").agg(F.count("*").alias("n"))


CATEGORY_SET_COUNTS_SQL = """
SELECT categories, count(*) AS n
FROM (SELECT DISTINCT ON (business_id) * FROM businesses WHERE split = 'training') GROUP BY categories
"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training businesses per category shared by the training and final splits."""
    t = Tables(spark, data_dir)
    train_b = t.businesses_in("training")
    shared = prepare.shared_categories(train_b, t.businesses_in("final"))
    per = train_b.select("business_id", F.explode(F.array_distinct("categories")).alias("category"))
    return per.join(shared, "category", "left_semi").groupBy("category").agg(
        F.count_distinct("business_id").alias("n_businesses")
    )


CATEGORY_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT ON (business_id) * FROM businesses WHERE split = 'training'),
f AS (SELECT DISTINCT unnest(categories) AS category FROM businesses WHERE split = 'final'),
e AS (SELECT business_id, unnest(list_distinct(categories)) AS category FROM t)
SELECT category, count(DISTINCT business_id) AS n_businesses FROM e
WHERE category IN (SELECT category FROM f WHERE category IS NOT NULL) GROUP BY category
"""


def entity_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per business and star; training businesses per city and open status."""
    t = Tables(spark, data_dir)
    r, b = t.reviews, t.businesses_in("training")
    return prepare.stack(
        profiling.group_counts(r, F.col("business_id"), "reviews_per_business"),
        profiling.group_counts(r, F.col("stars"), "reviews_per_star"),
        profiling.group_counts(b, F.col("city"), "businesses_per_city"),
        profiling.group_counts(b, F.col("open"), "businesses_per_open"),
    )


ENTITY_GROUP_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
b AS (SELECT DISTINCT ON (business_id) * FROM businesses WHERE split = 'training')
SELECT 'reviews_per_business' AS grouping, business_id AS value, count(*) AS n FROM r GROUP BY 2
UNION ALL SELECT 'reviews_per_star', stars::VARCHAR, count(*) FROM r GROUP BY 2
UNION ALL SELECT 'businesses_per_city', city, count(*) FROM b GROUP BY 2
UNION ALL SELECT 'businesses_per_open', open::VARCHAR, count(*) FROM b GROUP BY 2
"""


def trimmed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share kept below mean + k sd: business review counts (k 1), check-in totals (k 3)."""
    t = Tables(spark, data_dir)
    counts = t.businesses_in("training").select(F.col("review_count").cast("double").alias("value"))
    totals = t.checkins_in("training").select(C.checkin_total("checkin_info").cast("double").alias("value"))
    return profiling.trim_outliers(counts, "review_count", 1).unionByName(
        profiling.trim_outliers(totals, "checkin_total", 3)
    )


TRIMMED_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT ON (business_id) review_count::DOUBLE AS v FROM businesses WHERE split = 'training'),
c AS (SELECT DISTINCT ON (business_id)
        list_sum(list_transform(map_values(checkin_info), lambda x: coalesce(x, 0)))::DOUBLE AS v
      FROM checkins WHERE split = 'training'),
tb AS (SELECT avg(v) + 1 * stddev_samp(v) AS th FROM b),
tc AS (SELECT avg(v) + 3 * stddev_samp(v) AS th FROM c)
SELECT 'review_count' AS measure, 1 AS k, th AS threshold, count(*) FILTER (WHERE v < th) AS kept,
       count(*) AS total, count(*) FILTER (WHERE v < th) / count(*) AS kept_share FROM b, tb GROUP BY th
UNION ALL
SELECT 'checkin_total', 3, th, count(*) FILTER (WHERE v < th), count(*),
       count(*) FILTER (WHERE v < th) / count(*) FROM c, tc GROUP BY th
"""


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-width bins behind the business, reviewer and review histograms."""
    t = Tables(spark, data_dir)
    train_b = t.businesses_in("training")
    opened = t.reviews.join(train_b.select("business_id", "open"), "business_id", "inner")
    grp = F.coalesce(F.col("open").cast("string"), F.lit("unknown"))
    return prepare.stack(
        profiling.histogram(train_b, "review_count", 10, 0, "business_review_count"),
        profiling.histogram(t.reviewers_in("training"), "average_stars", 0.25, 0, "user_average_stars"),
        profiling.histogram(opened, "stars", 1, 0.5, "review_stars", grp),
    )


VALUE_HISTOGRAMS_SQL = """
WITH b AS (SELECT DISTINCT ON (business_id) * FROM businesses WHERE split = 'training'),
u AS (SELECT DISTINCT ON (user_id) * FROM reviewers WHERE split = 'training'),
r AS (SELECT DISTINCT ON (review_id) * FROM reviews)
SELECT 'business_review_count' AS histogram, 'all' AS grp, 10 * floor(review_count / 10.0) AS bin_start,
       count(*) AS n FROM b WHERE review_count IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'user_average_stars', 'all', 0.25 * floor(average_stars / 0.25), count(*)
FROM u WHERE average_stars IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'review_stars', coalesce(b.open::VARCHAR, 'unknown'), 0.5 + floor((r.stars - 0.5) / 1.0), count(*)
FROM r JOIN b USING (business_id) WHERE r.stars IS NOT NULL GROUP BY 2, 3
"""


def rating_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of reviewer average stars on 512 points."""
    u = Tables(spark, data_dir).reviewers_in("training")
    return profiling.density(u.select(F.col("average_stars").alias("value")), 512)


def city_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stars per city and the unweighted mean of the city means."""
    b = Tables(spark, data_dir).businesses_in("training")
    cities = b.groupBy("city").agg(F.count("*").alias("n_businesses"), F.avg("stars").alias("mean_stars"))
    overall = cities.agg(
        F.count("mean_stars").alias("n_businesses"), F.round(F.avg("mean_stars"), 2).alias("mean_stars")
    )
    return cities.select(F.lit("city").alias("level"), "city", "n_businesses", "mean_stars").unionByName(
        overall.select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("city"), "n_businesses", "mean_stars")
    )


CITY_RATING_MEANS_SQL = """
WITH b AS (SELECT DISTINCT ON (business_id) * FROM businesses WHERE split = 'training'),
c AS (SELECT city, count(*) AS n_businesses, avg(stars) AS mean_stars FROM b GROUP BY city)
SELECT 'city' AS level, city, n_businesses, mean_stars FROM c
UNION ALL
SELECT 'all', NULL, count(mean_stars), round(avg(mean_stars)::DECIMAL(18, 12), 2)::DOUBLE FROM c
"""


def vote_pairs(t: Tables) -> DataFrame:
    """(vote_type, value) pairs of training reviewers with NULLs dropped."""
    u = t.reviewers_in("training")
    return u.select(
        F.explode(
            F.array(*[F.struct(F.lit(v).alias("vote_type"), F.col(f"votes.{v}").alias("value")) for v in prepare.VOTE_FIELDS])
        ).alias("p")
    ).select("p.vote_type", "p.value").filter(F.col("value").isNotNull())


def vote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cool, funny and useful votes of training reviewers."""
    pairs = vote_pairs(Tables(spark, data_dir))
    present = pairs.groupBy("vote_type").agg(F.count("*").alias("n_users"), F.sum("value").alias("total"))
    types = spark.createDataFrame([(v,) for v in prepare.VOTE_FIELDS], "vote_type string")
    return types.join(present, "vote_type", "left").select(
        "vote_type", F.coalesce("n_users", F.lit(0)).alias("n_users"), F.col("total").cast("bigint")
    )


VOTE_TOTALS_SQL = """
WITH u AS (SELECT DISTINCT ON (user_id) * FROM reviewers WHERE split = 'training')
SELECT 'cool' AS vote_type, count(votes.cool) AS n_users, sum(votes.cool)::BIGINT AS total FROM u
UNION ALL SELECT 'funny', count(votes.funny), sum(votes.funny)::BIGINT FROM u
UNION ALL SELECT 'useful', count(votes.useful), sum(votes.useful)::BIGINT FROM u
"""


def vote_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and whiskers of reviewer votes per type, plain and capped."""
    pairs = vote_pairs(Tables(spark, data_dir))
    from coldstar.functions.stats import exact_quantiles

    pooled = exact_quantiles(pairs, [], "value", [0.75]).select(F.col("value").alias("__cap"))
    # One row: a bounded broadcast.
    capped = pairs.crossJoin(F.broadcast(pooled)).filter(F.col("value") <= F.col("__cap")).drop("__cap")
    plain = profiling.box_stats(pairs, "vote_type", "value").withColumn("capped", F.lit(False))
    cut = profiling.box_stats(capped, "vote_type", "value").withColumn("capped", F.lit(True))
    return plain.unionByName(cut).select(
        "vote_type", "capped", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"
    )


VOTE_BOX_STATS_SQL = """
WITH u AS (SELECT DISTINCT ON (user_id) * FROM reviewers WHERE split = 'training'),
p AS (SELECT 'cool' AS vote_type, votes.cool::DOUBLE AS value FROM u WHERE votes.cool IS NOT NULL
      UNION ALL SELECT 'funny', votes.funny FROM u WHERE votes.funny IS NOT NULL
      UNION ALL SELECT 'useful', votes.useful FROM u WHERE votes.useful IS NOT NULL),
cap AS (SELECT quantile_cont(value, 0.75) AS c FROM p),
a AS (SELECT vote_type, false AS capped, value FROM p
      UNION ALL SELECT vote_type, true, value FROM p, cap WHERE value <= c),
q AS (SELECT vote_type, capped, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM a GROUP BY ALL)
SELECT a.vote_type, a.capped, count(*) AS n, q1, median, q3,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM a JOIN q USING (vote_type, capped) GROUP BY a.vote_type, a.capped, q1, median, q3
"""


def review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews held for profiled reviewers against their stated review counts."""
    t = Tables(spark, data_dir)
    users = t.reviewers_in("training")
    held = t.reviews.join(users.select("user_id"), "user_id", "left_semi").agg(F.count("*").alias("reviews_held"))
    stated = users.agg(F.coalesce(F.sum("review_count"), F.lit(0)).cast("bigint").alias("stated_total"))
    return held.crossJoin(stated).select(
        "reviews_held", "stated_total",
        F.try_divide(F.col("reviews_held").cast("double"), F.col("stated_total")).alias("coverage"),
    )


REVIEW_COVERAGE_SQL = """
WITH u AS (SELECT DISTINCT ON (user_id) * FROM reviewers WHERE split = 'training'),
r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
h AS (SELECT count(*) AS reviews_held FROM r WHERE user_id IN (SELECT user_id FROM u)),
s AS (SELECT coalesce(sum(review_count), 0)::BIGINT AS stated_total FROM u)
SELECT reviews_held, stated_total, CASE WHEN stated_total = 0 THEN NULL ELSE reviews_held / stated_total END AS coverage
FROM h, s
"""


def vote_star_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """|Pearson r| among stars and the three vote types, for reviews and reviewers."""
    t = Tables(spark, data_dir)
    variables = ["stars", "cool", "funny", "useful"]
    r = t.reviews.select("stars", *[F.col(f"votes.{v}").alias(v) for v in prepare.VOTE_FIELDS])
    u = t.reviewers_in("training").select(
        F.col("average_stars").alias("stars"), *[F.col(f"votes.{v}").alias(v) for v in prepare.VOTE_FIELDS]
    )
    return profiling.correlation_pairs(r, variables, "review").unionByName(
        profiling.correlation_pairs(u, variables, "user")
    )


def _corr_sql(table: str, subject: str) -> str:
    variables = ["stars", "cool", "funny", "useful"]
    parts = []
    for i, a in enumerate(variables):
        for b in variables[i + 1 :]:
            parts.append(
                f"SELECT '{subject}' AS subject, '{a}' AS x, '{b}' AS y, "
                f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
                f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
                f"AND var_samp({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_samp({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
                f"THEN abs(corr({a}, {b})) END AS abs_corr FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


VOTE_STAR_CORRELATIONS_SQL = f"""
WITH rv AS (SELECT stars::DOUBLE AS stars, votes.cool::DOUBLE AS cool, votes.funny::DOUBLE AS funny,
                   votes.useful::DOUBLE AS useful FROM (SELECT DISTINCT ON (review_id) * FROM reviews)),
us AS (SELECT average_stars AS stars, votes.cool::DOUBLE AS cool, votes.funny::DOUBLE AS funny,
              votes.useful::DOUBLE AS useful
       FROM (SELECT DISTINCT ON (user_id) * FROM reviewers WHERE split = 'training'))
{_corr_sql('rv', 'review')}
UNION ALL
{_corr_sql('us', 'user')}
"""


def stated_vs_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of profile averages with observed mean review stars.

    Users give one point each; businesses give one point per review, which
    is computed from per-business means weighted by review counts.
    """
    t = Tables(spark, data_dir)
    rated = t.rated_reviews()
    per_user = rated.groupBy("user_id").agg(F.avg("stars").alias("observed"))
    users = t.reviewers_in("training").filter(F.col("average_stars").isNotNull())
    upoints = users.join(per_user, "user_id").select(
        F.col("average_stars").alias("x"), F.col("observed").alias("y"), F.lit(1).alias("w")
    )
    per_biz = rated.groupBy("business_id").agg(F.avg("stars").alias("observed"), F.count("*").alias("w"))
    biz = t.businesses_in("training").filter(F.col("stars").isNotNull())
    bpoints = biz.join(per_biz, "business_id").select(F.col("stars").alias("x"), F.col("observed").alias("y"), "w")
    return profiling.weighted_corr(upoints, "x", "y", "w").select(F.lit("user").alias("entity"), "*").unionByName(
        profiling.weighted_corr(bpoints, "x", "y", "w").select(F.lit("business").alias("entity"), "*")
    )


STATED_VS_OBSERVED_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews WHERE stars IS NOT NULL),
u AS (SELECT DISTINCT ON (user_id) * FROM reviewers WHERE split = 'training' AND average_stars IS NOT NULL),
b AS (SELECT DISTINCT ON (business_id) * FROM businesses WHERE split = 'training' AND stars IS NOT NULL),
up AS (SELECT u.average_stars AS x, o.m AS y FROM u JOIN (SELECT user_id, avg(stars) AS m FROM r GROUP BY 1) o USING (user_id)),
bm AS (SELECT business_id, avg(stars) AS m FROM r GROUP BY 1),
bp AS (SELECT b.stars AS x, bm.m AS y FROM r JOIN b USING (business_id) JOIN bm USING (business_id))
SELECT 'user' AS entity, count(*) AS points,
       CASE WHEN var_samp(x) > 1e-12 AND var_samp(y) > 1e-12 THEN corr(x, y) END AS corr FROM up
UNION ALL
SELECT 'business', count(*), CASE WHEN var_samp(x) > 1e-12 AND var_samp(y) > 1e-12 THEN corr(x, y) END FROM bp
"""


def checkin_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training businesses with and without a training check-in row."""
    t = Tables(spark, data_dir)
    has = t.checkins_in("training").select("business_id").distinct().withColumn("__h", F.lit(True))
    flagged = t.businesses_in("training").join(has, "business_id", "left").select(
        F.coalesce("__h", F.lit(False)).alias("has_checkins")
    )
    counts = flagged.groupBy("has_checkins").agg(F.count("*").alias("n"))
    grid = spark.createDataFrame([(True,), (False,)], "has_checkins boolean")
    return grid.join(counts, "has_checkins", "left").select(
        "has_checkins", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


CHECKIN_COVERAGE_SQL = """
WITH b AS (SELECT DISTINCT ON (business_id) * FROM businesses WHERE split = 'training'),
f AS (SELECT business_id IN (SELECT business_id FROM checkins WHERE split = 'training') AS h FROM b)
SELECT v.h AS has_checkins, count(f.h) AS n FROM (VALUES (true), (false)) v(h) LEFT JOIN f ON f.h = v.h GROUP BY v.h
"""


def checkin_review_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of total check-ins with review counts over training businesses."""
    t = Tables(spark, data_dir)
    totals = t.checkins_in("training").select("business_id", C.checkin_total("checkin_info").alias("c"))
    reviews = t.reviews.groupBy("business_id").agg(F.count("*").alias("r"))
    b = t.businesses_in("training").select("business_id")
    pts = b.join(totals, "business_id", "left").join(reviews, "business_id", "left").select(
        F.coalesce("c", F.lit(0)).alias("c"), F.coalesce("r", F.lit(0)).alias("r")
    )
    return pts.agg(F.count("*").alias("n"), guarded_corr("c", "r").alias("corr"))


CHECKIN_REVIEW_CORRELATION_SQL = """
WITH b AS (SELECT DISTINCT business_id FROM businesses WHERE split = 'training'),
c AS (SELECT DISTINCT ON (business_id) business_id,
        list_sum(list_transform(map_values(checkin_info), lambda x: coalesce(x, 0))) AS c
      FROM checkins WHERE split = 'training'),
r AS (SELECT business_id, count(*) AS r FROM (SELECT DISTINCT ON (review_id) * FROM reviews) GROUP BY 1),
p AS (SELECT coalesce(c.c, 0)::DOUBLE AS c, coalesce(r.r, 0)::DOUBLE AS r FROM b LEFT JOIN c USING (business_id)
      LEFT JOIN r USING (business_id))
SELECT count(*) AS n, CASE WHEN var_samp(c) > 0 AND var_samp(r) > 0 THEN corr(c, r) END AS corr FROM p
"""


def checkins_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins per business star rating and hour of the week."""
    t = Tables(spark, data_dir)
    slots = t.checkins_in("training").select(
        "business_id", F.explode(C.checkin_slots("checkin_info")).alias("s")
    )
    b = t.businesses_in("training").filter(F.col("stars").isNotNull()).select("business_id", "stars")
    return (
        slots.join(b, "business_id")
        .groupBy("stars", (F.col("s.day") * 24 + F.col("s.hour")).cast("int").alias("hour_of_week"))
        .agg(F.sum("s.n").alias("checkins"))
    )


CHECKINS_BY_RATING_SQL = """
WITH c AS (SELECT DISTINCT ON (business_id) * FROM checkins WHERE split = 'training'),
b AS (SELECT DISTINCT ON (business_id) * FROM businesses WHERE split = 'training' AND stars IS NOT NULL),
e AS (SELECT business_id, unnest(map_entries(checkin_info)) AS kv FROM c),
s AS (SELECT business_id, split_part(kv.key, '-', 1)::INT AS h, split_part(kv.key, '-', 2)::INT AS d,
             coalesce(kv.value, 0) AS n FROM e WHERE regexp_full_match(kv.key, '([0-9]|1[0-9]|2[0-3])-[0-6]'))
SELECT b.stars, (d * 24 + h)::INT AS hour_of_week, sum(n)::BIGINT AS checkins
FROM s JOIN b USING (business_id) WHERE h <= 23 AND d <= 6 GROUP BY 1, 2
"""


def binned_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reviewer average stars per 25-review bin of stated review count."""
    u = Tables(spark, data_dir).reviewers_in("training").filter(
        F.col("review_count").isNotNull() & F.col("average_stars").isNotNull()
    )
    return profiling.binned_trend(u, "review_count", "average_stars", 25)


BINNED_TREND_SQL = """
SELECT (25 * floor(review_count / 25))::BIGINT AS bin_start, count(*) AS n, avg(average_stars) AS mean_y
FROM (SELECT DISTINCT ON (user_id) * FROM reviewers WHERE split = 'training')
WHERE review_count IS NOT NULL AND average_stars IS NOT NULL GROUP BY 1
"""


def leaderboards(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Top categories and cities by business count and businesses by check-ins."""
    t = Tables(spark, data_dir)
    b = t.businesses_in("training")
    cats = (
        b.select("business_id", F.explode(F.array_distinct("categories")).alias("item"))
        .filter(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.count("*").alias("value"))
    )
    cities = b.filter(F.col("city").isNotNull()).groupBy(F.col("city").alias("item")).agg(F.count("*").alias("value"))
    checks = t.checkins_in("training").select(
        F.col("business_id").alias("item"), C.checkin_total("checkin_info").alias("value")
    )
    return prepare.stack(
        profiling.top_k(cats, "value", "item", k, "categories"),
        profiling.top_k(cities, "value", "item", k, "cities"),
        profiling.top_k(checks, "value", "item", k, "checkins"),
    )


LEADERBOARDS_SQL = """
WITH b AS (SELECT DISTINCT ON (business_id) * FROM businesses WHERE split = 'training'),
cat AS (SELECT category AS item, count(*) AS value
        FROM (SELECT unnest(list_distinct(categories)) AS category FROM b) WHERE category IS NOT NULL GROUP BY 1),
cty AS (SELECT city AS item, count(*) AS value FROM b WHERE city IS NOT NULL GROUP BY 1),
chk AS (SELECT business_id AS item,
          list_sum(list_transform(map_values(checkin_info), lambda x: coalesce(x, 0)))::BIGINT AS value
        FROM (SELECT DISTINCT ON (business_id) * FROM checkins WHERE split = 'training')),
ranked AS (
  SELECT 'categories' AS board, row_number() OVER (ORDER BY value DESC, item) AS rank, item, value FROM cat
  UNION ALL SELECT 'cities', row_number() OVER (ORDER BY value DESC, item), item, value FROM cty
  UNION ALL SELECT 'checkins', row_number() OVER (ORDER BY value DESC, item), item, value FROM chk)
SELECT board, rank::INT AS rank, item, value::BIGINT AS value FROM ranked WHERE rank <= 50
"""


def final_request_rows(t: Tables) -> DataFrame:
    return one_request_per_review(t.requests.filter(F.col("split") == "final"))
