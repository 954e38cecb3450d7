"""Jobs that derive per-entity feature tables.

Each job takes a Spark session and the folder holding the tables.  The SQL
constants state the same results over the raw tables and serve as test
oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstar.operators import features, prepare, text
from coldstar.sources.tables import Tables


def checkin_dayparts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve weekday/weekend by hour-band check-in sums per histogram."""
    return features.checkin_dayparts(Tables(spark, data_dir).checkins)


def _daypart_sql() -> str:
    bands = [("early_mrng", 0, 6), ("mrng", 7, 10), ("midday", 11, 13),
             ("afternoon", 14, 16), ("evening", 17, 20), ("night", 21, 23)]
    groups = [("weekday", "d BETWEEN 1 AND 5"), ("weekend", "d IN (0, 6)")]
    cols = ",\n       ".join(
        f"coalesce(sum(n) FILTER (WHERE {cond} AND h BETWEEN {lo} AND {hi}), 0)::BIGINT AS {g}_{b}"
        for g, cond in groups for b, lo, hi in bands
    )
    return f"""
WITH c AS (SELECT DISTINCT ON (business_id, split) * FROM checkins),
e AS (SELECT business_id, split, unnest(map_entries(checkin_info)) AS kv FROM c),
s AS (SELECT business_id, split,
             CASE WHEN regexp_full_match(kv.key, '[0-9]{{1,2}}-[0-9]')
                  THEN split_part(kv.key, '-', 1)::INT END AS h,
             CASE WHEN regexp_full_match(kv.key, '[0-9]{{1,2}}-[0-9]')
                  THEN split_part(kv.key, '-', 2)::INT END AS d,
             coalesce(kv.value, 0) AS n FROM e),
v AS (SELECT * FROM s WHERE h <= 23 AND d <= 6)
SELECT c.business_id, c.split,
       {cols}
FROM c LEFT JOIN v ON c.business_id = v.business_id AND c.split = v.split
GROUP BY c.business_id, c.split
"""


CHECKIN_DAYPARTS_SQL = _daypart_sql()


def category_index_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary positions of each business's categories over training and final."""
    b = Tables(spark, data_dir).businesses_in("training", "final")
    vocab = features.category_vocabulary(b)
    return features.category_index_flags(b, vocab)


CATEGORY_INDEX_FLAGS_SQL = """
WITH b AS (SELECT DISTINCT ON (business_id, split) * FROM businesses WHERE split IN ('training', 'final')),
v AS (SELECT c AS category, (row_number() OVER (ORDER BY c) - 1)::INT AS idx
      FROM (SELECT DISTINCT unnest(categories) AS c FROM b) WHERE c IS NOT NULL),
e AS (SELECT business_id, split, unnest(CASE WHEN categories IS NULL OR len(categories) = 0
                                              THEN [NULL] ELSE categories END) AS category FROM b)
SELECT business_id, split,
       coalesce(list_sort(list_distinct(list(idx) FILTER (WHERE idx IS NOT NULL))), []::INT[]) AS category_index,
       (SELECT count(*) FROM v)::INT AS vocabulary_size
FROM e LEFT JOIN v USING (category)
GROUP BY business_id, split
"""


def business_vote_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean votes of each business's reviews."""
    return features.business_vote_means(Tables(spark, data_dir).reviews)


BUSINESS_VOTE_MEANS_SQL = """
SELECT business_id, avg(votes.cool) AS b_avg_cool, avg(votes.funny) AS b_avg_funny,
       avg(votes.useful) AS b_avg_useful
FROM (SELECT DISTINCT ON (review_id) * FROM reviews) GROUP BY business_id
"""


def category_review_means(spark: SparkSession, data_dir: str, top: int = 421) -> DataFrame:
    """Mean review stars of the most-reviewed categories over matched reviews."""
    t = Tables(spark, data_dir)
    train_b = t.businesses_in("training")
    matched = prepare.matched_reviews(t.reviews, t.reviewers_in("training"), train_b)
    return features.category_review_means(matched, train_b, top)


CATEGORY_REVIEW_MEANS_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
u AS (SELECT DISTINCT user_id FROM reviewers WHERE split = 'training'),
b AS (SELECT DISTINCT ON (business_id) * FROM businesses WHERE split = 'training'),
m AS (SELECT r.review_id, r.stars, b.categories FROM r JOIN u USING (user_id) JOIN b USING (business_id)),
e AS (SELECT review_id, stars, unnest(list_distinct(categories)) AS category FROM m)
SELECT category, count(*) AS n_reviews, avg(stars) AS mean_stars FROM e
WHERE category IS NOT NULL GROUP BY category
ORDER BY n_reviews DESC, category LIMIT 421
"""


def category_business_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses and mean profile stars per category of training businesses."""
    return features.category_business_means(Tables(spark, data_dir).businesses_in("training"))


CATEGORY_BUSINESS_MEANS_SQL = """
WITH b AS (SELECT DISTINCT ON (business_id) * FROM businesses WHERE split = 'training'),
e AS (SELECT business_id, stars, unnest(list_distinct(categories)) AS category FROM b)
SELECT category, count(*) AS n_businesses, avg(stars) AS mean_stars FROM e
WHERE category IS NOT NULL GROUP BY category
"""


def name_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers and mean repaired average stars per name label."""
    t = Tables(spark, data_dir)
    users = prepare.clean_user_profiles(t.reviewers_in("training"))
    return features.name_group_means(users, t.name_labels)


NAME_GROUP_MEANS_SQL = """
WITH u AS (SELECT DISTINCT ON (user_id) * FROM reviewers WHERE split = 'training'),
m AS (SELECT avg(average_stars) AS ma FROM u),
c AS (SELECT u.name, CASE WHEN average_stars < 1 THEN ma ELSE average_stars END AS a FROM u, m)
SELECT coalesce(l.label, 'unknown') AS label, count(*) AS n_users, avg(a) AS mean_average_stars
FROM c LEFT JOIN name_labels l ON upper(c.name) = l.name GROUP BY 1
"""


def zip_star_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training stars of each training business's postcode."""
    return features.zip_means(Tables(spark, data_dir).businesses_in("training"))


ZIP_SQL_EXPR = """CASE WHEN regexp_full_match(coalesce(split_part(full_address, ' ', -1), ''), '[0-9]+')
            THEN split_part(full_address, ' ', -1) ELSE 'unknown' END"""

ZIP_STAR_MEANS_SQL = f"""
WITH b AS (SELECT DISTINCT ON (business_id) * FROM businesses WHERE split = 'training'),
z AS (SELECT business_id, stars, {ZIP_SQL_EXPR} AS zip FROM b)
SELECT business_id, zip, avg(stars) OVER (PARTITION BY zip) AS avg_stars_zip FROM z
"""


def geo_cluster_means(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 7) -> DataFrame:
    """Coordinate clusters of training businesses and each cluster's mean stars."""
    return features.geo_cluster_means(Tables(spark, data_dir).businesses_in("training"), k=k, seed=seed)


def business_category_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the training category means over each business's categories."""
    t = Tables(spark, data_dir)
    means = features.category_business_means(t.businesses_in("training"))
    return features.business_category_mean(t.businesses_in("training", "final"), means)


BUSINESS_CATEGORY_MEAN_SQL = """
WITH t AS (SELECT DISTINCT ON (business_id) * FROM businesses WHERE split = 'training'),
m AS (SELECT category, avg(stars) AS mean_stars
      FROM (SELECT stars, unnest(list_distinct(categories)) AS category FROM t)
      WHERE category IS NOT NULL GROUP BY category),
b AS (SELECT DISTINCT ON (business_id, split) * FROM businesses WHERE split IN ('training', 'final')),
e AS (SELECT business_id, split, unnest(CASE WHEN categories IS NULL OR len(categories) = 0 THEN [NULL]
                                              ELSE list_distinct(categories) END) AS category FROM b)
SELECT business_id, split, avg(mean_stars) AS b_cat_avg FROM e LEFT JOIN m USING (category)
GROUP BY business_id, split
"""


def street_direction_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compass-word flags of each business address."""
    return features.street_direction_flags(Tables(spark, data_dir).businesses)


def _compass_sql(words: tuple[str, str]) -> str:
    a, b = words
    return (
        "(len(list_filter(regexp_extract_all(coalesce(full_address, ''), '[A-Za-z]+'), "
        f"lambda w: lower(w) IN ('{a}', '{b}'))) > 0)::INT"
    )


STREET_DIRECTION_FLAGS_SQL = f"""
SELECT business_id, split,
       {_compass_sql(('e', 'east'))} AS b_strt_east,
       {_compass_sql(('w', 'west'))} AS b_strt_west,
       {_compass_sql(('n', 'north'))} AS b_strt_north,
       {_compass_sql(('s', 'south'))} AS b_strt_south
FROM (SELECT DISTINCT ON (business_id, split) * FROM businesses)
"""


def name_group_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two name-label flags per reviewer of the training and final splits."""
    t = Tables(spark, data_dir)
    return features.name_group_flags(t.reviewers_in("training", "final"), t.name_labels)


NAME_GROUP_FLAGS_SQL = """
SELECT u.user_id, u.split, coalesce((l.label = 'm')::INT, 0) AS u_male,
       coalesce((l.label = 'f')::INT, 0) AS u_female
FROM (SELECT DISTINCT ON (user_id, split) * FROM reviewers WHERE split IN ('training', 'final')) u
LEFT JOIN name_labels l ON upper(u.name) = l.name
"""


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept token occurrences per review."""
    t = Tables(spark, data_dir)
    return text.review_tokens(t.reviews, t.stop_words)


TOKENS_CTE = """
r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
tk AS (SELECT review_id, unnest(string_split_regex(
          translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
          '[^a-z]+')) AS token FROM r),
kept AS (SELECT review_id, token FROM tk WHERE length(token) >= 3
         AND token NOT IN (SELECT word FROM stop_words))
"""

REVIEW_TOKENS_SQL = f"""
WITH {TOKENS_CTE}
SELECT review_id, token, count(*) AS occurrences FROM kept GROUP BY review_id, token
"""


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon score and matched occurrences of every review."""
    t = Tables(spark, data_dir)
    return text.review_sentiment(t.reviews, t.sentiment_words, t.stop_words)


REVIEW_SENTIMENT_SQL = f"""
WITH {TOKENS_CTE},
m AS (SELECT review_id, sum(score) AS s, count(*) AS n FROM kept JOIN sentiment_words w ON kept.token = w.word
      GROUP BY review_id)
SELECT r.review_id, CASE WHEN n > 0 THEN s / n ELSE 0.0 END AS score, coalesce(n, 0) AS n_matched
FROM r LEFT JOIN m USING (review_id)
"""


def entity_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review score per reviewer and per business."""
    t = Tables(spark, data_dir)
    scored = text.review_sentiment(t.reviews, t.sentiment_words, t.stop_words)
    return text.entity_sentiment(scored, t.reviews)


ENTITY_SENTIMENT_SQL = f"""
WITH {TOKENS_CTE},
m AS (SELECT review_id, sum(score) AS s, count(*) AS n FROM kept JOIN sentiment_words w ON kept.token = w.word
      GROUP BY review_id),
sc AS (SELECT r.review_id, r.user_id, r.business_id, CASE WHEN n > 0 THEN s / n ELSE 0.0 END AS score
       FROM r LEFT JOIN m USING (review_id))
SELECT 'user' AS entity, user_id AS id, count(*) AS n_reviews, avg(score) AS mean_score FROM sc GROUP BY user_id
UNION ALL
SELECT 'business', business_id, count(*), avg(score) FROM sc GROUP BY business_id
"""


def checkin_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """168 zero-filled weekly slot columns per check-in histogram."""
    return features.checkin_grid(Tables(spark, data_dir).checkins)


def _grid_sql() -> str:
    cols = ",\n       ".join(
        f"coalesce(checkin_info['{h}-{d}'], 0)::BIGINT AS c_{d}_{h:02d}" for d in range(7) for h in range(24)
    )
    return f"""
SELECT business_id, split,
       {cols}
FROM (SELECT DISTINCT ON (business_id, split) * FROM checkins)
"""


CHECKIN_GRID_SQL = _grid_sql()
