"""DuckDB statements of what the event-log jobs return, over the tables as views.

``CURRENT`` restates the current usable ratings: ratings in [1, 5], and per
(user, item) the row with the latest ``rated_at``, then ``received_at``,
then rating.  ``EVENTS`` are the distinct usable (user, item, rating,
rated_at) tuples that the streaming jobs count.
"""

CURRENT = """
cur AS (
  SELECT user_id, item_id, rating, rated_at, received_at, source FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                                 ORDER BY rated_at DESC, received_at DESC, rating DESC, source DESC NULLS LAST) AS rn
    FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5
  ) WHERE rn = 1
)"""

EVENTS = """
ev AS (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings WHERE rating BETWEEN 1 AND 5)"""

# Baseline model on a table ``tr`` and its test rows ``te`` scored by the four methods.
_SCALE = "CASE WHEN {x} > {m} THEN 5 - {m} WHEN {x} < {m} THEN {m} - 1 ELSE 1 END"

FOUR_METHODS = """
tg AS (SELECT avg(rating) AS g FROM tr),
tum AS (SELECT user_id, avg(rating) AS user_mean FROM tr GROUP BY user_id),
tim AS (
  SELECT item_id, avg(rating) AS item_mean,
         avg((rating - user_mean) / """ + _SCALE.format(x="rating", m="user_mean") + """) AS item_deviation
  FROM tr JOIN tum USING (user_id) GROUP BY item_id
),
tf AS (
  SELECT te.*, tg.g, coalesce(tum.user_mean, tg.g) AS m, coalesce(tim.item_mean, tg.g) AS p_item,
         coalesce(tim.item_deviation, tg.g) AS d
  FROM te LEFT JOIN tum USING (user_id) LEFT JOIN tim USING (item_id) CROSS JOIN tg
),
tp AS (
  SELECT *, m + d * """ + _SCALE.format(x="m + d", m="m") + """ AS p_base FROM tf
),
errors AS (
  SELECT 'global' AS method, abs(rating - g) AS err FROM tp
  UNION ALL SELECT 'per_user', abs(rating - m) FROM tp
  UNION ALL SELECT 'per_item', abs(rating - p_item) FROM tp
  UNION ALL SELECT 'baseline', abs(rating - p_base) FROM tp
)"""

SPLIT = "WITH " + CURRENT + """,
counted AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at, item_id) AS pos,
         count(*) OVER (PARTITION BY user_id) AS n
  FROM cur
), split AS (
  SELECT user_id, item_id, rating, rated_at, CASE WHEN pos > ceil(0.8 * n) THEN 'test' ELSE 'train' END AS split
  FROM counted
)"""

CLEAN_RATINGS_SQL = "WITH " + CURRENT + "\nSELECT user_id, item_id, rating, rated_at, source FROM cur"

RATING_QUALITY_REPORT_SQL = """
SELECT count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS n_exact_copies,
       CAST(count_if(rating IS NULL) AS BIGINT) AS n_null_rating,
       CAST(count_if(rating < 1 OR rating > 5) AS BIGINT) AS n_out_of_range,
       CAST(count_if(item_id NOT IN (SELECT item_id FROM item_catalog)) AS BIGINT) AS n_unknown_item,
       CAST(count_if(source IS NULL) AS BIGINT) AS n_null_source,
       CAST(count_if(received_at > rated_at + INTERVAL 1 HOUR) AS BIGINT) AS n_late,
       (SELECT count(*) FROM (SELECT user_id, item_id FROM ratings GROUP BY user_id, item_id
                              HAVING count(DISTINCT rated_at) >= 2)) AS n_rerated_pairs
FROM ratings"""

RATING_STATISTICS_CURRENT_SQL = "WITH " + CURRENT + """,
g AS (SELECT count(*) AS n_ratings, avg(rating) AS g FROM cur),
u AS (SELECT avg(rating) AS m FROM cur GROUP BY user_id),
i AS (SELECT avg(rating) AS m FROM cur GROUP BY item_id)
SELECT g.n_ratings, (SELECT count(*) FROM ratings) - g.n_ratings AS n_rejected, g.g AS global_mean,
       (SELECT min(m) FROM u) AS min_user_mean, (SELECT max(m) FROM u) AS max_user_mean,
       (SELECT avg(m) FROM u) AS avg_user_mean,
       (SELECT count_if(abs(m - g.g) < 0.5) / count(*) FROM u) AS share_close_users,
       (SELECT bool_and(abs(m - g.g) < 0.5) FROM u) AS all_close_users,
       (SELECT min(m) FROM i) AS min_item_mean, (SELECT max(m) FROM i) AS max_item_mean,
       (SELECT avg(m) FROM i) AS avg_item_mean,
       (SELECT count_if(abs(m - g.g) < 0.5) / count(*) FROM i) AS share_close_items,
       (SELECT bool_and(abs(m - g.g) < 0.5) FROM i) AS all_close_items
FROM g"""

MERGE_RATING_EVENTS_SQL = """
SELECT user_id, item_id, rating, rated_at, received_at AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                               ORDER BY rated_at DESC, received_at DESC, rating DESC NULLS LAST) AS rn
  FROM ratings WHERE rating IS NULL OR rating BETWEEN 1 AND 5
) WHERE rn = 1 AND rating IS NOT NULL"""

CHRONOLOGICAL_SPLIT_SQL = SPLIT + "\nSELECT * FROM split"

EVALUATE_ON_EVENT_LOG_SQL = SPLIT + """,
tr AS (SELECT user_id, item_id, rating FROM split WHERE split = 'train'),
te AS (SELECT user_id, item_id, rating FROM split WHERE split = 'test'),""" + FOUR_METHODS + """
SELECT method, count(*) AS n_test, avg(err) AS mae FROM errors GROUP BY method"""

FIT_BASELINE_MODEL_SQL = "WITH " + CURRENT + """,
um AS (SELECT user_id, count(*) AS n, avg(rating) AS m FROM cur GROUP BY user_id),
im AS (
  SELECT item_id, count(*) AS n, avg((rating - m) / """ + _SCALE.format(x="rating", m="m") + """) AS d
  FROM cur JOIN um USING (user_id) GROUP BY item_id
)
SELECT 'global' AS kind, CAST(NULL AS BIGINT) AS id, avg(rating) AS value, count(*) AS n FROM cur
UNION ALL SELECT 'user', user_id, m, n FROM um
UNION ALL SELECT 'item', item_id, d, n FROM im"""

APPROX_HEAVY_HITTER_ITEMS_SQL = "WITH " + EVENTS + """
SELECT item_id, count(*) AS approx_events FROM ev GROUP BY item_id
HAVING count(*) >= 0.005 * (SELECT count(*) FROM ev)"""

STREAM_INGEST_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_at, source, min(received_at) AS received_at
FROM ratings GROUP BY user_id, item_id, rating, rated_at, source"""

STREAM_GLOBAL_MEAN_SQL = "WITH " + EVENTS + """
SELECT count(*) AS n_events, avg(rating) AS global_mean, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items FROM ev"""

STREAM_ITEM_STATS_SQL = "WITH " + EVENTS + """
SELECT item_id, count(*) AS n_events, avg(rating) AS mean_rating FROM ev GROUP BY item_id"""

STREAM_USER_MEANS_SQL = "WITH " + EVENTS + """
SELECT user_id, count(*) AS n_events, avg(rating) AS user_mean FROM ev GROUP BY user_id"""

STREAM_TOP_ITEMS_SQL = "WITH " + EVENTS + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, item_id) AS INTEGER) AS rank, item_id,
       count(*) AS n_events, avg(rating) AS mean_rating
FROM ev GROUP BY item_id ORDER BY rank LIMIT 10"""

STREAM_CURRENT_RATINGS_SQL = MERGE_RATING_EVENTS_SQL

STREAM_DAILY_ITEM_COUNTS_SQL = "WITH " + EVENTS + """
SELECT CAST(rated_at AS DATE) AS day, item_id, count(*) AS n_events, avg(rating) AS mean_rating
FROM ev GROUP BY 1, 2"""

STREAM_ARRIVALS_PER_HOUR_SQL = """
SELECT date_trunc('hour', received_at) AS hour, source, count(*) AS n_rows,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS n_valid,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS mean_rating
FROM ratings GROUP BY 1, 2"""

STREAM_LATE_ARRIVALS_SQL = """
SELECT CAST(received_at AS DATE) AS day, count(*) AS n_rows,
       CAST(count_if(epoch_us(received_at) - epoch_us(rated_at) > 3600000000) AS BIGINT) AS n_late,
       CAST(count_if(epoch_us(received_at) - epoch_us(rated_at) > 2592000000000) AS BIGINT) AS n_very_late,
       CAST(trunc(max(epoch_us(received_at) - epoch_us(rated_at)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM ratings GROUP BY 1"""


EXPORT_RATING_FILES_SQL = SPLIT + """
SELECT CASE split WHEN 'train' THEN 'base' ELSE 'test' END AS file,
       row_number() OVER (PARTITION BY split ORDER BY user_id, item_id) AS line_no,
       concat_ws(chr(9), user_id, item_id,
                 CASE WHEN rating = floor(rating) THEN CAST(CAST(rating AS BIGINT) AS VARCHAR) ELSE CAST(rating AS VARCHAR) END,
                 epoch_us(rated_at) // 1000000) AS line
FROM split"""

RATING_HISTORY_SQL = """
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id, rated_at ORDER BY received_at DESC, rating DESC NULLS LAST) AS rn
  FROM ratings WHERE rating IS NULL OR rating BETWEEN 1 AND 5
), periods AS (
  SELECT user_id, item_id, rating, rated_at AS valid_from,
         lead(rated_at) OVER (PARTITION BY user_id, item_id ORDER BY rated_at) AS valid_to
  FROM latest WHERE rn = 1
)
SELECT * FROM periods WHERE rating IS NOT NULL"""

# Every catalogue item with each of its genres once.
ITEM_GENRES = """
ig AS (SELECT DISTINCT item_id, title, genre FROM (SELECT item_id, title, unnest(genres) AS genre FROM item_catalog) WHERE genre IS NOT NULL)"""

USER_GENRE_PROFILES_SQL = "WITH " + CURRENT + "," + ITEM_GENRES + """,
means AS (SELECT user_id, avg(rating) AS m FROM cur GROUP BY user_id)
SELECT user_id, genre, count(*) AS n_ratings, avg((rating - m) / """ + _SCALE.format(x="rating", m="m") + """) AS mean_deviation
FROM cur JOIN means USING (user_id) JOIN ig USING (item_id) GROUP BY user_id, genre"""

TOP_ITEMS_BY_GENRE_SQL = "WITH " + CURRENT + "," + ITEM_GENRES + """,
items AS (
  SELECT item_id, count(*) AS n_ratings, (sum(rating) + 25 * (SELECT avg(rating) FROM cur)) / (count(*) + 25) AS score
  FROM cur GROUP BY item_id
), ranked AS (
  SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, item_id) AS rank, item_id, title, n_ratings, score
  FROM items JOIN ig USING (item_id)
)
SELECT * FROM ranked WHERE rank <= 10"""

STREAM_RATING_BURSTS_SQL = """
WITH ev AS (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings),
breaks AS (
  SELECT *, coalesce(rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) > INTERVAL 30 MINUTE, false) AS new FROM ev
), numbered AS (
  SELECT *, count_if(new) OVER (PARTITION BY user_id ORDER BY rated_at) AS burst FROM breaks
)
SELECT user_id, min(rated_at) AS burst_start, max(rated_at) AS burst_end, count(*) AS n_events, count(DISTINCT item_id) AS n_items
FROM numbered GROUP BY user_id, burst HAVING count(*) >= 2"""

FIND_DUPLICATE_ITEMS_SQL = r"""
WITH words AS (
  SELECT item_id, released, unnest(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{N}]+')) AS word FROM item_catalog
), named AS (
  SELECT * FROM words WHERE item_id IN (SELECT item_id FROM words WHERE word <> 'unknown')
), pieces AS (
  SELECT DISTINCT item_id, released, (' ' || word || ' ')[i:i + 2] AS piece FROM named, unnest(range(1, length(word) + 1)) AS t(i)
), sized AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS n FROM pieces)
SELECT a.item_id, b.item_id AS other_id, count(*) / (any_value(a.n) + any_value(b.n) - count(*)) AS similarity,
       abs(any_value(b.released) - any_value(a.released)) AS days_apart
FROM sized a JOIN sized b ON a.piece = b.piece AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id HAVING count(*) >= 0.8 * (any_value(a.n) + any_value(b.n) - count(*))"""

_EARLIER = "ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING"

EVALUATE_OVER_TIME_SQL = "WITH " + CURRENT + f""",
a AS (SELECT *, avg(rating) OVER ({_EARLIER}) AS g FROM cur),
b AS (
  SELECT *, coalesce(avg(rating) OVER (PARTITION BY user_id {_EARLIER}), g) AS m,
         coalesce(avg(rating) OVER (PARTITION BY item_id {_EARLIER}), g) AS q
  FROM a
), c AS (SELECT *, (rating - m) / {_SCALE.format(x="rating", m="m")} AS z FROM b),
d AS (SELECT *, coalesce(avg(z) OVER (PARTITION BY item_id {_EARLIER}), g) AS d FROM c),
p AS (
  SELECT CAST(date_trunc('month', rated_at) AS DATE) AS month, rating, g AS global, m AS per_user, q AS per_item,
         m + d * {_SCALE.format(x="m + d", m="m")} AS baseline
  FROM d WHERE g IS NOT NULL
)
SELECT month, method, count(*) AS n_ratings, avg(abs(rating - p)) AS mae
FROM p UNPIVOT (p FOR method IN (global, per_user, per_item, baseline)) GROUP BY month, method"""
