"""DuckDB statements of what the export jobs return, over the tables as views.

Each constant is a complete query over ``rating_lines`` (and, where named,
``timing_runs``); tests compare the Spark jobs with them.  ``VALID_LINES``
restates the line rules: split on tabs, trim characters up to U+0020, at
least three fields, integer ids that fit BIGINT, a decimal rating.
"""

# Parsed lines: every line with its trimmed fields and a validity flag.
PARSED_LINES = r"""
parsed AS (
  SELECT line_id, file,
         len(f) AS n_fields,
         regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS u,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS i,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS r
  FROM (SELECT line_id, file, string_split(line, chr(9)) AS f FROM rating_lines)
), checked AS (
  SELECT line_id, file, u, i, r,
         n_fields >= 3
         AND regexp_full_match(u, '[+-]?[0-9]+') AND TRY_CAST(u AS BIGINT) IS NOT NULL
         AND regexp_full_match(i, '[+-]?[0-9]+') AND TRY_CAST(i AS BIGINT) IS NOT NULL
         AND regexp_full_match(r, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AS ok
  FROM parsed
)"""

# A, T and E: valid lines of both files, of 'base' and of 'test'.
VALID_LINES = PARSED_LINES + r""",
a AS (
  SELECT line_id, file, CAST(u AS BIGINT) AS user_id, CAST(i AS BIGINT) AS item_id, CAST(r AS DOUBLE) AS rating
  FROM checked WHERE ok
), t AS (SELECT * FROM a WHERE file = 'base'),
e AS (SELECT * FROM a WHERE file = 'test')"""

# The baseline model on T and the test rows with every feature attached.
BASELINE_FEATURES = VALID_LINES + r""",
g AS (SELECT avg(rating) AS g FROM t),
um AS (SELECT user_id, avg(rating) AS user_mean FROM t GROUP BY user_id),
dev AS (
  SELECT t.*, um.user_mean,
         (t.rating - um.user_mean) / CASE WHEN t.rating > um.user_mean THEN 5 - um.user_mean
                                          WHEN t.rating < um.user_mean THEN um.user_mean - 1 ELSE 1 END AS deviation
  FROM t JOIN um USING (user_id)
),
im AS (SELECT item_id, count(*) AS n_ratings, avg(rating) AS item_mean, avg(deviation) AS item_deviation
       FROM dev GROUP BY item_id),
feat AS (
  SELECT e.line_id, e.user_id, e.item_id, e.rating, um.user_mean, im.item_mean, im.item_deviation, g.g,
         coalesce(um.user_mean, g.g) AS m
  FROM e LEFT JOIN um USING (user_id) LEFT JOIN im USING (item_id) CROSS JOIN g
),
scored AS (
  SELECT *,
         CAST(3.0 AS DOUBLE) AS p_constant, g AS p_global, m AS p_per_user, coalesce(item_mean, g) AS p_per_item,
         m + coalesce(item_deviation, g) * CASE WHEN m + coalesce(item_deviation, g) > m THEN 5 - m
                                                WHEN m + coalesce(item_deviation, g) < m THEN m - 1 ELSE 1 END
           AS p_baseline,
         m + coalesce(item_deviation, 0) * CASE WHEN m + coalesce(item_deviation, 0) > m THEN 5 - m
                                                WHEN m + coalesce(item_deviation, 0) < m THEN m - 1 ELSE 1 END
           AS p_baseline_neutral
  FROM feat
)"""

READ_RATINGS_SQL = "WITH " + VALID_LINES + "\nSELECT line_id, file, user_id, item_id, rating FROM a"

CHECK_ROW_COUNT_SQL = "WITH " + VALID_LINES + """
SELECT 'base' AS file, count(*) AS n_rows, CAST(NULL AS BIGINT) AS expected, CAST(NULL AS BOOLEAN) AS ok FROM t"""

GLOBAL_MEAN_SQL = "WITH " + VALID_LINES + "\nSELECT count(*) AS n_ratings, avg(rating) AS global_mean FROM a"

USER_MEANS_SQL = "WITH " + VALID_LINES + """
SELECT user_id, count(*) AS n_ratings, avg(rating) AS user_mean FROM a GROUP BY user_id"""

ITEM_MEANS_SQL = "WITH " + VALID_LINES + """
SELECT item_id, count(*) AS n_ratings, avg(rating) AS item_mean FROM a GROUP BY item_id"""

USER_MEAN_SUMMARY_SQL = "WITH " + VALID_LINES + """
SELECT count(*) AS n_users, min(m) AS min_user_mean, max(m) AS max_user_mean, avg(m) AS avg_user_mean
FROM (SELECT avg(rating) AS m FROM a GROUP BY user_id)"""

ITEM_MEAN_SUMMARY_SQL = "WITH " + VALID_LINES + """
SELECT count(*) AS n_items, min(m) AS min_item_mean, max(m) AS max_item_mean, avg(m) AS avg_item_mean
FROM (SELECT avg(rating) AS m FROM a GROUP BY item_id)"""

USER_CLOSENESS_SQL = "WITH " + VALID_LINES + """
SELECT count(*) AS n_users, CAST(count_if(abs(m - g) < 0.5) AS BIGINT) AS n_close,
       count_if(abs(m - g) < 0.5) / count(*) AS share_close, bool_and(abs(m - g) < 0.5) AS all_close
FROM (SELECT avg(rating) AS m FROM a GROUP BY user_id) CROSS JOIN (SELECT avg(rating) AS g FROM a)"""

ITEM_CLOSENESS_SQL = "WITH " + VALID_LINES + """
SELECT count(*) AS n_items, CAST(count_if(abs(m - g) < 0.5) AS BIGINT) AS n_close,
       count_if(abs(m - g) < 0.5) / count(*) AS share_close, bool_and(abs(m - g) < 0.5) AS all_close
FROM (SELECT avg(rating) AS m FROM a GROUP BY item_id) CROSS JOIN (SELECT avg(rating) AS g FROM a)"""

CLOSE_TO_GLOBAL_SQL = "WITH " + VALID_LINES + """, g AS (SELECT avg(rating) AS g FROM a)
SELECT 'user' AS kind, user_id AS id, m AS mean_rating
FROM (SELECT user_id, avg(rating) AS m FROM a GROUP BY user_id) CROSS JOIN g WHERE abs(m - g) < 0.5
UNION ALL
SELECT 'item' AS kind, item_id AS id, m AS mean_rating
FROM (SELECT item_id, avg(rating) AS m FROM a GROUP BY item_id) CROSS JOIN g WHERE abs(m - g) < 0.5"""

STATISTICS_REPORT_SQL = "WITH " + VALID_LINES + """,
g AS (SELECT count(*) AS n_ratings, avg(rating) AS g FROM a),
u AS (SELECT avg(rating) AS m FROM a GROUP BY user_id),
i AS (SELECT avg(rating) AS m FROM a GROUP BY item_id)
SELECT g.n_ratings, (SELECT count(*) FROM checked WHERE NOT ok) AS n_rejected, g.g AS global_mean,
       (SELECT min(m) FROM u) AS min_user_mean, (SELECT max(m) FROM u) AS max_user_mean,
       (SELECT avg(m) FROM u) AS avg_user_mean,
       (SELECT count_if(abs(m - g.g) < 0.5) / count(*) FROM u) AS share_close_users,
       (SELECT bool_and(abs(m - g.g) < 0.5) FROM u) AS all_close_users,
       (SELECT min(m) FROM i) AS min_item_mean, (SELECT max(m) FROM i) AS max_item_mean,
       (SELECT avg(m) FROM i) AS avg_item_mean,
       (SELECT count_if(abs(m - g.g) < 0.5) / count(*) FROM i) AS share_close_items,
       (SELECT bool_and(abs(m - g.g) < 0.5) FROM i) AS all_close_items
FROM g"""

# The report written to a folder reads back as it was.
WRITE_REPORT_SQL = STATISTICS_REPORT_SQL

NORMALIZED_DEVIATIONS_SQL = "WITH " + BASELINE_FEATURES + """
SELECT line_id, user_id, item_id, rating, user_mean, deviation FROM dev"""

ITEM_DEVIATIONS_SQL = "WITH " + BASELINE_FEATURES + "\nSELECT item_id, n_ratings, item_deviation FROM im"

BASELINE_FEATURES_SQL = "WITH " + BASELINE_FEATURES + """
SELECT line_id, user_id, item_id, user_mean, item_deviation FROM feat"""


def _prediction_sql(column: str) -> str:
    return "WITH " + BASELINE_FEATURES + f"\nSELECT line_id, user_id, item_id, {column} AS prediction FROM scored"


PREDICT_CONSTANT_SQL = _prediction_sql("p_constant")
PREDICT_GLOBAL_SQL = _prediction_sql("p_global")
PREDICT_USER_MEAN_SQL = _prediction_sql("p_per_user")
PREDICT_ITEM_MEAN_SQL = _prediction_sql("p_per_item")
PREDICT_BASELINE_SQL = _prediction_sql("p_baseline")
PREDICT_BASELINE_NEUTRAL_SQL = _prediction_sql("p_baseline_neutral")

PREDICTION_ERRORS_SQL = "WITH " + BASELINE_FEATURES + """
SELECT line_id, user_id, item_id, rating, p_baseline AS prediction, abs(rating - p_baseline) AS abs_error
FROM scored"""

MAE_SQL = "WITH " + BASELINE_FEATURES + "\nSELECT count(*) AS n_test, avg(abs(rating - p_baseline)) AS mae FROM scored"

MAE_CONSTANT_SQL = "WITH " + VALID_LINES + "\nSELECT count(*) AS n_test, avg(abs(rating - CAST(3.0 AS DOUBLE))) AS mae FROM e"

COMPARE_METHODS_SQL = "WITH " + BASELINE_FEATURES + """
SELECT method, count(*) AS n_test, avg(abs(rating - p)) AS mae
FROM (
  SELECT rating, 'global' AS method, p_global AS p FROM scored
  UNION ALL SELECT rating, 'per_user', p_per_user FROM scored
  UNION ALL SELECT rating, 'per_item', p_per_item FROM scored
  UNION ALL SELECT rating, 'baseline', p_baseline FROM scored
) GROUP BY method"""

MAE_BY_COLD_START_CASE_SQL = "WITH " + BASELINE_FEATURES + """,
cased AS (
  SELECT *, CASE WHEN user_mean IS NOT NULL AND item_mean IS NOT NULL THEN 'known'
                 WHEN item_mean IS NOT NULL THEN 'unseen_user'
                 WHEN user_mean IS NOT NULL THEN 'unseen_item' ELSE 'unseen_both' END AS "case"
  FROM scored
)
SELECT method, "case", count(*) AS n_test, avg(abs(rating - p)) AS mae
FROM (
  SELECT rating, "case", 'constant' AS method, p_constant AS p FROM cased
  UNION ALL SELECT rating, "case", 'global', p_global FROM cased
  UNION ALL SELECT rating, "case", 'per_user', p_per_user FROM cased
  UNION ALL SELECT rating, "case", 'per_item', p_per_item FROM cased
  UNION ALL SELECT rating, "case", 'baseline', p_baseline FROM cased
  UNION ALL SELECT rating, "case", 'baseline_neutral', p_baseline_neutral FROM cased
) GROUP BY method, "case"
"""

# Band lower ends are the largest power of two not above the training count.
def _mae_by_band_sql(key: str, counts: str, n_keys: str) -> str:
    return "WITH " + BASELINE_FEATURES + f""",
bc AS ({counts}),
banded AS (
  SELECT s.*, CASE WHEN bc.n IS NULL THEN 0 ELSE CAST(1 AS BIGINT) << (length(bin(bc.n)) - 1) END AS band_min
  FROM scored s LEFT JOIN bc USING ({key})
)
SELECT method, band_min, CASE WHEN band_min = 0 THEN 0 ELSE 2 * band_min - 1 END AS band_max,
       count(DISTINCT {key}) AS {n_keys}, count(*) AS n_test, avg(abs(rating - p)) AS mae
FROM (
  SELECT {key}, rating, band_min, 'constant' AS method, p_constant AS p FROM banded
  UNION ALL SELECT {key}, rating, band_min, 'global', p_global FROM banded
  UNION ALL SELECT {key}, rating, band_min, 'per_user', p_per_user FROM banded
  UNION ALL SELECT {key}, rating, band_min, 'per_item', p_per_item FROM banded
  UNION ALL SELECT {key}, rating, band_min, 'baseline', p_baseline FROM banded
  UNION ALL SELECT {key}, rating, band_min, 'baseline_neutral', p_baseline_neutral FROM banded
) GROUP BY method, band_min
"""


MAE_BY_USER_ACTIVITY_SQL = _mae_by_band_sql("user_id", "SELECT user_id, count(*) AS n FROM t GROUP BY user_id", "n_users")
MAE_BY_ITEM_POPULARITY_SQL = _mae_by_band_sql("item_id", "SELECT item_id, count(*) AS n FROM t GROUP BY item_id", "n_items")

ITEM_COLD_START_REPORT_SQL = "WITH " + BASELINE_FEATURES + """
SELECT s.item_id, coalesce(im.n_ratings, 0) AS n_train, count(*) AS n_test,
       avg(abs(s.rating - s.p_baseline)) AS mae_baseline,
       avg(abs(s.rating - s.p_baseline_neutral)) AS mae_baseline_neutral
FROM scored s LEFT JOIN im USING (item_id)
GROUP BY s.item_id, im.n_ratings"""

PREDICTION_CHECKSUM_SQL = "WITH " + BASELINE_FEATURES + """
SELECT method, count(*) AS n_predictions, sum(p) AS prediction_sum
FROM (
  SELECT 'constant' AS method, p_constant AS p FROM scored
  UNION ALL SELECT 'global', p_global FROM scored
  UNION ALL SELECT 'per_user', p_per_user FROM scored
  UNION ALL SELECT 'per_item', p_per_item FROM scored
  UNION ALL SELECT 'baseline', p_baseline FROM scored
) GROUP BY method"""

CHECK_ALIGNMENT_SQL = "WITH " + VALID_LINES + """,
pairs AS (SELECT DISTINCT user_id, item_id FROM e),
counts AS (
  SELECT (SELECT count(*) FROM e) AS n_truth, (SELECT count(*) FROM pairs) AS n_predictions,
         (SELECT count(*) FROM e JOIN pairs USING (user_id, item_id)) AS n_joined
)
SELECT n_truth, n_predictions, n_joined, n_truth = n_predictions AND n_truth = n_joined AS ok FROM counts"""


PREDICT_FROM_GENRES_SQL = "WITH " + BASELINE_FEATURES + """,
ig AS (SELECT DISTINCT item_id, genre FROM (SELECT item_id, unnest(genres) AS genre FROM item_catalog) WHERE genre IS NOT NULL),
gd AS (SELECT user_id, genre, deviation AS z FROM dev JOIN ig USING (item_id)),
common AS (SELECT genre, avg(z) AS a FROM gd GROUP BY genre),
own AS (SELECT user_id, genre, sum(z) AS z, count(*) AS n FROM gd GROUP BY user_id, genre),
liking AS (
  SELECT line_id, avg((coalesce(own.z, 0) + 10 * coalesce(a, 0)) / (coalesce(own.n, 0) + 10)) AS d
  FROM e JOIN ig USING (item_id) LEFT JOIN own USING (user_id, genre) LEFT JOIN common USING (genre) GROUP BY line_id
), moved AS (SELECT line_id, user_id, item_id, m, coalesce(d, 0) AS d FROM feat LEFT JOIN liking USING (line_id))
SELECT line_id, user_id, item_id, m + d * CASE WHEN m + d > m THEN 5 - m WHEN m + d < m THEN m - 1 ELSE 1 END AS prediction
FROM moved"""
