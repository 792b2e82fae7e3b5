"""DuckDB statements of what the sheet jobs return, over the tables as views.

``SHEET_LINES`` restates the sheet rules: drop trailing commas, split on
commas, trim characters up to U+0020; three fields make a rated line whose
rating must be a number in [1, 5], any other count a candidate.  The
single-user statements use the smallest sheet user id as the target.
"""

from ratewise.plans.exports_sql import VALID_LINES

SHEET_LINES = r"""
sheet_fields AS (
  SELECT user_id, line_no,
         list_transform(string_split(regexp_replace(line, ',+$', ''), ','),
                        lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
  FROM rating_sheets
), sheet_checked AS (
  SELECT user_id, line_no, len(f) = 3 AS rated, f[1] AS item_txt, f[2] AS title, f[3] AS third FROM sheet_fields
), sheet AS (
  SELECT user_id, line_no, TRY_CAST(item_txt AS BIGINT) AS item_id, title,
         CASE WHEN rated THEN TRY_CAST(third AS DOUBLE) END AS rating
  FROM sheet_checked
  WHERE regexp_full_match(item_txt, '[+-]?[0-9]+') AND TRY_CAST(item_txt AS BIGINT) IS NOT NULL
    AND (NOT rated OR (regexp_full_match(third, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                       AND TRY_CAST(third AS DOUBLE) BETWEEN 1 AND 5))
)"""

SHEET_QUALITY_REPORT_SQL = "WITH " + SHEET_LINES + r""",
classed AS (
  SELECT user_id, rated,
         CASE WHEN NOT coalesce(regexp_full_match(item_txt, '[+-]?[0-9]+') AND TRY_CAST(item_txt AS BIGINT) IS NOT NULL,
                                false)
                THEN 'item'
              WHEN rated AND third = '' THEN 'blank'
              WHEN rated AND NOT coalesce(
                     regexp_full_match(third, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                     AND TRY_CAST(third AS DOUBLE) IS NOT NULL, false)
                THEN 'number'
              WHEN rated AND NOT TRY_CAST(third AS DOUBLE) BETWEEN 1 AND 5 THEN 'range'
         END AS reason
  FROM sheet_checked
)
SELECT user_id, count(*) AS n_lines,
       count(*) FILTER (WHERE reason IS NULL AND rated) AS n_rated,
       count(*) FILTER (WHERE reason IS NULL AND NOT rated) AS n_candidates,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected,
       count(*) FILTER (WHERE reason = 'item') AS rejected_item_id,
       count(*) FILTER (WHERE reason = 'blank') AS rejected_blank_rating,
       count(*) FILTER (WHERE reason = 'number') AS rejected_not_a_number,
       count(*) FILTER (WHERE reason = 'range') AS rejected_out_of_range
FROM classed GROUP BY user_id"""

READ_SHEET_SQL = "WITH " + SHEET_LINES + "\nSELECT user_id, line_no, item_id, title, rating FROM sheet"

SHEET_RATINGS_SQL = "WITH " + SHEET_LINES + "\nSELECT user_id, item_id, rating FROM sheet WHERE rating IS NOT NULL"

SHEET_CANDIDATES_SQL = "WITH " + SHEET_LINES + "\nSELECT user_id, item_id FROM sheet WHERE rating IS NULL"

CANDIDATE_TITLES_SQL = "WITH " + SHEET_LINES + "\nSELECT user_id, item_id, title FROM sheet WHERE rating IS NULL"

# The target's ratings added to all valid export rows, the baseline fitted
# on them, and every distinct candidate scored with popularity counts.
TARGET_SCORES = VALID_LINES + "," + SHEET_LINES + r""",
target AS (SELECT min(user_id) AS target FROM rating_sheets),
ts AS (SELECT sheet.* FROM sheet, target WHERE sheet.user_id = target.target),
r AS (SELECT user_id, item_id, rating FROM a UNION ALL SELECT user_id, item_id, rating FROM ts WHERE rating IS NOT NULL),
rg AS (SELECT avg(rating) AS g FROM r),
rum AS (SELECT user_id, avg(rating) AS user_mean FROM r GROUP BY user_id),
rdev AS (
  SELECT r.item_id,
         (r.rating - rum.user_mean) / CASE WHEN r.rating > rum.user_mean THEN 5 - rum.user_mean
                                           WHEN r.rating < rum.user_mean THEN rum.user_mean - 1 ELSE 1 END AS deviation
  FROM r JOIN rum USING (user_id)
),
rim AS (SELECT item_id, count(*) AS n, avg(deviation) AS d FROM rdev GROUP BY item_id),
rmax AS (SELECT max(n) AS max_n FROM rim),
cands AS (SELECT item_id, arg_min_null(title, line_no) AS title FROM ts WHERE rating IS NULL GROUP BY item_id),
cm AS (
  SELECT cands.item_id, cands.title, coalesce((SELECT user_mean FROM rum, target WHERE rum.user_id = target.target),
                                              rg.g) AS m,
         coalesce(rim.d, rg.g) AS d, coalesce(rim.n, 0) AS n, rmax.max_n
  FROM cands LEFT JOIN rim USING (item_id) CROSS JOIN rg CROSS JOIN rmax
),
scores AS (
  SELECT item_id, title, n, max_n,
         m + d * CASE WHEN m + d > m THEN 5 - m WHEN m + d < m THEN m - 1 ELSE 1 END AS score
  FROM cm
),
adjusted AS (
  SELECT *, greatest(1.0, score * pow(n / max_n, 0.0625)) AS adjusted_score FROM scores WHERE n > 0
)"""

APPEND_RATINGS_SQL = "WITH " + TARGET_SCORES + "\nSELECT user_id, item_id, rating FROM r"

ITEM_POPULARITY_SQL = "WITH " + TARGET_SCORES + "\nSELECT item_id, count(*) AS n_ratings FROM r GROUP BY item_id"

POPULARITY_SUMMARY_SQL = "WITH " + TARGET_SCORES + """
SELECT count(*) AS n_items, min(n) AS min_n, max(n) AS max_n, avg(n) AS mean_n, stddev_pop(n) AS stddev_n
FROM (SELECT count(*) AS n FROM r GROUP BY item_id)"""

ATTACH_TITLES_SQL = "WITH " + TARGET_SCORES + "\nSELECT item_id, title, score FROM scores"

POPULARITY_ADJUSTED_SQL = "WITH " + TARGET_SCORES + """
SELECT item_id, score, n AS n_ratings, adjusted_score FROM adjusted"""

RECOMMEND_TOP_K_SQL = "WITH " + TARGET_SCORES + """
SELECT CAST(row_number() OVER (ORDER BY round(score, 9) DESC, item_id) AS INTEGER) AS rank, item_id, title, score
FROM scores ORDER BY rank LIMIT 5"""

RECOMMEND_POPULAR_TOP_K_SQL = "WITH " + TARGET_SCORES + """
SELECT CAST(row_number() OVER (ORDER BY round(adjusted_score, 9) DESC, item_id) AS INTEGER) AS rank, item_id, title,
       adjusted_score AS score
FROM adjusted ORDER BY rank LIMIT 5"""

RECOMMENDATION_REPORT_SQL = "WITH " + TARGET_SCORES + """,
plain AS (
  SELECT 'plain' AS list, CAST(row_number() OVER (ORDER BY round(score, 9) DESC, item_id) AS INTEGER) AS rank,
         item_id, title, score FROM scores
), pop AS (
  SELECT 'adjusted' AS list,
         CAST(row_number() OVER (ORDER BY round(adjusted_score, 9) DESC, item_id) AS INTEGER) AS rank,
         item_id, title, adjusted_score AS score FROM adjusted
)
SELECT * FROM plain WHERE rank <= 5 UNION ALL SELECT * FROM pop WHERE rank <= 5"""

POPULARITY_EXPONENT_SWEEP_SQL = "WITH " + TARGET_SCORES + """,
sweep AS (
  SELECT e.exponent, s.item_id, greatest(1.0, s.score * pow(s.n / s.max_n, e.exponent)) AS score
  FROM scores s CROSS JOIN (VALUES (0.0), (0.0625), (0.125), (0.25), (0.5), (1.0)) AS e(exponent)
  WHERE s.n > 0
), ranked AS (
  SELECT CAST(exponent AS DOUBLE) AS exponent,
         CAST(row_number() OVER (PARTITION BY exponent ORDER BY round(score, 9) DESC, item_id) AS INTEGER) AS rank,
         item_id, score FROM sweep
)
SELECT * FROM ranked WHERE rank <= 5"""


# Lines that go on with the exact title of the catalogue item they name are read by it, all others as they are.
REPAIR_RATING_SHEETS_SQL = "WITH " + SHEET_LINES + r""",
parts AS (
  SELECT user_id, line_no, regexp_replace(line[:strpos(line, ',') - 1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS head,
         regexp_replace(line[strpos(line, ',') + 1:], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS body
  FROM rating_sheets WHERE contains(line, ',')
), titles AS (
  SELECT item_id, regexp_replace(title, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title FROM item_catalog
), guided AS (
  SELECT user_id, line_no, item_id, title, body[length(title) + 1:] AS rest
  FROM parts JOIN titles ON regexp_full_match(head, '[+-]?[0-9]+') AND TRY_CAST(head AS BIGINT) = item_id
  WHERE starts_with(body, title) AND regexp_matches(body[length(title) + 1:], '^[\x00-\x20]*(,|$)')
), rated AS (
  SELECT *, regexp_replace(rest, '^[,\x00-\x20]+|[,\x00-\x20]+$', '', 'g') AS stated FROM guided
), read AS (
  SELECT user_id, line_no, item_id, title, TRY_CAST(stated AS DOUBLE) AS rating FROM rated
  WHERE stated = '' OR (regexp_full_match(stated, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                        AND TRY_CAST(stated AS DOUBLE) BETWEEN 1 AND 5)
)
SELECT r.*, NOT EXISTS (
         FROM sheet s WHERE s.user_id = r.user_id AND s.line_no = r.line_no AND s.title IS NOT DISTINCT FROM r.title
                        AND s.rating IS NOT DISTINCT FROM r.rating) AS repaired
FROM read r
UNION ALL
SELECT s.*, false FROM sheet s WHERE NOT EXISTS (FROM guided g WHERE g.user_id = s.user_id AND g.line_no = s.line_no)"""
