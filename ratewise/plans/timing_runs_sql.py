"""DuckDB statements of what the run-time jobs return, over ``timing_runs``."""

DURATION_SUMMARY_SQL = """
SELECT session_id, method, count(*) AS n_runs, CAST(count_if(duration_us IS NULL) AS BIGINT) AS n_failed,
       min(duration_us) AS min_us, max(duration_us) AS max_us, avg(duration_us) AS mean_us,
       stddev_pop(duration_us) AS stddev_us
FROM timing_runs GROUP BY session_id, method"""

DURATION_RATIO_SQL = """
SELECT session_id,
       CASE WHEN avg(duration_us) FILTER (WHERE method = 'global') = 0 THEN NULL
            ELSE avg(duration_us) FILTER (WHERE method = 'baseline')
                 / avg(duration_us) FILTER (WHERE method = 'global') END AS ratio
FROM timing_runs GROUP BY session_id"""

TIMING_REPORT_SQL = """
WITH m AS (
  SELECT method, count(*) AS n_runs, CAST(count_if(duration_us IS NULL) AS BIGINT) AS n_failed,
         min(duration_us) AS min_us, max(duration_us) AS max_us, avg(duration_us) AS mean_us,
         stddev_pop(duration_us) AS stddev_us
  FROM timing_runs GROUP BY method
), ref AS (SELECT avg(duration_us) AS ref FROM timing_runs WHERE method = 'global')
SELECT m.*, CASE WHEN ref.ref = 0 THEN NULL ELSE m.mean_us / ref.ref END AS ratio_to_global FROM m, ref"""
