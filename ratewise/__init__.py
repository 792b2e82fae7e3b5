"""ratewise: ratings analytics on Spark DataFrames.

From a table of (user, item, rating) the library computes global, per-user and
per-item statistics; predicts unseen ratings with constant, global-mean,
user-mean, item-mean and normalized-deviation baseline models; compares them
by mean absolute error; and recommends unrated items, optionally shrunk by
popularity.  Every operator is a lazy DataFrame-to-DataFrame function built
from Spark's own expressions, so Catalyst plans, prunes and pushes down the
whole job and nothing passes through the Python workers on the hot path.

Sub-packages:

* ``ratewise.sources``   -- parsing of raw exports, sheets and the event log; report sinks
* ``ratewise.functions`` -- Column expressions (scale, deviation, scores, tie keys)
* ``ratewise.operators`` -- statistics, models, evaluation, recommendation, sketches
* ``ratewise.plans``     -- end-to-end jobs over a folder of Parquet tables
* ``ratewise.streaming`` -- Structured Streaming jobs over the rating event log
"""

__version__ = "0.1.0"
