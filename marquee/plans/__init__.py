"""End-to-end queries and jobs.

Every public function here takes ``(spark, root)``, where ``root`` is the folder
holding the input Parquet tables (``landing_lines``, ``landing_arrays``,
``feed_pages``, ``crawl_runs``, ``performer_roster``), and returns a DataFrame.
Jobs that store tables write them under a fresh folder inside the session's
shared checkpoint folder and return what they stored, read back.
"""

from datetime import datetime

# Time of a run: load dates and dimension effective dates use it, so
# reruns of one load produce identical rows.
DEFAULT_AS_OF = datetime(2025, 1, 15, 0, 0, 0)
