"""Column expressions shared by the jobs.

Every helper returns a :class:`pyspark.sql.Column` built from Spark's built-in
functions, so expressions stay inside the JVM and whole-stage code generation.
"""

from bazaar.functions.money import round_cents
from bazaar.functions.text import title_case, trim_unicode
from bazaar.functions.time import elapsed_days, month_start, utc_date

__all__ = ["round_cents", "title_case", "trim_unicode", "elapsed_days", "month_start", "utc_date"]
