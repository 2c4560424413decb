"""Money arithmetic on double columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_cents(c: Column) -> Column:
    """Round a double amount to cents, half away from zero.

    The value is scaled by 100 and rounded as a whole number, so a binary
    double such as 1.005 (really 1.00499...) rounds down, as it does in most
    SQL engines. NULL stays NULL and NaN stays NaN.
    """
    return F.round(c * F.lit(100.0)) / F.lit(100.0)
