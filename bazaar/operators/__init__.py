"""Reusable DataFrame operators built from Spark's relational primitives.

``dedupe``        -- keep the first row per key (skew-safe aggregation)
``weighted_top``  -- the value with the largest summed weight per key
``ordered``       -- positions, running sums and previous values in order, at any skew
``checks``        -- data-quality checks returning their violations
``geo``           -- great-circle distance
``nearest``       -- the nearest places on the globe
``similar``       -- the most similar known text by edit distance
"""

from bazaar.operators.dedupe import Order, keep_first
from bazaar.operators.ordered import scan_in_order
from bazaar.operators.weighted_top import top_by_weight

__all__ = ["Order", "keep_first", "scan_in_order", "top_by_weight"]
