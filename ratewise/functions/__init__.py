"""Column expressions shared by the operators.

All helpers return ``pyspark.sql.Column`` objects, so they compile into
whole-stage generated code together with the surrounding projection.
"""

from ratewise.functions.scores import (
    LOW,
    HIGH,
    baseline_score,
    deviation,
    popularity_score,
    scale,
    tie_key,
)
from ratewise.functions.text import (
    is_decimal_text,
    is_integer_text,
    strip_controls,
)

__all__ = [
    "LOW",
    "HIGH",
    "baseline_score",
    "deviation",
    "popularity_score",
    "scale",
    "tie_key",
    "is_decimal_text",
    "is_integer_text",
    "strip_controls",
]
