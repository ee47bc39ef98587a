"""Reading class labels as they are written in batch files.

A label is written as text.  After trimming spaces it must read as a decimal
number equal to one of the class ids ('3.0' is 3); anything else is kept out
of training and scoring and can be quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"

REASON_OK = "ok"
REASON_MISSING = "missing"
REASON_NOT_A_NUMBER = "not_a_number"
REASON_UNKNOWN_CLASS = "unknown_class"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _value(label) -> tuple[Column, Column]:
    trimmed = F.trim(_col(label))
    is_number = trimmed.rlike(DECIMAL_NUMBER)
    return trimmed, F.when(is_number, trimmed.try_cast("double"))


def label_reason(label, n_classes: int = 6) -> Column:
    """'ok', 'missing', 'not_a_number' or 'unknown_class' for a written label."""
    trimmed, value = _value(label)
    known = (value == F.floor(value)) & (value >= 0) & (value <= n_classes - 1)
    return (F.when(_col(label).isNull() | (trimmed == ""), F.lit(REASON_MISSING))
            .when(value.isNull(), F.lit(REASON_NOT_A_NUMBER))
            .when(~known, F.lit(REASON_UNKNOWN_CLASS))
            .otherwise(F.lit(REASON_OK)))


def label_id(label, n_classes: int = 6) -> Column:
    """The integer class id of a valid label, else null."""
    _, value = _value(label)
    known = (value == F.floor(value)) & (value >= 0) & (value <= n_classes - 1)
    return F.when(known, value.cast("int"))
