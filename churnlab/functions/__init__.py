"""Column expressions: missing-value tests, exact text keys, metrics, split hash."""

from churnlab.functions.columns import (
    all_missing,
    as_double,
    category_text,
    column_types,
    exact_text,
    is_float_type,
    is_missing,
    mean_of,
    qcol,
    quote,
    type_name,
)
from churnlab.functions.hashing import split_hash, train_threshold

__all__ = [
    "all_missing",
    "as_double",
    "category_text",
    "column_types",
    "exact_text",
    "is_float_type",
    "is_missing",
    "mean_of",
    "qcol",
    "quote",
    "split_hash",
    "train_threshold",
    "type_name",
]
