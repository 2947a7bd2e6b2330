"""Column expressions shared by the operators: cell parsing and exact rounding."""

from panelcraft.functions.cells import (
    NUMBER_PATTERN,
    cell_number,
    is_numeric,
    lenient_number,
)
from panelcraft.functions.rounding import rounded_ratio, rounded_mean_of

__all__ = [
    "NUMBER_PATTERN",
    "cell_number",
    "is_numeric",
    "lenient_number",
    "rounded_ratio",
    "rounded_mean_of",
]
