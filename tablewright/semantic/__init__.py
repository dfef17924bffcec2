"""The semantic layer: define measures, dimensions, segments and joins once and query them by name."""

from tablewright.semantic.distinct import DistinctRollup
from tablewright.semantic.layer import Metric, Periods, SemanticLayer
from tablewright.semantic.model import (
    Dimension,
    Flow,
    Join,
    Measure,
    On,
    Ratio,
    Segment,
    SemanticModel,
    Simple,
    Stock,
)
from tablewright.semantic.rollup import Rollup

__all__ = [
    "Dimension",
    "DistinctRollup",
    "Flow",
    "Join",
    "Measure",
    "Metric",
    "On",
    "Periods",
    "Ratio",
    "Rollup",
    "Segment",
    "SemanticLayer",
    "SemanticModel",
    "Simple",
    "Stock",
]
