"""tidemark: a monthly intensity index of reported maritime conflict, built on Spark.

Daily archives of machine-coded news events are decoded, filtered to the watched
disputes, collapsed into distinct events and turned into a monthly index normalised by
feed volume, rebased to a base year, combined, smoothed and banded. Every step is a
DataFrame operation, and every series step works for one series or many keyed series.
"""

from tidemark.spec import DEFAULT_SPEC, IndexSpec, Weights

__all__ = ["DEFAULT_SPEC", "IndexSpec", "Weights"]
