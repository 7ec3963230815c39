"""creditloop: the data loop around a binary risk model, as Spark jobs.

Prepare applications into a dated training table, split it by time, fit and
compare boosted-tree classifiers, validate and score requests in bulk or as a
stream, log predictions, and measure feature drift (PSI) to decide when to
retrain.  Every operator is a function from DataFrames to DataFrames.
"""

from creditloop.config import FeatureSpec, RISK_SPEC

__all__ = ["FeatureSpec", "RISK_SPEC"]
