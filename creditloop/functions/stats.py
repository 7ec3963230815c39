"""Tail probability of Student's t distribution, as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def t_test_p_value(t: Column, df: Column) -> Column:
    """Two-sided p-value of a t statistic with ``df`` degrees of freedom.

    It is the regularised incomplete beta function ``I_x(df / 2, 1 / 2)`` at
    ``x = df / (df + t * t)``, from the mathematics library that Spark ships with.
    """
    df = df.cast("double")
    value = F.java_method(
        F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"), df / (df + t * t), df / 2, F.lit(0.5)
    )
    return F.when(t.isNotNull() & (df >= 1), value.cast("double"))
