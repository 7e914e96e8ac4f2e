"""Unit conversions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fahrenheit_to_celsius(temp_f: Column) -> Column:
    """``(t - 32) * (5.0 / 9.0)``, evaluated in that order."""
    return (temp_f - F.lit(32)) * (F.lit(5.0) / F.lit(9.0))


def scale_shift(col: Column, scale: float, shift: float = 0.0) -> Column:
    return col * F.lit(scale) + F.lit(shift)
