"""Helpers for joining and grouping on keys that may be null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join where null keys match each other (``<=>``); keeps one copy of each key column."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("right", "right_outer"):
        out = [F.col(f"_r_{k}").alias(k) for k in keys]
    elif how in ("full", "outer", "full_outer"):
        out = [F.coalesce(left[k], F.col(f"_r_{k}")).alias(k) for k in keys]
    else:
        out = [left[k] for k in keys]
    rest = [c for c in joined.columns if c not in keys and not c.startswith("_r_")]
    if how in ("left_semi", "semi", "left_anti", "anti"):
        return joined
    return joined.select(*out, *[F.col(c) for c in rest])
