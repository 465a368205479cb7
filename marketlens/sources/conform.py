"""Table constraints as a validation job: accepted rows, and rejected rows with the first failed rule.

Rules are NOT NULL columns, maximum text lengths, numeric ranges that fit a
decimal type, and uniqueness of a key.  Defaults fill missing values before
the checks.  Key uniqueness uses grouped counts and a grouped minimum, so one hot key
costs no single task; every copy of a repeated key after the first is rejected,
the first copy being the one with the smallest values in `order` columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _first(reasons: list[tuple[Column, str]]) -> Column:
    expr = None
    for cond, label in reasons:
        term = F.coalesce(cond, F.lit(False))
        expr = F.when(term, label) if expr is None else expr.when(term, label)
    return expr if expr is not None else F.lit(None).cast("string")


def conform_table(df: DataFrame, not_null: list[str] = (), max_length: dict[str, int] | None = None,
                  decimal_range: dict[str, tuple[int, int]] | None = None, key: list[str] = (),
                  defaults: dict[str, object] | None = None, order: list[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with a `reason` column)."""
    for name, value in (defaults or {}).items():
        df = df.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    rules = [(F.col(c).isNull(), f"null_{c}") for c in not_null]
    rules += [(F.length(c) > n, f"too_long_{c}") for c, n in (max_length or {}).items()]
    for c, (precision, scale) in (decimal_range or {}).items():
        limit = 10.0 ** (precision - scale)
        rules.append((F.abs(F.col(c).cast("double")) >= limit, f"out_of_range_{c}"))
    checked = df.withColumn("reason", _first(rules))
    if key:
        cols = [c for c in checked.columns if c != "reason"]
        valid = checked.where(F.col("reason").isNull()).drop("reason")
        # identical rows are counted, never windowed, so a hot key stays a grouped aggregate
        distinct_rows = valid.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
        order_cols = list(order) or [c for c in cols if c not in key]
        keep = (distinct_rows.groupBy(*key)
                .agg(F.min(F.struct(*order_cols, *[c for c in cols if c not in key and c not in order_cols]))
                     .alias("_k")))
        keep = keep.select(*key, *[F.col(f"_k.{c}").alias(c) for c in cols if c not in key])
        marked = keep.select(*[F.col(c).alias(f"_m_{c}") for c in cols], F.lit(True).alias("_kept"))
        same = None
        for c in cols:
            term = F.col(c).eqNullSafe(F.col(f"_m_{c}"))
            same = term if same is None else same & term
        flagged = distinct_rows.join(marked, same, "left").drop(*[f"_m_{c}" for c in cols])
        first = flagged.where(F.col("_kept").isNotNull()).select(*cols, F.lit(None).cast("string").alias("reason"))
        dup_kept = flagged.where(F.col("_kept").isNotNull() & (F.col("_copies") > 1)).select(
            *cols, F.lit("duplicate_key").alias("reason"),
            F.explode(F.sequence(F.lit(2), F.col("_copies").cast("int"))).alias("_i")).drop("_i")
        dup_other = flagged.where(F.col("_kept").isNull()).select(
            *cols, F.lit("duplicate_key").alias("reason"),
            F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_i")).drop("_i")
        checked = (checked.where(F.col("reason").isNotNull())
                   .unionByName(first).unionByName(dup_kept).unionByName(dup_other))
    accepted = checked.where(F.col("reason").isNull()).drop("reason")
    return accepted, checked.where(F.col("reason").isNotNull())
