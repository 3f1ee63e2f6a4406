"""Constraint and data checks that return their violations as tables.

Parquet tables do not enforce keys, so these run before a star is published.
Each check is one aggregation or anti-join; hot keys are absorbed by partial
aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values (simple or composite) held by more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def null_counts(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """One row per column with its NULL count ('' is a value and passes), in one pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
    return agg.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(cols)}, {stacked}) AS (column_name, null_count)"),
    )


def foreign_key_orphans(
    child: DataFrame,
    child_table: str,
    child_column: str,
    parent: DataFrame,
    parent_table: str,
    parent_column: str,
) -> DataFrame:
    """One row: child rows whose non-NULL key has no parent row, and child rows with a NULL key."""
    keys = child.select(F.col(child_column).alias("_k"))
    parents = parent.select(F.col(parent_column).alias("_k")).distinct()
    orphans = keys.filter(F.col("_k").isNotNull()).join(parents, "_k", "left_anti")
    nulls = keys.filter(F.col("_k").isNull())
    return (
        orphans.agg(F.count(F.lit(1)).alias("orphan_rows"))
        .join(nulls.agg(F.count(F.lit(1)).alias("null_keys")), how="inner")
        .select(
            F.lit(child_table).alias("child_table"),
            F.lit(child_column).alias("child_column"),
            F.lit(parent_table).alias("parent_table"),
            "orphan_rows",
            "null_keys",
        )
    )


def digest(*values: Column) -> Column:
    """16 bytes that stand for `values`, NULLs included, where only equality matters."""
    return F.unhex(F.md5(F.to_json(F.struct(*(v.alias(str(i)) for i, v in enumerate(values))))))


def check_dependency(df: DataFrame, name: str, lhs: str | Column, rhs: Sequence[str | Column]) -> DataFrame:
    """Left-hand values mapping to two or more right-hand values; NULL counts as a value.

    The right-hand side is shuffled as a digest, however wide it is; a digest is
    never NULL, so NULL parts are compared as values.
    """
    lhs_col = F.col(lhs) if isinstance(lhs, str) else lhs
    rhs_cols = [F.col(c) if isinstance(c, str) else c for c in rhs]
    pairs = df.select(lhs_col.alias("lhs_value"), digest(*rhs_cols).alias("_rhs"))
    return (
        pairs.groupBy("lhs_value")
        .agg(F.count_distinct("_rhs").alias("rhs_values"))
        .filter(F.col("rhs_values") > 1)
        .select(F.lit(name).alias("dependency"), "lhs_value", "rhs_values")
    )


def check_cardinality(pairs: DataFrame, name: str, left: str, right: str) -> DataFrame:
    """Largest fan-out each way of a relationship given as distinct pairs, and its kind."""
    distinct = pairs.select(left, right).distinct()
    per_left = distinct.groupBy(left).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n").alias("max_right_per_left"))
    per_right = distinct.groupBy(right).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n").alias("max_left_per_right"))
    both = per_left.join(per_right, how="inner")
    r, l = F.coalesce("max_right_per_left", F.lit(0)), F.coalesce("max_left_per_right", F.lit(0))
    kind = (
        F.when((r <= 1) & (l <= 1), F.lit("1:1"))
        .when(r <= 1, F.lit("N:1"))
        .when(l <= 1, F.lit("1:N"))
        .otherwise(F.lit("M:N"))
    )
    return both.select(
        F.lit(name).alias("relationship"),
        F.coalesce("max_right_per_left", F.lit(0)).cast("bigint").alias("max_right_per_left"),
        F.coalesce("max_left_per_right", F.lit(0)).cast("bigint").alias("max_left_per_right"),
        kind.alias("kind"),
    )


def compare_sources(a: DataFrame, b: DataFrame, key: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Full-outer reconciliation of two keyed sources.

    Returns one row per key whose sides differ: status 'only_left',
    'only_right' or 'differs', and the differing field names in `fields` order
    (NULL equals NULL, in keys too; other values compare exactly).
    """
    left = a.select(*[F.col(k).alias(f"_a_{k}") for k in key], F.lit(True).alias("_l"),
                    *[F.col(f).alias(f"_a_{f}") for f in fields])
    right = b.select(*[F.col(k).alias(f"_b_{k}") for k in key], F.lit(True).alias("_r"),
                     *[F.col(f).alias(f"_b_{f}") for f in fields])
    cond = None
    for k in key:
        term = F.col(f"_a_{k}").eqNullSafe(F.col(f"_b_{k}"))
        cond = term if cond is None else cond & term
    joined = left.join(right, cond, "full_outer").select(
        *[F.coalesce(f"_a_{k}", f"_b_{k}").alias(k) for k in key],
        "_l", "_r", *[f"_a_{f}" for f in fields], *[f"_b_{f}" for f in fields],
    )
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"_a_{f}").eqNullSafe(F.col(f"_b_{f}")), F.lit(f)) for f in fields]),
        lambda x: x.isNotNull(),
    )
    status = (
        F.when(F.col("_r").isNull(), F.lit("only_left"))
        .when(F.col("_l").isNull(), F.lit("only_right"))
        .when(F.size(diffs) > 0, F.lit("differs"))
    )
    out = joined.select(*key, status.alias("status"), diffs.alias("_diffs"))
    return out.filter(F.col("status").isNotNull()).select(
        *key,
        "status",
        F.when(F.col("status") == "differs", F.col("_diffs")).otherwise(F.array().cast("array<string>")).alias(
            "differing_fields"
        ),
    )
