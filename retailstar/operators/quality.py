"""Data-quality operators: profiles, rule counts, outliers, key and constraint checks.

All of them report and never remove rows. Counts are single aggregates with one
`count_if` per rule, so a check costs one scan however many rules it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.functions.ordering import with_ordinal
from retailstar.operators.parallel import concurrently


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type name and NULL count."""
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}")
                      for i, c in enumerate(df.columns)])
    parts = ", ".join(f"{i + 1}, {_sql_string(f.name)}, {_sql_string(f.dataType.simpleString())}, n{i}"
                      for i, f in enumerate(df.schema.fields))
    stacked = F.expr(f"stack({len(df.columns)}, {parts}) AS (position, column_name, data_type, null_count)")
    return counts.select(stacked).select(F.col("position").cast("int"), "column_name",
                                         "data_type", F.col("null_count").cast("long"))


def count_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row per rule with the number of rows where its condition is true.

    A NULL condition is no violation. Every rule appears, with zero included.
    """
    counts = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(f"r{i}")
                      for i, c in enumerate(rules.values())])
    parts = ", ".join(f"{_sql_string(name)}, r{i}" for i, name in enumerate(rules))
    return counts.select(F.expr(f"stack({len(rules)}, {parts}) AS (rule, row_count)")) \
        .select("rule", F.col("row_count").cast("long"))


def exact_quantiles(df: DataFrame, column: str, probabilities: list[float]) -> list[float | None]:
    """Exact quantiles of the non-NULL values of `column`, interpolated linearly at
    position (n - 1) p of the sorted values.

    The values are sorted by a distributed global sort and only the two rows
    around each position are kept, so no task has to hold all values.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    ranked = with_ordinal(values, [F.col("v").asc()], "pos", total="n")
    wanted = F.lit(False)
    for p in probabilities:
        low = F.floor((F.col("n") - 1) * p) + 1
        wanted = wanted | (F.col("pos") == low) | (F.col("pos") == low + 1)
    rows = ranked.where(wanted).select("pos", "n", "v").collect()
    if not rows:
        return [None for _ in probabilities]
    n = rows[0]["n"]
    at = {r["pos"]: r["v"] for r in rows}
    out = []
    for p in probabilities:
        h = (n - 1) * p
        lo = int(h)
        v_lo = at[lo + 1]
        v_hi = at.get(lo + 2, v_lo)
        out.append(v_lo + (h - lo) * (v_hi - v_lo))
    return out


def approx_quantiles(df: DataFrame, column: str, probabilities: list[float],
                     accuracy: int = 10000) -> list[float | None]:
    """Quantiles of `column` within 1/accuracy of rank, from mergeable sketches."""
    row = df.agg(F.percentile_approx(F.col(column).cast("double"), probabilities, accuracy)).first()
    return list(row[0]) if row[0] is not None else [None for _ in probabilities]


def fence_flag(c: Column, q1: float | None, q3: float | None, k: float = 1.5) -> Column:
    """True outside the fences q1 - k iqr and q3 + k iqr (a value on a fence is
    inside), NULL where the value is NULL."""
    if q1 is None or q3 is None:
        return F.when(c.isNotNull(), F.lit(False))
    iqr = q3 - q1
    return F.when(c.isNotNull(), (c < F.lit(q1 - k * iqr)) | (c > F.lit(q3 + k * iqr)))


def flag_outliers(df: DataFrame, columns: list[str], keep: list[str], k: float = 1.5,
                  approximate: bool = False) -> DataFrame:
    """Every row of `df` with one `<column>_outlier` flag per column; keeps all rows."""
    quantile = approx_quantiles if approximate else exact_quantiles
    # The columns' quartiles are independent jobs: compute them together.
    quartiles = concurrently([lambda c=c: quantile(df, c, [0.25, 0.75]) for c in columns])
    flags = {f"{c}_outlier": fence_flag(F.col(c), q1, q3, k)
             for c, (q1, q3) in zip(columns, quartiles)}
    return df.select(*keep, *[v.alias(n) for n, v in flags.items()])


def key_cardinality(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: non-NULL rows and distinct non-NULL values, compared exactly."""
    parts = []
    for c in columns:
        parts.append(df.agg(F.lit(c).alias("column_name"),
                            F.count(c).alias("non_null_count"),
                            F.count_distinct(c).alias("distinct_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(df: DataFrame, key: list[str], name: str) -> DataFrame:
    """One row: the constraint name and its surplus rows (rows minus distinct keys),
    ignoring keys with a NULL part."""
    complete = df.select(*key).where(_all_not_null([F.col(k) for k in key]))
    per_key = complete.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.lit(name).alias("constraint_name"),
                       F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long")
                       .alias("violation_count"))


def check_not_null(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """One row per column: '<table>.<column> not_null' and its NULL rows."""
    rules = {f"{table}.{c} not_null": F.col(c).isNull() for c in columns}
    return count_violations(df, rules).withColumnsRenamed(
        {"rule": "constraint_name", "row_count": "violation_count"})


def _all_not_null(cols: list[Column]) -> Column:
    out = cols[0].isNotNull()
    for c in cols[1:]:
        out = out & c.isNotNull()
    return out


def orphans(lines: DataFrame, dim: DataFrame, key: list[str], dimension: str,
            keep: list[str], broadcast_rows: int | None = None) -> DataFrame:
    """Lines whose key has no row in `dim`; a NULL key part never matches."""
    side = dim.select(*key).distinct()
    if broadcast_rows is not None:
        side = F.broadcast(side)
    return (lines.join(side, key, "left_anti")
            .select(*keep, F.lit(dimension).alias("dimension")))


def repeated_rows(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Keys that occur more than once, with one order id and the number of copies."""
    return (df.groupBy(key).agg(F.min("order_id").alias("order_id"),
                                F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def name_variants(staged: DataFrame, kind: str, id_col: str, name_col: str) -> DataFrame:
    """Ids with two or more distinct non-NULL names, with their name and line counts."""
    return (staged.where(F.col(id_col).isNotNull())
            .groupBy(id_col)
            .agg(F.count_distinct(name_col).alias("name_count"),
                 F.count(F.lit(1)).alias("line_count"))
            .where(F.col("name_count") >= 2)
            .select(F.lit(kind).alias("kind"), F.col(id_col).alias("id"), "name_count",
                    "line_count"))
