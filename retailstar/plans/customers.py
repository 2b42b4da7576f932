"""Customer analyses: RFM scoring and segments, recency, activity, churn and cohorts.

Every query first reduces the fact to one row per customer (or per customer and
month) by customer key, with map-side partial aggregation so a wholesale account
holding a large share of the lines costs no more than others; names and ids are
joined to that reduced table, not to the lines. Quintiles are ntile buckets over a
distributed global sort (`functions.ordering.with_buckets`), never a window over
one partition.

Some queries come in two forms: `rfm_scores` gives the most frequent and
highest-spending customers score 1, `rfm_scores_high_is_best` gives them 5;
`monthly_churn` marks every customer of an early month as churned,
`monthly_churn_by_last_activity` measures churn from last activity;
`cohort_retention` uses a month index that jumps back by 12 within a year,
`cohort_retention_elapsed` counts months elapsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.functions.dates import months_between_starts
from retailstar.functions.numeric import as_double, exact_sum, percentage, rounded_avg
from retailstar.functions.ordering import with_buckets
from retailstar.operators.modelling import join_dimension
from retailstar.operators.parallel import concurrently
from retailstar.operators.storage import Star, new_folder
from retailstar.plans.star import LOADED_LINES_CTES, sql_ratio, star_of

# RFM segment rules, applied in order; the first rule met names the segment.
# Each gives inclusive (low, high) bounds for the recency, frequency and
# monetary scores (1-5).
RFM_RULES = [
    ("Champions", (4, 5), (4, 5), (4, 5)),
    ("Loyal Customers", (3, 5), (4, 5), (3, 5)),
    ("Potential Loyalists", (4, 5), (2, 3), (3, 5)),
    ("New Customers", (4, 5), (1, 2), (1, 5)),
    ("Promising", (4, 5), (1, 3), (1, 3)),
    ("Cannot Lose Them", (1, 2), (4, 5), (4, 5)),
    ("At Risk", (1, 2), (3, 5), (3, 5)),
    ("Big Spenders", (1, 5), (1, 2), (4, 5)),
    ("Need Attention", (3, 3), (3, 3), (3, 3)),
    ("About to Sleep", (1, 3), (1, 2), (1, 3)),
    ("Hibernating", (1, 2), (1, 2), (1, 3)),
    ("Lost", (1, 2), (1, 2), (1, 2)),
]
OTHERS = "Others"


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    """The first RFM rule met by the three scores, else 'Others'."""
    expr = None
    for name, (rl, rh), (fl, fh), (ml, mh) in RFM_RULES:
        cond = r.between(rl, rh) & f.between(fl, fh) & m.between(ml, mh)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(OTHERS)


def latest_order_date(star: Star):
    """The latest order date of all loaded lines (one scalar), recorded at load time."""
    latest = star.stats.get("latest_order_date")
    if latest is None:
        latest = star.fact.agg(F.max("order_date")).first()[0]
    return latest


def customer_totals(star: Star) -> DataFrame:
    """One row per customer: id, first and last order date, lines, sales, profit."""
    per = (star.fact.groupBy("customer_key")
           .agg(F.min("order_date").alias("first_order_date"),
                F.max("order_date").alias("last_order_date"),
                F.count(F.lit(1)).alias("line_count"),
                exact_sum("sales").alias("_sales"),
                F.sum("profit").alias("_profit")))
    ids = star.dim_customer.select("customer_key", "customer_id", "customer_name", "segment")
    return (join_dimension(per, ids, "customer_key", rows=star.stats["dim_customer"])
            .withColumns({"total_sales": as_double("_sales"),
                          "total_profit": as_double("_profit")})
            .drop("_sales", "_profit"))


def rfm_of(star: Star, high_is_best: bool = False) -> DataFrame:
    """Recency, frequency and monetary quintiles and the segment of each customer.

    Recency counts days from the customer's last order to the latest order of all
    lines. Frequency counts lines. Each score is an ntile(5) bucket with ties broken
    by customer id. Recency is ordered most distant first, so recent customers
    score 5. Frequency and monetary are ordered largest first by default, so the
    most frequent and highest-spending customers score 1; with `high_is_best` they are ordered smallest first and score 5.
    """
    latest = latest_order_date(star)
    spark = star.spark
    path = new_folder(spark, "rfm-base")
    customer_totals(star).select(
        "customer_id",
        F.datediff(F.lit(latest), F.col("last_order_date")).alias("recency_days"),
        "line_count", "total_sales").write.parquet(path)
    base = spark.read.parquet(path)
    tie = F.col("customer_id").asc()
    f_order = F.col("line_count").asc() if high_is_best else F.col("line_count").desc()
    m_order = (F.col("total_sales").asc_nulls_first() if high_is_best
               else F.col("total_sales").desc_nulls_first())
    # The three orderings are independent global sorts: run them together, each
    # carrying only the id and its measure, then join the scores by customer id.
    specs = [("recency_score", "recency_days", F.col("recency_days").desc()),
             ("frequency_score", "line_count", f_order),
             ("monetary_score", "total_sales", m_order)]
    scores = concurrently([
        lambda n=n, c=c, o=o: with_buckets(base.select("customer_id", c), [o, tie], n)
        .select("customer_id", n)
        for n, c, o in specs])
    scored = base
    for score in scores:
        scored = scored.join(score, "customer_id")
    return scored.withColumn("rfm_segment", rfm_segment(
        F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score"))
    ).select("customer_id", "recency_days", "line_count", "total_sales", "recency_score",
             "frequency_score", "monetary_score", "rfm_segment")


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_of(star_of(spark, source_dir))


def rfm_scores_high_is_best(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_of(star_of(spark, source_dir), high_is_best=True)


def rfm_segment_profile_of(scores: DataFrame) -> DataFrame:
    """Customer count and rounded average recency, line count and sales per segment."""
    return (scores.groupBy("rfm_segment")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.sum("recency_days").alias("r"), F.count("recency_days").alias("rn"),
                 F.sum("line_count").alias("f"), F.count("line_count").alias("fn"),
                 exact_sum("total_sales").alias("m"), F.count("total_sales").alias("mn"))
            .select("rfm_segment", "customer_count",
                    rounded_avg("r", "rn", 2).alias("avg_recency_days"),
                    rounded_avg("f", "fn", 2).alias("avg_line_count"),
                    rounded_avg("m", "mn", 2).alias("avg_sales_amount")))


def rfm_segment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_segment_profile_of(rfm_scores(spark, source_dir))


def rfm_segment_share_of(scores: DataFrame) -> DataFrame:
    """Each segment's percentage of all scored customers, rounded to two places."""
    per = scores.groupBy("rfm_segment").agg(F.count(F.lit(1)).alias("n"))
    # One row per segment (at most 13), so a global window here is tiny.
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return per.select("rfm_segment", percentage("n", total).alias("customer_percentage"))


def rfm_segment_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_segment_share_of(rfm_scores(spark, source_dir))


def recency_quintiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days since each customer's last order and its recency quintile (recent = 5)."""
    star = star_of(spark, source_dir)
    latest = latest_order_date(star)
    base = customer_totals(star).select(
        "customer_id",
        F.datediff(F.lit(latest), F.col("last_order_date")).alias("recency_days"))
    return with_buckets(base, [F.col("recency_days").desc(), F.col("customer_id").asc()],
                        "day_rank")


def _cutoff(latest, months: int) -> Column:
    """Latest order date minus `months` calendar months (day kept, else month end)."""
    return F.add_months(F.lit(latest), -months)


def customer_activity_counts(spark: SparkSession, source_dir: str,
                             months: int = 12) -> DataFrame:
    """Customers inactive for the last `months` months and customers active within
    them; an order on the cut-off day counts as active. Both rows always appear."""
    star = star_of(spark, source_dir)
    latest = latest_order_date(star)
    last = star.fact.groupBy("customer_key").agg(F.max("order_date").alias("last"))
    active = F.col("last") >= _cutoff(latest, months)
    counts = last.agg(F.count_if(~active).alias("inactive"), F.count_if(active).alias("active"))
    return counts.unpivot([], ["inactive", "active"], "status", "customer_count")


def inactive_customers(spark: SparkSession, source_dir: str,
                       windows: tuple[int, ...] = (12, 24)) -> DataFrame:
    """Customers with no order in the last 12 or 24 months, with their last order
    date and lifetime sales and profit."""
    star = star_of(spark, source_dir)
    latest = latest_order_date(star)
    totals = customer_totals(star)
    per_window = totals.withColumn("months", F.explode(F.array(*[F.lit(m) for m in windows])))
    cutoff = F.add_months(F.lit(latest), -F.col("months"))
    return (per_window.where(F.col("last_order_date") < cutoff)
            .select("months", "customer_id", "customer_name", "last_order_date",
                    "total_sales", "total_profit"))


def monthly_churn(spark: SparkSession, source_dir: str, grace_months: int = 3) -> DataFrame:
    """Churn rate per market and month of year by calendar position, all years pooled.

    A month counts as churned when it lies more than `grace_months` before the
    calendar's largest month number, so with a December in the calendar months
    1-8 always give 100 and months 9-12 give 0. Kept for comparison; see
    `monthly_churn_by_last_activity` for churn measured from customer activity.
    """
    star = star_of(spark, source_dir)
    k = star.dim_date.agg(F.max("month")).first()[0]
    loc = star.dim_location.select("location_key", "market")
    per = (join_dimension(star.fact, loc, "location_key", rows=star.stats["dim_location"])
           .select("market", F.month("order_date").alias("month_joined"), "customer_key")
           .groupBy("market", "month_joined")
           .agg(F.count_distinct("customer_key").alias("total_user_count")))
    churned = F.when(F.col("month_joined") < F.lit(k) - grace_months,
                     F.col("total_user_count")).otherwise(F.lit(0)).cast("long")
    return per.select(
        "market", "month_joined", "total_user_count", churned.alias("churned_user_count"),
        F.expr("churned_user_count * 100 div total_user_count").cast("double")
        .alias("monthly_churn_rate"))


def monthly_churn_by_last_activity(spark: SparkSession, source_dir: str,
                                   grace_months: int = 3) -> DataFrame:
    """Churn per market and first-order month: the share of the cohort's customers
    whose last order in the market is more than `grace_months` months before the
    month of the latest order."""
    star = star_of(spark, source_dir)
    latest = latest_order_date(star)
    loc = star.dim_location.select("location_key", "market")
    per = (join_dimension(star.fact, loc, "location_key", rows=star.stats["dim_location"])
           .groupBy("market", "customer_key")
           .agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")))
    gone = months_between_starts(F.lit(latest), F.col("last")) > grace_months
    per_cohort = (per.groupBy("market", F.trunc("first", "month").alias("cohort_month"))
                  .agg(F.count(F.lit(1)).alias("total_user_count"),
                       F.count_if(gone).alias("churned_user_count")))
    return per_cohort.select(
        "market", "cohort_month", "total_user_count", "churned_user_count",
        percentage("churned_user_count", "total_user_count").alias("monthly_churn_rate"))


def cohort_retention_of(star: Star, elapsed_months: bool = False) -> DataFrame:
    """Distinct active customers per first-order cohort and period since.

    The cohort is the first order's year and month. The year index is the order
    year minus the cohort year. By default the month index is months elapsed, less 12 when the order is in a later year, the
    cohort month is after January and the order month is on or after it. With
    `elapsed_months` it is the months elapsed since the cohort month.
    """
    months = (star.fact.groupBy("customer_key", F.trunc("order_date", "month").alias("m"))
              .agg(F.count(F.lit(1)).alias("_n")).drop("_n"))
    firsts = months.groupBy("customer_key").agg(F.min("m").alias("cohort_month"))
    # Both sides are keyed by customer: the join is co-partitioned on customer_key.
    joined = months.join(firsts, "customer_key")
    y, mo = F.year("m"), F.month("m")
    cy, cm = F.year("cohort_month"), F.month("cohort_month")
    elapsed = (y - cy) * 12 + (mo - cm)
    if elapsed_months:
        month_index = elapsed
    else:
        month_index = F.when((y > cy) & (cm > 1) & (mo >= cm), elapsed - 12).otherwise(elapsed)
    # Distinct (customer, month) rows map to distinct periods, so counting rows
    # counts distinct customers.
    return (joined.select(F.trunc("cohort_month", "year").alias("cohort_year"), "cohort_month",
                          (y - cy).cast("int").alias("cohort_year_index"),
                          month_index.cast("int").alias("cohort_month_index"))
            .groupBy("cohort_year", "cohort_month", "cohort_year_index", "cohort_month_index")
            .agg(F.count(F.lit(1)).alias("customer_count")))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_retention_of(star_of(spark, source_dir))


def cohort_retention_elapsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_retention_of(star_of(spark, source_dir), elapsed_months=True)


def customer_profile(spark: SparkSession, source_dir: str, months: int = 12) -> DataFrame:
    """One row per customer: name, segment, first and last order, order and line
    counts, lifetime sales and profit, activity status, RFM segment, cohort month."""
    star = star_of(spark, source_dir)
    latest = latest_order_date(star)
    orders = (star.fact.groupBy("customer_key")
              .agg(F.count_distinct("order_id").alias("order_count")))
    totals = customer_totals(star).join(orders, "customer_key")
    segments = rfm_of(star).select("customer_id", "rfm_segment")
    status = F.when(F.col("last_order_date") >= _cutoff(latest, months), "active").otherwise("inactive")
    return (totals.join(segments, "customer_id")
            .select("customer_id", "customer_name", "segment", "first_order_date",
                    "last_order_date", "order_count", "line_count", "total_sales",
                    "total_profit", status.alias("status"), "rfm_segment",
                    F.trunc("first_order_date", "month").alias("cohort_month")))


# ---------------------------------------------------------------- reference SQL

_W = "WITH " + LOADED_LINES_CTES


def sql_segment(r: str, f: str, m: str) -> str:
    whens = " ".join(
        f"WHEN {r} BETWEEN {rl} AND {rh} AND {f} BETWEEN {fl} AND {fh} AND {m} BETWEEN {ml} AND {mh} "
        f"THEN '{name}'" for name, (rl, rh), (fl, fh), (ml, mh) in RFM_RULES)
    return f"CASE {whens} ELSE '{OTHERS}' END"


_RFM_BASE_SQL = _W + """,
latest AS (SELECT max(order_date) AS d FROM loaded),
cust AS (SELECT customer_id, CAST(max(l.order_date) AS DATE) AS last_date, count(*) AS line_count,
           CAST(sum(CAST(sales AS DECIMAL(28,10))) AS DOUBLE) AS total_sales
         FROM loaded l GROUP BY customer_id),
base AS (SELECT customer_id, CAST(latest.d - last_date AS INTEGER) AS recency_days, line_count,
           total_sales FROM cust, latest)"""


def _rfm_sql(f_dir: str, m_dir: str) -> str:
    return _RFM_BASE_SQL + f""",
s AS (SELECT *,
  CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id ASC) AS INTEGER) AS recency_score,
  CAST(ntile(5) OVER (ORDER BY line_count {f_dir}, customer_id ASC) AS INTEGER) AS frequency_score,
  CAST(ntile(5) OVER (ORDER BY total_sales {m_dir} NULLS FIRST, customer_id ASC) AS INTEGER) AS monetary_score
  FROM base)
SELECT customer_id, recency_days, line_count, total_sales, recency_score, frequency_score,
  monetary_score, {sql_segment('recency_score', 'frequency_score', 'monetary_score')} AS rfm_segment
FROM s"""


RFM_SCORES_SQL = _rfm_sql("DESC", "DESC")
RFM_SCORES_HIGH_IS_BEST_SQL = _rfm_sql("ASC", "ASC")

RFM_SEGMENT_PROFILE_SQL = f"""WITH scores AS ({RFM_SCORES_SQL})
SELECT rfm_segment, count(*) AS customer_count,
  {sql_ratio("sum(recency_days)", "count(recency_days)", 2)} AS avg_recency_days,
  {sql_ratio("sum(line_count)", "count(line_count)", 2)} AS avg_line_count,
  {sql_ratio("sum(CAST(total_sales AS DECIMAL(28,10)))", "count(total_sales)", 2)} AS avg_sales_amount
FROM scores GROUP BY rfm_segment"""

RFM_SEGMENT_SHARE_SQL = f"""WITH scores AS ({RFM_SCORES_SQL})
SELECT rfm_segment, {sql_ratio("count(*)", "(SELECT count(*) FROM scores)", 2, 100)} AS customer_percentage
FROM scores GROUP BY rfm_segment"""

RECENCY_QUINTILES_SQL = _RFM_BASE_SQL + """
SELECT customer_id, recency_days,
  CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id ASC) AS INTEGER) AS day_rank
FROM base"""

CUSTOMER_ACTIVITY_COUNTS_SQL = _W + """,
latest AS (SELECT max(order_date) AS d FROM loaded),
cust AS (SELECT customer_id, max(order_date) AS last FROM loaded GROUP BY customer_id),
flag AS (SELECT last >= CAST(latest.d - INTERVAL 12 MONTH AS DATE) AS active FROM cust, latest)
SELECT 'inactive' AS status, count(*) FILTER (WHERE NOT active) AS customer_count FROM flag
UNION ALL
SELECT 'active', count(*) FILTER (WHERE active) FROM flag"""

INACTIVE_CUSTOMERS_SQL = _W + """,
latest AS (SELECT max(order_date) AS d FROM loaded),
cust AS (SELECT customer_id, any_value(customer_name) AS customer_name,
           max(order_date) AS last_order_date,
           CAST(sum(CAST(sales AS DECIMAL(28,10))) AS DOUBLE) AS total_sales,
           CAST(sum(profit) AS DOUBLE) AS total_profit
         FROM loaded GROUP BY customer_id),
w AS (SELECT unnest([12, 24]) AS months)
SELECT CAST(months AS INTEGER) AS months, customer_id, customer_name, last_order_date, total_sales, total_profit
FROM cust, w, latest
WHERE last_order_date < CAST(latest.d - to_months(months) AS DATE)"""

MONTHLY_CHURN_SQL = _W + """,
cal AS (SELECT max(month(d)) AS k FROM (
          SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS d FROM bounds)),
t AS (SELECT market, CAST(month(order_date) AS INTEGER) AS month_joined,
        count(DISTINCT customer_id) AS total_user_count FROM loaded GROUP BY ALL)
SELECT market, month_joined, total_user_count,
  CASE WHEN month_joined < k - 3 THEN total_user_count ELSE 0 END AS churned_user_count,
  CAST((CASE WHEN month_joined < k - 3 THEN total_user_count ELSE 0 END) * 100 // total_user_count AS DOUBLE) AS monthly_churn_rate
FROM t, cal"""

MONTHLY_CHURN_BY_LAST_ACTIVITY_SQL = _W + """,
latest AS (SELECT max(order_date) AS d FROM loaded),
c AS (SELECT market, customer_id, min(order_date) AS first, max(order_date) AS last
      FROM loaded GROUP BY market, customer_id),
t AS (SELECT market, CAST(date_trunc('month', first) AS DATE) AS cohort_month, count(*) AS total_user_count,
        count(*) FILTER (WHERE (year(latest.d) - year(last)) * 12 + month(latest.d) - month(last) > 3)
          AS churned_user_count
      FROM c, latest GROUP BY ALL)
SELECT *, """ + sql_ratio("churned_user_count", "total_user_count", 2, 100) + """ AS monthly_churn_rate FROM t"""

_COHORT_SQL = _W + """,
m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM loaded),
f AS (SELECT customer_id, min(m) AS cm FROM m GROUP BY customer_id),
j AS (SELECT year(m.m) AS y, month(m.m) AS mo, year(f.cm) AS cy, month(f.cm) AS cmo, f.cm, m.customer_id
      FROM m JOIN f USING (customer_id))
SELECT CAST(date_trunc('year', cm) AS DATE) AS cohort_year, cm AS cohort_month,
  CAST(y - cy AS INTEGER) AS cohort_year_index,
  CAST({month_index} AS INTEGER) AS cohort_month_index,
  count(DISTINCT customer_id) AS customer_count
FROM j GROUP BY ALL"""

COHORT_RETENTION_SQL = _COHORT_SQL.replace(
    "{month_index}",
    "CASE WHEN y > cy AND cmo > 1 AND mo >= cmo THEN (y - cy) * 12 + mo - cmo - 12 "
    "ELSE (y - cy) * 12 + mo - cmo END")
COHORT_RETENTION_ELAPSED_SQL = _COHORT_SQL.replace("{month_index}", "(y - cy) * 12 + mo - cmo")

CUSTOMER_PROFILE_SQL = f"""WITH scores AS ({RFM_SCORES_SQL}),
{LOADED_LINES_CTES},
latest AS (SELECT max(order_date) AS d FROM loaded),
c AS (SELECT customer_id, any_value(customer_name) AS customer_name, any_value(segment) AS segment,
        min(order_date) AS first_order_date, max(order_date) AS last_order_date,
        count(DISTINCT order_id) AS order_count, count(*) AS line_count,
        CAST(sum(CAST(sales AS DECIMAL(28,10))) AS DOUBLE) AS total_sales,
        CAST(sum(profit) AS DOUBLE) AS total_profit
      FROM loaded GROUP BY customer_id)
SELECT c.customer_id, customer_name, segment, first_order_date, last_order_date, order_count,
  c.line_count, c.total_sales, total_profit,
  CASE WHEN last_order_date >= CAST(latest.d - INTERVAL 12 MONTH AS DATE) THEN 'active' ELSE 'inactive' END AS status,
  rfm_segment, CAST(date_trunc('month', first_order_date) AS DATE) AS cohort_month
FROM c JOIN scores s ON s.customer_id = c.customer_id, latest"""
