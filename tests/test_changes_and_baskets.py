"""History, restatement, spellings, baskets and totals on small cases. All rows are made up."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, product

import pytest
from extracts import line, write_delta, write_extract

from retailstar.plans import baskets, changes, movements


def test_history_opens_versions_only_for_changes(spark):
    seen = [("C1", "Ann", "Home Office", None), ("C1", "Zoe", "Home Office", None), ("C1", "Ann", "Home Office", 1),
            ("C1", None, "Home Office", 3), ("C1", "Ann", "Home Office", 4), ("C2", "Bo", None, 2), (None, "X", "Y", 2),
            ("C2", "Bo", "Consumer", 6)]
    want = {("C1", 1, "Ann", "Home Office", None, 3, False), ("C1", 2, None, "Home Office", 3, 4, False),
            ("C1", 3, "Ann", "Home Office", 4, None, True), ("C2", 1, "Bo", None, 2, 6, False),
            ("C2", 2, "Bo", "Consumer", 6, None, True)}
    # Applying batches a second time changes nothing.
    for rows in (seen, seen + seen[2:]):
        table = spark.createDataFrame(rows, "customer_id string, customer_name string, segment string, batch_seq int")
        assert set(map(tuple, changes.customer_versions(table).collect())) == want


def test_current_versions_match_the_dimension_after_the_incremental_load(spark, sf001):
    from retailstar.plans.incremental import incremental_star_of
    current = changes.customer_dim_history(spark, sf001).where("is_current")
    loaded = incremental_star_of(spark, sf001).dim_customer
    columns = ["customer_id", "customer_name", "segment"]
    assert current.count() == loaded.count()
    assert current.select(columns).exceptAll(loaded.select(columns)).isEmpty()


def test_restatement_balances_planted_changes(spark, tmp_path):
    moved = line(3, order_date="2014-02-10")
    write_extract(spark, tmp_path, [line(1), line(1), line(2, sales=None, profit=None), moved, line(4, "O4", market="US"),
                                    line(5, "O5", ship_date="2014-05-01")])
    write_delta(spark, tmp_path, [line(1, sales=12.345, profit=-1.005) + (1,), line(3) + (1,), line(9, "O9") + (1,),
                                  line(4, "O4", market=None) + (1,)])
    rows = {(r.market, r.month.month): r for r in changes.sales_restatement(spark, str(tmp_path)).collect()}
    counts = {k: tuple(r[2:7]) for k, r in rows.items()}
    # published, current, repeated, removed, added
    assert counts == {("EU", 3): (4, 5, 1, 0, 2), ("EU", 2): (1, 0, 0, 1, 0), ("US", 3): (1, 0, 0, 1, 0)}
    march = rows["EU", 3]
    assert (march.published_sales, march.current_sales, march.sales_change) == (Decimal("30"), Decimal("42.35"), Decimal("12.35"))
    assert march.current_profit == Decimal("4.99") and rows["US", 3].profit_change == -2
    for r in rows.values():
        assert r.current_line_count == r.published_line_count - r.repeated_line_count - r.removed_line_count + r.added_line_count


def test_composed_and_decomposed_spellings_meet(spark):
    rows = [("M", "Le\u0301on")] * 2 + [("M", "L\xe9on"), ("M", " L\xe9on "), ("M", "leon"), ("M", None), ("M", "a  b"), ("M", "a  b\t")]
    got = {r.city: tuple(r)[2:] for r in changes.merge_spellings(spark.createDataFrame(rows, "market string, city string"), ["market", "city"]).collect()}
    assert got == {"Le\u0301on": ("M", "L\xe9on", 2, 3, 4), "L\xe9on": ("M", "L\xe9on", 1, 3, 4), " L\xe9on ": ("M", "L\xe9on", 1, 3, 4),
                   "leon": ("M", "leon", 1, 1, 1), "a  b": ("M", "a  b", 1, 1, 1), "a  b\t": ("M", "a  b\t", 1, 1, 1)}


@pytest.mark.parametrize("part", [3, 500])
def test_pairs_match_brute_force_however_orders_are_cut(spark, part):
    draw = random.Random(5)
    orders = {i: {draw.randrange(30) for _ in range(draw.choice([1, 2, 5, 25]))} for i in range(40)}
    rows = [(str(o), p) for o, items in orders.items() for p in items for _ in range(draw.choice([1, 2]))]
    pairs = Counter(pair for items in orders.values() for pair in combinations(sorted(items), 2))
    each = Counter(p for items in orders.values() for p in items)
    got = baskets.pair_affinity(spark.createDataFrame(rows, "order_id string, product long"), part).collect()
    assert {(r.a, r.b): r.pair_order_count for r in got} == pairs
    for r in got:
        assert (r.order_count_a, r.order_count_b) == (each[r.a], each[r.b])
        assert r.lift == pytest.approx(r.pair_order_count * 40 / each[r.a] / each[r.b]) and r.confidence_ab == r.pair_order_count / each[r.a]


def test_totals_at_every_level_match_brute_force(spark):
    draw = random.Random(8)
    rows = [(draw.choice("EU"), draw.choice("xy"), draw.choice(["A", None]), draw.choice(["s", "t", None]), draw.choice([2013, 2014]),
             draw.choice([1, 2]), f"O{draw.randrange(20)}", draw.randrange(6), draw.choice([1, None]), 1.5, Decimal("0.25")) for _ in range(150)]
    table = spark.createDataFrame(rows, "market string, country string, category string, sub_category string, order_year int, "
                                        "order_month int, order_id string, customer long, quantity int, sales double, profit decimal(10,2)")
    want = defaultdict(list)
    for row in rows:
        for depths in product(range(3), repeat=3):
            members = [row[2 * axis + i] if i < depth else None for axis, depth in enumerate(depths) for i in (0, 1)]
            levels = [list(baskets.LEVELS[name])[depth] for name, depth in zip(baskets.LEVELS, depths)]
            want[*levels, *members].append(row)
    got = {tuple(r[:9]): tuple(r[9:]) for r in baskets.summary_cube(table).collect()}
    assert got == {k: (len(v), len({r[6] for r in v}), len({r[7] for r in v}), sum(r[8] or 0 for r in v) or None,
                       1.5 * len(v), 0.25 * len(v)) for k, v in want.items()}
    assert baskets.summary_cube(table.where("false")).count() == 0
    # Lines aren't copied to all levels with their order and customer before these move.
    plan = baskets.summary_cube(table)._jdf.queryExecution().executedPlan().toString()
    spread = [line for line in plan.splitlines() if "Expand" in line]
    assert spread and not any(c in line for line in spread for c in ("order_id", "customer"))


def test_growth_is_split_by_what_customers_did(spark):
    rows = [("EU", 2011, 1, 10), ("EU", 2011, 2, 5), ("EU", 2011, 3, 7), ("EU", 2013, 1, 4), ("EU", 2013, 2, 9), ("EU", 2013, 4, 1),
            ("EU", 2014, 3, 2), ("US", 2012, 1, 3)]
    got = movements.growth_bridge(spark.createDataFrame(rows, "market string, order_year int, customer long, amount long")).collect()
    assert sorted(map(tuple, got)) == [("EU", 2013, 22, 1, -7, 4, -6, 14, 1, 1, 2), ("EU", 2014, 14, 2, -14, 0, 0, 2, 1, 3, 0)]


def test_backlog_counts_waiting_and_early_lines(spark):
    day = dt.date(2014, 1, 1).replace
    rows = [("EU", day(day=1), day(day=4)), ("EU", day(day=2), day(day=2)), ("EU", day(day=2), day(day=3)), ("EU", day(day=6), day(day=5))]
    got = movements.shipping_backlog(spark.createDataFrame(rows, "market string, order_date date, ship_date date")).orderBy("day").collect()
    assert [tuple(r[2:]) for r in got] == [(1, 0, 1, 0, 0), (2, 1, 2, 0, 1), (0, 1, 1, 0, 2), (0, 1, 0, 0, None), (0, 1, 0, 1, None), (1, 0, 0, 0, None)]
