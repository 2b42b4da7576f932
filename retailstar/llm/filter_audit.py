"""How document filters interact: what each removes in every order, and its fair share.

A filter's effect depends on which filters ran before it. Each document fails some set of
filters, so a table of how many documents each set of filters removes together, 32 sets for five
filters, says everything: what a filter removes after some others is the difference of two
entries. A filter's share over all orders, its Shapley value, is the exact solution of a least
squares problem on that table. Its normal equations are solved once, in rationals, and give whole
weights for the 32 entries.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The bit of the filter that takes repeated texts.
REPEATED = 1 << 4


def failures(text: Column) -> Column:
    """Which filters on the text alone `text` fails, as bits: 1 for under 200 words, 2 for under
    half of its words distinct, 4 for over 2 percent capitals A-Z, 8 for any of #$%&*|."""
    words = F.array_remove(F.split(text, r"[ \t\n\x0B\f\r]+"), "")

    def of_words(w: Column) -> Column:
        repetitive = 100 * F.size(F.array_distinct(w)).cast("long") < 50 * F.size(w).cast("long")
        return F.when(F.size(w) < 200, 1).otherwise(0) + F.when(repetitive, 2).otherwise(0)

    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")
    return (F.transform(F.array(words), of_words)[0]  # splits the text once
            + F.when(100 * capitals > 2 * F.length(text).cast("long"), 4).otherwise(0)
            + F.when(text.rlike(r"[#$%&*|]"), 8).otherwise(0))


def shapley_weights(filters: int) -> list[int]:
    """Whole weights of the table's entries for the first filter, by set of filters (as bits).

    Their sum over the table of removed documents is filters! times the first filter's Shapley
    value. The values x minimise the sum over all sets S of k(S) * (removed(S) - sum of x in S)^2,
    k being the Shapley kernel, and add up to what all filters remove.
    """
    full = 2**filters - 1
    kernel = {s: Fraction(filters - 1, comb(filters, s.bit_count()) * s.bit_count() * (filters - s.bit_count()))
              for s in range(1, full)}
    # Normal equations with a multiplier for the condition; the right-hand sides are linear in the table.
    rows = [[sum((k for s, k in kernel.items() if s >> i & s >> j & 1), Fraction(0)) for j in range(filters)] + [Fraction(1)]
            + [kernel.get(s, Fraction(0)) * (s >> i & 1) for s in range(full + 1)] for i in range(filters)]
    rows.append([Fraction(1)] * filters + [Fraction(0)] + [Fraction(int(s == full)) for s in range(full + 1)])
    for i in range(filters + 1):
        pivot = next(r for r in range(i, filters + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(filters + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    weights = [x * factorial(filters) for x in rows[0][filters + 1:]]
    assert all(w.denominator == 1 for w in weights)
    return [int(w) for w in weights]


def _for_filter(weights: list[int], filters: int, i: int) -> list[int]:
    """The first filter's weights turned into those of filter `i`: the two change places in every set."""
    def swapped(s: int) -> int:
        differ = (s ^ s >> i) & 1
        return s ^ (differ | differ << i)
    return [weights[swapped(s)] for s in range(2**filters)]


def audit_filters(failed: DataFrame, filters: str) -> DataFrame:
    """What each filter removes at each step of every order of the filters, for each part.

    `filters` has a letter for each filter. `failed` has the columns `part`, `mask` (bit i is set
    if the filter of letter i would remove the documents), `documents`, their number, and any
    part of them in further columns named `good` and `toxic`. Returns a row for each part,
    `filter_order` and `step`, zeros included, with the documents left (`kept`) and taken at that
    step (`removed`), those that the step's filter fails but were gone (`redundant`), those that
    no other filter removes (`unique_fails`), the good and toxic ones it takes, and its removals
    summed over all orders (`shapley`).
    """
    n, counts = len(filters), ("documents", "good", "toxic")
    by_mask = failed.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in counts])
    # A row for each part and set of filters; set 0 removes nothing.
    sets = by_mask.select("*", F.explode(F.sequence(F.lit(0), F.lit(2**n - 1))).alias("set"))
    gone = F.col("set").bitwiseAND(F.col("mask")) != 0
    removed = sets.groupBy("part", "set").agg(
        *[F.sum(F.when(gone, F.col(c)).otherwise(0)).alias(c) for c in counts], F.sum("documents").alias("total"))
    tables = removed.groupBy("part").agg(
        F.max("total").alias("total"),
        F.array_sort(F.collect_list(F.struct("set", *counts))).alias("gone"))

    weights, full = shapley_weights(n), 2**n - 1
    shares = F.array(*[sum((w * F.col("gone")[s]["documents"] for s, w in enumerate(_for_filter(weights, n, i)) if w), F.lit(0))
                       for i in range(n)])
    steps = [("".join(order), step + 1, sum(1 << filters.index(x) for x in order[:step]),
              1 << filters.index(order[step]), filters.index(order[step]) + 1)
             for order in permutations(filters) for step in range(n)]
    steps = failed.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, own int, share int")

    def at(sets: Column, count: str = "documents") -> Column:
        return F.element_at("gone", (sets + 1).cast("int"))[count]

    before, own = F.col("before"), F.col("own")
    after = before.bitwiseOR(own)
    taken = {c: at(after, c) - at(before, c) for c in counts}
    # The steps are a fixed table of n! * n rows, so this pairs each part with its own rows of the result.
    return tables.withColumn("shares", shares).crossJoin(F.broadcast(steps)).select(
        "part", "filter_order", "step",
        (F.col("total") - at(after)).alias("kept"),
        taken["documents"].alias("removed"),
        (at(own) - taken["documents"]).alias("redundant"),
        (at(F.lit(full)) - at(F.lit(full).bitwiseXOR(own))).alias("unique_fails"),
        taken["good"].alias("good_lost"), taken["toxic"].alias("toxic_lost"),
        F.element_at("shares", F.col("share")).cast("long").alias("shapley"))


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by source and by the filters they fail, as `audit_filters` takes them.

    Filters A to D are those of `failures`; E takes every document whose text a smaller doc_id
    has too. A null text is empty, a null source is the empty one. Several rows of one doc_id
    and text fail E only if a smaller doc_id has the text; a missing doc_id counts as largest. A document is
    good or toxic if any of its labels says so.

    Texts are reduced to numbers before anything moves. Copies need no look at their whole group:
    all documents are counted as failing E, and then the first ones of each text are moved over.
    """
    text = F.coalesce("text", F.lit(""))
    known = labels.groupBy("doc_id").agg(*[F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(c) for c in ("quality", "toxic")])
    facts = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), failures(text).alias("mask"),
        # Two hashes with different seeds, 128 bits together.
        F.xxhash64(text).alias("h1"), F.xxhash64(F.lit("seed"), text).alias("h2"))
    counted = (facts.join(known, "doc_id", "left").groupBy("h1", "h2", "doc_id", "mask", "part").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum(F.coalesce("quality", F.lit(0))).alias("good"), F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic")))
    counts = ("documents", "good", "toxic")
    rows = F.collect_list(F.struct("part", *counts)).alias("rows")
    first = (counted.groupBy("h1", "h2", "doc_id", "mask").agg(rows)
             .groupBy("h1", "h2", "mask").agg(F.min_by("rows", F.struct(F.col("doc_id").isNull(), "doc_id")).alias("rows"))
             .select("mask", F.inline("rows")))
    def as_failing(mask: Column) -> Column:
        return mask.bitwiseOR(F.lit(REPEATED))

    copies = counted.select("part", as_failing(F.col("mask")).alias("mask"), *counts)
    moved = first.select("part", "mask", *counts, F.explode(F.array(F.lit(1), F.lit(-1))).alias("sign")).select(
        "part", F.when(F.col("sign") > 0, F.col("mask")).otherwise(as_failing(F.col("mask"))).alias("mask"),
        *[(F.col(c) * F.col("sign")).alias(c) for c in counts])
    return copies.unionByName(moved)


def document_filter_audit(spark: SparkSession, source: str) -> DataFrame:
    """The interaction of five document filters for each source of documents."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text", "source")
    labels = spark.read.parquet(f"{source}/labels.parquet").select("doc_id", "quality", "toxic")
    return audit_filters(document_failures(docs, labels), "ABCDE")
