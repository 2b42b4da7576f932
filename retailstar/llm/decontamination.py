"""Finding passages of benchmark items in documents.

An item is looked for in windows of consecutive words. A document can only hold a window
if it holds all of its words, so looking for one of them is enough, and the word that is
rarest in the documents leaves the fewest places to compare. The place must leave room for
the words before and after it; there the whole window is compared word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.textbytes import text_key

#: What separates words once A-Z are lower case: ASCII but for digits and letters.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Windows that are sent to every task; with more of them, the words are shuffled instead.
BROADCAST_WINDOWS = 200_000

_KEY = ["text_hash", "text_size"]
_ADDED = ["n_words", "n_hit", "item_ids", "contaminated"]


def words(text: Column) -> Column:
    """The words of a text in order; null has none."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lower, SEPARATOR), ""), F.array().cast("array<string>"))


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """The distinct windows of all items as `window`, and in `item_ids` the items that have each.

    An item of fewer words than `length` is one window; an item without words has none.
    """
    split = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
    last = F.greatest(F.size("words") - length, F.lit(0))
    windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("words", i + 1, length))
    return (split.where(F.size("words") > 0).select("item_id", F.explode(windows).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("item_ids")))


def find_items(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Mark the words of `docs` that lie inside any occurrence of a window of `items`.

    `docs` has a column `text`, `items` has `item_id` and `text`. Adds `n_words`, `n_hit`
    (words hit), `item_ids` (the sorted ids, as strings, of items with an occurring window)
    and `contaminated` (any word is hit); columns of these names are replaced. A null or
    empty text has no words. Items that share an id count as one; a null id is not listed,
    though its windows hit.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       *text_key(F.col("text")))
    windows = item_windows(items, length).checkpoint()
    few = windows.count() <= BROADCAST_WINDOWS

    def sent(small: DataFrame) -> DataFrame:
        return F.broadcast(small) if few else small

    of_items = windows.select(F.explode("window").alias("word")).distinct()
    rarity = (docs.select(F.explode(words(F.col("text"))).alias("word"))
              .join(sent(of_items), "word").groupBy("word").count())
    # A window with a word that no document has can't occur: the inner join drops it below.
    placed = windows.select("window", "item_ids", F.posexplode("window").alias("before", "word"))
    rarest = (placed.join(rarity, "word", "left")
              .groupBy("window", "item_ids")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "before")).alias("rarest"))
              .where("rarest.count > 0")
              .select("window", "item_ids", "rarest.word", "rarest.before").checkpoint())

    places = rows.select(*_KEY, words(F.col("row.text")).alias("words"))
    places = places.select(*_KEY, F.size("words").alias("n"), F.posexplode("words").alias("at", "word"))
    start = F.col("at") - F.col("before")
    found = (places.join(sent(rarest), "word")
             .where((start >= 0) & (start + F.size("window") <= F.col("n")))
             .select(*_KEY, start.alias("start"), "window", "item_ids").distinct()
             .groupBy(_KEY).agg(F.collect_list(F.struct("start", "window", "item_ids")).alias("places")))

    # As an element of an array, the words are split once for a text and not for each place.
    def compared(w: Column) -> Column:
        return F.filter("places", lambda p: F.slice(w, p["start"] + 1, F.size(p["window"])) == p["window"])

    split = words(F.col("row.text"))
    none = F.array().cast(found.schema["places"].dataType)
    checked = (rows.join(found, _KEY, "left")
               .select("row", F.size(split).alias("n"),
                       F.when(F.col("places").isNull(), none)
                       .otherwise(F.transform(F.array(split), compared)[0]).alias("hits")))
    hit = F.flatten(F.transform("hits", lambda p: F.sequence(p["start"], p["start"] + F.size(p["window"]) - 1)))
    ids = F.array_compact(F.flatten(F.transform("hits", lambda p: p["item_ids"])))
    return checked.select(
        *[F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in _ADDED],
        F.col("n").cast("long").alias("n_words"),
        F.size(F.array_distinct(hit)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(ids)).alias("item_ids"),
        (F.size("hits") > 0).alias("contaminated"))


def document_contamination(spark: SparkSession, source: str) -> DataFrame:
    """How much of every document comes from benchmark items, and a digest of their ids."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{source}/benchmark.parquet")
    return find_items(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")
