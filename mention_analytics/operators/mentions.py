"""Brand mentions found in post text by catalogue substring matching.

A post mentions a catalogued brand when the lower-cased brand name occurs
anywhere in the lower-cased text (inside longer words too).  Empty
catalogue names name no brand and never match.

Names are compiled into one automaton that reads each text once, so a post
costs the same with ten brands as with a hundred thousand, and nothing is shuffled.
Every task holds the automaton; a catalogue of more than ``AUTOMATON_LIMIT`` names
(checked, not assumed) would not fit there, and is matched with an equi-join on the
first characters of each name instead, with the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.text import mention_record
from .joins import bounded_rows

AUTOMATON_LIMIT = 500_000
GRAM = 4
TEXT_KEY = "xxhash64(post_text)"


def catalog(brands: DataFrame) -> DataFrame:
    """brand_id, brand_name and the lower-cased name used for matching."""
    return (brands.select("brand_id", "brand_name", F.lower("brand_name").alias("brand_lower"))
            .where(F.length("brand_lower") > 0))


FOUND = "array<struct<brand_id:bigint,brand_name:string>>"


def _name_finder(brands: DataFrame, limit: int) -> Callable[[Column], Column] | None:
    """Function from a text column to the catalogued brands in it, in catalogue order; None beyond ``limit`` names."""
    rows = bounded_rows(catalog(brands), limit)
    if rows is None:
        return None
    rows.sort(key=lambda r: r.brand_id)
    if not rows:
        return lambda text: F.when(text.isNotNull(), F.array().cast(FOUND))
    shared = brands.sparkSession.sparkContext.broadcast([tuple(r) for r in rows])

    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids, names, lowered = zip(*shared.value)
        entries = pa.StructArray.from_arrays([pa.array(ids, pa.int64()), pa.array(names)], ["brand_id", "brand_name"])
        automaton, places = ahocorasick.Automaton(), {}
        for place, name in enumerate(lowered):
            places.setdefault(name, []).append(place)
        for name, same in places.items():
            automaton.add_word(name, same)
        automaton.make_automaton()
        for part in texts:
            hits, ends = [], [0]
            for text in part.to_pylist():
                hits += sorted({place for _, same in automaton.iter(text or "") for place in same})
                ends.append(len(hits))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries.take(pa.array(hits, pa.int64())))

    return lambda text: F.arrow_udf(find, FOUND)(F.lower(text))


def _pairs_by_join(posts: DataFrame, cat: DataFrame) -> DataFrame:
    """(post_id, text_key, brand_id, brand_name) for every match, via a k-gram equi-join.

    Each name is looked up by its own first letters, up to ``GRAM``, so short names do not
    widen the search for others.  Repeated ids are told apart by a hash of their text.
    """
    size = F.least(F.length("brand_lower"), F.lit(GRAM))
    keyed = cat.withColumn("_gram", F.substring("brand_lower", F.lit(1), size))
    sizes = sorted(r[0] for r in cat.select(size).distinct().collect())
    lowered = posts.select("post_id", F.expr(TEXT_KEY).alias("text_key"), F.lower("post_text").alias("_lower")).distinct()

    def grams(k: int) -> Column:
        n = F.length("_lower") - k + 1
        starts = F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
        return F.array_distinct(F.transform(starts, lambda i: F.substring("_lower", i, F.lit(k))))

    every = F.concat(*map(grams, sizes)) if sizes else F.array().cast("array<string>")
    found = lowered.select("post_id", "text_key", F.explode(every).alias("_gram"))
    candidates = found.join(keyed, "_gram").select("post_id", "text_key", "brand_id", "brand_name", "brand_lower")
    verified = candidates.join(lowered, ["post_id", "text_key"]).where(F.contains("_lower", "brand_lower"))
    return verified.select("post_id", "text_key", "brand_id", "brand_name")


def brand_mentions(staged: DataFrame, brands: DataFrame, automaton_limit: int = AUTOMATON_LIMIT,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """post_id, the ``keep`` columns and the array of mention records in
    catalogue (brand_id) order."""
    text = F.col("post_text")
    if find := _name_finder(brands, automaton_limit):
        return staged.withColumn("_found", find(text)).select("post_id", *keep, F.transform(
            "_found", lambda b: mention_record(b["brand_name"], text)).alias("brands"))
    pairs = _pairs_by_join(staged.select("post_id", "post_text"), catalog(brands))
    grouped = pairs.groupBy("post_id", "text_key").agg(
        F.sort_array(F.collect_list(F.struct("brand_id", "brand_name"))).alias("_found"))
    out = staged.select("post_id", "post_text", F.expr(TEXT_KEY).alias("text_key"), *keep).join(
        grouped, ["post_id", "text_key"], "left")
    found = F.coalesce(F.col("_found"), F.array().cast("array<struct<brand_id:bigint,brand_name:string>>"))
    return out.select("post_id", *keep, F.transform(
        found, lambda b: mention_record(b["brand_name"], text)).alias("brands"))


def brand_mention_pairs(staged: DataFrame, brands: DataFrame, automaton_limit: int = AUTOMATON_LIMIT,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (post, catalogued brand) whose name occurs in the text."""
    cols = ("brand_mentioned", "processing_date", *keep)
    if find := _name_finder(brands, automaton_limit):
        pairs = staged.select("post_id", *cols, F.explode(find(F.col("post_text"))).alias("_b"))
        pairs = pairs.select("post_id", "_b.*", *cols)
    else:
        found = _pairs_by_join(staged.select("post_id", "post_text"), catalog(brands))
        pairs = found.join(staged.select("post_id", F.expr(TEXT_KEY).alias("text_key"), *cols), ["post_id", "text_key"])
        pairs = pairs.select("post_id", "brand_id", "brand_name", *cols)
    return pairs.withColumn("tag_agrees", F.col("brand_mentioned") == F.upper(F.col("brand_name")))


def share_of_voice(pairs: DataFrame) -> DataFrame:
    """Each brand's share of all brand mentions of a day, from (post, brand) pairs.

    The day's total is a window over the counted brand-days, never over posts.
    """
    counted = pairs.groupBy("processing_date", "brand_id", "brand_name").agg(F.count(F.lit(1)).alias("mentions"))
    total = F.sum("mentions").over(Window.partitionBy("processing_date"))
    return counted.withColumn("all_mentions", total).withColumn("share", F.col("mentions") / F.col("all_mentions"))
