"""Personal data in text: known shapes, and identifiers that stand where known ones usually stand.

Everything is built from SQL functions and DataFrame operations, so the scan stays inside the JVM.

Identifiers of known shape are the seeds.  The word before an identifier, with what separates them, is a
pattern ("account: ").  Patterns and the values found behind them form a graph, in which trust flows from
seed values to patterns and from patterns to other values, for a few rounds.  A pattern that nearly always
announces a trusted value then marks the identifiers of other shapes that follow it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mention_analytics.config import shared_root
from mention_analytics.llm.spans import matches

#: Known shapes.  ``\G`` lets an address begin where the one before it ended.
SHAPES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Identifiers of any other shape: six to nineteen digits in groups, with up to four letters before them.
OTHER = (r"(?<![\p{L}\p{N}@+._/=-])(?:[A-Za-z]{1,4}[-/]?)?[0-9](?:[-./\x20]?[0-9]){5,18}+(?![\p{L}\p{N}@])")
BYTE_GROUPS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
#: A word and up to four other characters behind it.
PATTERN = r"\p{L}{1,30}[^\p{L}\p{N}\n]{1,4}"
PATTERN_LENGTH = 34
ROUNDS = 3
#: Share of a pattern's places that must hold trusted values, and distinct seeds that it needs.
LEAST_TRUST = 0.5
LEAST_SEEDS = 3


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    def worth(place: Column) -> Column:
        digit = digits.substr(F.length(digits) - place, F.lit(1)).cast("int") * (place % 2 + 1)
        return F.when(digit > 9, digit - 9).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda s, i: s + worth(i)) % 10 == 0


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(BYTE_GROUPS),
    "card": _is_card,
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def _found(text: Column, pattern: str, valid) -> Column:
    """``(start, end, value, pattern)`` of the matches that ``valid`` accepts; values as hashes."""
    announced = lambda gap: F.regexp_extract(F.lower(F.right(gap, F.lit(PATTERN_LENGTH))), f"{PATTERN}$", 0)
    return F.transform(F.filter(matches(text, pattern), lambda m: valid(m["value"])), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), F.xxhash64(m["value"]).alias("value"),
        F.nullif(announced(m["gap"]), F.lit("")).alias("pattern")))


def _scan(docs: DataFrame) -> DataFrame:
    """Identifiers of every document by kind, with a number that tells rows apart."""
    text = F.coalesce("text", F.lit(""))
    known = lambda value: VALID["ip"](value) | VALID["card"](value)
    others = F.filter(_found(text, OTHER, lambda v: ~known(v)), lambda m: m["pattern"].isNotNull())
    return docs.select("doc_id", F.monotonically_increasing_id().alias("row"), others.alias("others"),
                       *[_found(text, SHAPES[kind], VALID[kind]).alias(kind) for kind in SHAPES])


def _places(docs: DataFrame) -> DataFrame:
    """How often each word, with what follows it, occurs in the whole table."""
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(PATTERN), F.lit(0)))
    return docs.select(words.alias("pattern")).groupBy("pattern").agg(F.count("*").alias("places"))


def trusted_patterns(found: DataFrame, places: DataFrame) -> DataFrame:
    """``pattern, trust, seeds`` of the patterns that reliably announce personal data.

    ``found`` has a row per identifier: ``pattern``, ``value`` and whether it is a ``seed``; ``places`` has
    the occurrences of every pattern.  A pattern's trust is the trust of the values behind it, summed and
    divided by all its places; a value's trust is 1 for a seed, else the chance that at least one of its
    patterns is right.  Patterns that mostly stand before plain text can't be trusted and take no part.
    """
    links = found.where(F.col("pattern").isNotNull()).groupBy("pattern", "value").agg(
        F.count("*").alias("times"), F.max(F.col("seed").cast("double")).alias("seed"))
    usable = links.groupBy("pattern").agg(F.sum("times").alias("times"), F.sum("seed").alias("seeds")).join(
        places, "pattern").where(F.col("times") >= LEAST_TRUST * F.col("places"))
    links = links.join(usable.select("pattern", "places"), "pattern").checkpoint()
    values = links.select("pattern", "value", "times", "places", "seed", F.col("seed").alias("trust"))
    for _ in range(ROUNDS):
        patterns = values.groupBy("pattern").agg(
            (F.sum(F.col("times") * F.col("trust")) / (F.max("places") + 1)).alias("trust"), F.sum("seed").alias("seeds"))
        doubt = F.sum(F.log1p(-F.least("trust", F.lit(0.999999))))
        trust = (links.join(patterns.select("pattern", "trust"), "pattern").groupBy("value")
                 .agg(F.greatest(F.max("seed"), 1 - F.exp(doubt)).alias("trust")))
        values = links.join(trust, "value")
    return patterns.where((F.col("trust") >= LEAST_TRUST) & (F.col("seeds") >= LEAST_SEEDS))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.

    ``spans`` lists ``kind:start:end`` in code points, by kind and then start: mail addresses, network
    addresses, payment cards, telephone numbers, and as ``context`` the identifiers of other shapes behind
    trusted patterns.  The counts and ``base_sha256`` cover the first four kinds.  Null counts as empty;
    repeated rows are scanned each; other columns are ignored; an empty table gives no rows.
    """
    shared_root(docs.sparkSession)
    scanned = _scan(docs).checkpoint()
    one_by_one = lambda spans, seed: scanned.select(F.explode(spans).alias("s"), F.lit(seed).alias("seed")).select(
        "s.pattern", "s.value", "seed")
    found = one_by_one(F.concat(*SHAPES), True).unionByName(one_by_one(F.col("others"), False))
    patterns = trusted_patterns(found, _places(docs)).select("pattern")
    context = (scanned.select("row", F.explode("others").alias("s")).select("row", "s.*").join(patterns, "pattern")
               .groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("context")))

    def listed(kind: str) -> Column:
        return F.transform(F.array_sort(F.coalesce(kind, F.array())), lambda s: F.concat_ws(
            ":", F.lit(kind), s["start"], s["end"]))

    base = F.concat(*map(listed, SHAPES))
    return scanned.join(context, "row", "left").select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in SHAPES],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, listed("context")), ",").alias("spans"))
