"""Secrets in text, by known shapes and by the entropy of random-looking strings.

Everything is built from SQL functions, so the scan stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mention_analytics.llm.spans import let, matches

#: Kinds with a fixed shape: pattern, and the shortest length of the value (group 2) or whole match.
ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12)
ACCESS = (r"AKIA[A-Z0-9]{14,}", 0, 18)
HEX = (r"[0-9a-f]{16,}", 0, 16)
#: Whole runs of 20 or more key characters with at least one digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20
#: Characters of a candidate whose windows are measured in one go.
BLOCK = 256
#: Bits per character that a window must reach, by the characters the candidate consists of.
CLASSES = ((r"^[0-9]+$", 3.2), (r"^[0-9A-Fa-f-]+$", 3.0), (r"^[0-9a-z_-]+$|^[0-9A-Z_-]+$", 3.5), (r"", 3.8))
#: Harmless strings: UUIDs, dates and times, and placeholders.
ALLOWED = (r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", r"(?i)example|x{6}|_{6}|={6}")


def _spans(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """``(start, kind, end, value)`` of all matches whose group is long enough."""
    long_enough = F.filter(matches(text, pattern, group), lambda m: F.length(m["value"]) >= least)
    return F.transform(long_enough, lambda m: F.struct(
        m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"), m["value"].alias("value")))


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` characters of an ASCII string in a row.

    The string is cut into blocks that overlap by a window.  Within a block, ``counts`` holds one
    character for each of the 128 codes, whose own code is the number of its occurrences in the window plus
    32; a character that enters or leaves changes one count ``c`` and its term in the sum of ``c * log2(c)``.
    """
    term = lambda c: c * F.log2(F.greatest(c, F.lit(1)).cast("double"))
    blocks = f"(.{{1,{BLOCK}}})(?=(.{{0,{window - 1}}}))"
    parts = F.zip_with(F.regexp_extract_all(value, F.lit(blocks), F.lit(1)),
                       F.regexp_extract_all(value, F.lit(blocks), F.lit(2)), lambda a, b: F.concat(a, b))

    def count(state: Column, char: Column, change: int) -> Column:
        def changed(known: Column) -> Column:
            c = known["code"] - 32
            return F.struct(
                F.overlay(state["counts"], F.char(known["code"] + change), known["place"], F.lit(1)).alias("counts"),
                (state["total"] + term(c + change) - term(c)).alias("total"))
        return let(let(F.ascii(char) + 1, lambda at: F.struct(
            at.alias("place"), F.ascii(state["counts"].substr(at, F.lit(1))).alias("code"))), changed)

    def lowest(part: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            entered = count(state, part.substr(i, F.lit(1)), 1)
            moved = let(entered, lambda s: F.when(i > window, count(s, part.substr(i - window, F.lit(1)), -1)).otherwise(s))
            return let(moved, lambda s: F.struct(s["counts"].alias("counts"), s["total"].alias("total"), F.when(
                i >= window, F.least(state["low"], s["total"])).otherwise(state["low"]).alias("low")))
        start = F.struct(F.lit(" " * 128).alias("counts"), F.lit(0.0).alias("total"),
                         F.lit(float("inf")).alias("low"))
        return F.aggregate(F.sequence(F.lit(1), F.length(part)), start, step, lambda s: s["low"])

    return F.log2(F.lit(float(window))) - F.array_min(F.transform(parts, lowest)) / window


def _random_looking(value: Column) -> Column:
    least = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        least = F.when(value.rlike(pattern), bits).otherwise(least)
    harmless = F.lit(False)
    for pattern in ALLOWED:
        harmless = harmless | value.rlike(pattern)
    return ~harmless & (window_entropy(value) >= least)


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    ``spans`` lists ``kind:start:end`` in code points, by start and then kind: assigned passwords and
    tokens, cloud access keys, long hexadecimal strings, and ``entropy`` for other strings whose
    characters look random and that no allow pattern covers.  ``base_sha256`` covers the first three
    kinds.  Null counts as empty; repeated rows are scanned each; other columns are ignored.
    """
    names = F.array(*map(F.lit, ("assign", "access", "hex", "entropy")))
    text = F.coalesce("text", F.lit(""))
    kinds = docs.select("doc_id", *[_spans(text, i, *kind).alias(name) for i, (name, kind) in enumerate(
        (("assign", ASSIGN), ("access", ACCESS), ("hex", HEX), ("entropy", (CANDIDATE, 0, WINDOW))))])
    listed = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
    base = F.concat("assign", "access", "hex")
    return kinds.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.concat(base, F.filter("entropy", lambda s: _random_looking(s["value"])))).alias("spans"))
