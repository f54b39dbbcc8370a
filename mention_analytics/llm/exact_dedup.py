"""Exact duplicates by the digest of white-space-free text, held in a cuckoo-filter index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mention_analytics.llm.cuckoo import CuckooIndex

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Parts in which the copies of one digest are counted before they meet.
SALTS = 16
#: Groups returned at a time.
ROWS = 50_000


class DigestIndex:
    """Documents and best rank of every live digest, found through a cuckoo filter alone."""

    def __init__(self):
        self.filter, self.documents, self.best = CuckooIndex(), [], []

    def add(self, digest: bytes, documents: int, best: tuple) -> None:
        entry = self.filter.find(digest)
        if entry >= 0:
            self.documents[entry] += documents
            self.best[entry] = min(self.best[entry], best)
            return
        entry = self.filter.insert(digest)
        if entry == len(self.best):
            self.documents.append(documents)
            self.best.append(best)
        else:
            self.documents[entry], self.best[entry] = documents, best

    def withdraw(self, digest: bytes) -> bool:
        """Forget a text with all its documents; its place is given to the next new one."""
        return self.filter.delete(digest) >= 0

    def groups(self) -> Iterator[tuple[bytes, int, tuple]]:
        """Digest, number of documents and best rank of every live text."""
        for entry, digest in self.filter.live():
            yield digest, self.documents[entry], self.best[entry]


def text_digests(docs: DataFrame, *more: Column) -> DataFrame:
    """``doc_id``, ``digest`` of the text without white space, ``n_points`` of the original, and ``more``."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", *more, F.unhex(F.sha2(F.translate(text, WHITE_SPACE, ""), 256)).alias("digest"),
                       F.length(text).cast("long").alias("n_points"))


def duplicate_groups(digests: DataFrame) -> DataFrame:
    """``digest``, ``keep_id`` and ``group_size`` of every distinct digest.

    Copies are first counted in up to ``SALTS`` parts, so a text that fills a third of the table
    reaches the index as a few rows.
    """
    rank = F.struct((-F.col("n_points")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id")
    parts = (digests.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"))
             .agg(F.count("*").alias("documents"), F.min(rank).alias("best"))
             .select("digest", "documents", "best.n", "best.doc_id").repartition("digest"))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        live = DigestIndex()
        for batch in batches:
            ids = batch["doc_id"].astype("Int64")
            for digest, documents, n, doc_id in zip(batch["digest"], batch["documents"], batch["n"], ids):
                missing = doc_id is pd.NA
                live.add(bytes(digest), documents, (n, missing, 0 if missing else doc_id))
        groups = live.groups()
        while rows := list(islice(groups, ROWS)):
            digests, sizes, best = zip(*rows)
            yield pd.DataFrame({"digest": digests, "group_size": sizes,
                                "keep_id": pd.array([None if b[1] else b[2] for b in best], "Int64")})

    return parts.mapInPandas(index, "digest binary, group_size long, keep_id long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical without white space (space, tab, line and page breaks); null
    counts as empty.  The row with the most code points in its original text stays, then the one with
    the smallest ``doc_id``; a null id loses ties.  Rows repeated under one id and text count each and
    stay or go together.  Other columns are ignored; an empty table gives no rows.
    """
    digests = text_digests(docs)
    return digests.join(duplicate_groups(digests), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with exactly one row of each group of equal texts, unchanged.

    That row is the one :func:`exact_duplicates` keeps; of rows repeated under its id, the longest text.
    Rows without an id stay only if no equal text has one.  Rows are matched by id and digest, so neither
    a frequent text nor another text under the same id brings many rows together.
    """
    owner = lambda id_: F.coalesce(F.col(id_).cast("string"), F.lit("")).alias("owner")
    rows = text_digests(docs, F.struct("*").alias("row"), owner("doc_id"))
    place = F.row_number().over(Window.partitionBy("digest", "owner").orderBy(F.desc("n_points"), "row.text"))
    keepers = duplicate_groups(text_digests(docs)).select("digest", owner("keep_id"))
    return (rows.withColumn("place", place).where("place = 1")
            .join(keepers, ["digest", "owner"], "left_semi").select("row.*"))
