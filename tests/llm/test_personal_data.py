"""Personal data against plain Python patterns, and identifiers found by the words before them."""

from __future__ import annotations

import hashlib
import re

import pytest

from mention_analytics.llm import personal_data

# All names, numbers and addresses below are made up for these tests.
TEXTS = [
    None, "", " \n", "no data here", "Ünï 🎉 jo.doe+x@mail.example.org, and a@b.co_x@d.ee",
    "a@b a@b. .@x.y --@-.- @x.y", "10.0.0.1 999.1.1.1 1.2.3.4.5.6.7.8 0010.1.2.3 1..2.3.4",
    "card 4111 1111 1111 1111 then 4111-1111-1111-1112 and 4111111111111111 5", "12345678901234567890 4 1 1",
    "call +1 (017) 555-7713, +49.30.1234567- or +1 2 +12345678901234567", "+1+1+12345678 90 ) (",
    "x" * 5000 + "@y.z" + ".1" * 3000, "1 " * 4000, "a." * 3000,
    "jo@x.org jo@x.org 1.1.1.1 1.1.1.1", "jo@x.org jo@x.org 1.1.1.1 1.1.1.1",
]


def expected_spans(text):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (i % 2 + 1), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15))
    return {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text or "") if good(m)]
            for kind, pattern, good in rules}


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, value string")


def test_known_shapes_match_plain_patterns(spark):
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, TEXTS)).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        spans = expected_spans(text)
        listed = ",".join(s for kind in spans.values() for s in kind)
        row = found[i]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(map(len, spans.values())), text
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert row.spans == listed


def test_identifiers_of_other_shapes_are_found_behind_trusted_words(spark):
    texts = [f"Please reach member: +49 30 555{i}77{i} today" for i in range(8)]
    texts += ["Please reach member: KX-204417 today", "built in version KX-204418 of it", "the 204419 plain words"]
    texts += [f"the dog and the cat, version {i}" for i in range(5)]
    rows = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert rows[8] == "context:21:30"
    assert rows[9] == rows[10] == ""
    assert all(rows[i].startswith("phone:21:") and "context" not in rows[i] for i in range(8))


def test_trust_spreads_from_values_to_new_patterns(spark):
    """Values behind a trusted word lend trust to another word that stands before the same values."""
    seeds = [("member: ", i, True) for i in range(20)]
    shared = [("member: ", 100, False), ("member: ", 101, False)]
    follow = [("holder ", v, v < 20) for v in (1, 2, 3, 100, 101)] + [("lot ", v, False) for v in (300, 301, 302)]
    found = spark.createDataFrame(seeds + shared + follow, "pattern string, value long, seed boolean")
    places = spark.createDataFrame([("member: ", 22), ("holder ", 5), ("lot ", 3)], "pattern string, places long")
    trust = {r.pattern: r.trust for r in personal_data.trusted_patterns(found, places).collect()}
    assert set(trust) == {"member: ", "holder "}
    assert trust["holder "] == pytest.approx((3 + 2 * trust_of_shared(trust)) / 6, abs=0.05)


def trust_of_shared(trust):
    return 1 - (1 - trust["member: "]) * (1 - trust["holder "])


def test_empty_table_gives_no_rows(spark):
    assert personal_data.find_personal_data(documents(spark, [])).count() == 0
