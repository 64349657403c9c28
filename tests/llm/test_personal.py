"""Spans of personal data against plain regular expressions, and masking. All data here are made up."""

import random
import re

from pyspark.sql import functions as F

from mortwx.llm.personal import masked, personal_spans


def luhn(digits):
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    out = []
    digits = lambda hit: re.sub("[^0-9]", "", hit)
    for kind, pattern, valid in (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda hit: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda hit: all(int(p) <= 255 for p in hit.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda hit: 16 <= len(digits(hit)) <= 19 and luhn(digits(hit))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit: 8 <= len(digits(hit)) <= 15),
    ):
        out += [(kind, m.start(), m.end()) for m in re.finditer(pattern, text or "") if valid(m[0])]
    return out


def test_fixed_kinds(spark):
    rng = random.Random(6)
    pieces = ["a.b", "@", "x-y.zz", "+", "1", "23", "255", "256", ".", ".", "-", " ", " ", "(", ")", "é", "𝒳", "%", "4111111111111111", "4111 1111-1111 1111", "+49 (30) 1234-567", "\n", "007", "٣"]
    texts = [None, "", "a@b.c+x@d.e", "a@b.c.d@e.f", "1.2.3.4.5.6.7.8", "+1 23", "9" * 40, "4111111111111111 9", "a" * 3000 + "@", "." * 2000 + "1.1.1.1", "0000.0.0.01 99999999999.1.1.1"]
    texts += ["".join(rng.choices(pieces, k=rng.randrange(1, 25))) for _ in range(1500)]
    docs = spark.createDataFrame([(k, t, "s") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    for row in personal_spans(docs).collect():
        assert [tuple(s) for s in row.spans if s.kind != "secret"] == expected(row.text), row.text


def test_secrets_and_masks(spark, prose):
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c"
    texts = [f'{prose(k, 9)} token = "{key[k % 9:]}" {prose(k + 1, 5)} section 2024-05-{10 + k % 9} of covid19x' for k in range(40)]
    texts += ["mail é.me@x.org é ip 10.0.0.1.", "plain", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = masked(personal_spans(docs)).orderBy("doc_id").collect()
    for k in range(40):
        assert found[k].text == texts[k].replace(key[k % 9:], "<secret>")
    assert [r.text for r in found[40:]] == ["mail é<email> é ip <ip>.", "plain", None, ""]
    assert personal_spans(docs.limit(0)).collect() == []


def test_columns_named_like_helpers_survive(spark):
    names = ["doc_id", "_text", "_base", "_codes", "_hits", "_digits", "_row", "text"]
    row = ("1", "a", "b", "c", "d", "e", "f", "mail a@b.org")
    found = masked(personal_spans(spark.createDataFrame([row], names)))
    assert found.columns == names and tuple(found.first()) == (*row[:-1], "mail <email>")


def test_many_hits_in_one_text(spark):
    line = "x é a@b.org 10.0.0.1, code abcd1234efgh5678 "
    text = line * 25_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = personal_spans(docs)
    found = spans.first().spans
    assert [tuple(s) for s in found if s.kind != "secret"] == expected(text)
    left = masked(spans.withColumn("spans", F.filter("spans", lambda s: s["kind"] != "secret"))).first().text
    assert left == line.replace("a@b.org", "<email>").replace("10.0.0.1", "<ip>") * 25_000
