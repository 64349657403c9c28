"""Quality counts against a plain recount, and verdicts on clean and broken prose."""

import re
from collections import Counter

from mortwx.llm.quality import quality_verdicts


def recount(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    inside = {j for i, r in enumerate(runs) if often[r] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_counts(spark, prose):
    texts = [
        None, "", " \n\t ", "one", "a b", "a b c", "a a a a a", "x y z x y z x", "same\nsame\r\nsame\n\nsame \n", "é#|é <b> $5 & %", "a\x0bb\x0cc d e f g",
        prose(1, 300), (prose(2, 40) + "\n") * 3, prose(3, 20) + " " + prose(4, 100) + "\t" + prose(3, 20), "one two three " * 500, "𝒳 ω\n" * 3, "\\1 $0 [x] a.b",
    ]
    docs = spark.createDataFrame([(k, t, 9, "x") for k, t in enumerate(texts)], "doc_id long, text string, n_words int, words string")
    for row in quality_verdicts(docs).collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == recount(texts[row.doc_id]), texts[row.doc_id]
        assert row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words) and not (row.kept and row.base_failed)


def test_verdicts(spark, prose):
    clean = " ".join(f"{w} the" if k % 5 == 0 else w for k, w in enumerate(prose(7, 200).split(" ")))
    texts = [clean, clean.upper(), clean.replace(" ", "### "), (clean[:80] + "\n") * 40, clean.replace(" ", "")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.kept for r in quality_verdicts(docs).orderBy("doc_id").collect()] == [True, False, False, False, False]


def test_labelled_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    found = quality_verdicts(spark.read.parquet(f"{tables}/documents.parquet")).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    rows = found.where("not base_failed").select("kept", "quality").collect()
    good, bad = [r.kept for r in rows if r.quality == 1], [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.1 * len(bad)
