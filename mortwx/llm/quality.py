"""Rule-based quality filter: a table of thresholds, evaluated in one Spark projection.

Counts come from arrays of each text's words and lines. Every rule names a ratio of those
counts and the range that ordinary prose keeps; a document stays if it is inside all ranges.
Only built-in column functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it was with on as be by are this at from "
    "le la les des en un une du et est que qui dans pour pas sur au "
    "der die das und ist von den dem zu mit ein eine nicht auf für im "
    "el los las y se por con su para como del al lo no es"
).split()

# ratio -> least and greatest value kept (None: open)
THRESHOLDS: dict[str, tuple[float | None, float | None]] = {
    "word_length": (3.0, 10.0),
    "symbols_per_word": (None, 0.1),
    "stop_word_share": (0.03, None),
    "duplicate_line_share": (None, 0.5),
}

# A text fails outright below so many words, or above this percentage of words in repeated runs.
LEAST_WORDS = 50
MOST_REPEATED = 50


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words stand in a run of three that the text has twice or more.

    The runs' hashes are sorted with their positions, so repeats become neighbours; the
    sorted positions of repeated runs then add at most three words each.
    """
    last = F.size(words) - 3
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def in_order(runs: Column) -> Column:
        repeats = F.filter(runs, lambda r, k: (r["h"] == F.get(runs, k - 1)["h"]) | (r["h"] == F.get(runs, k + 1)["h"]))
        return _once(F.sort_array(F.transform(repeats, lambda r: r["i"])), _covered)

    def found(hashes: Column) -> Column:
        runs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _once(runs, in_order)).otherwise(0)

    return F.when(last > 0, _once(hashes, found)).otherwise(0).cast("long")


def _covered(positions: Column) -> Column:
    steps = F.transform(positions, lambda p, k: F.least(F.coalesce(F.get(positions, k + 1) - p, F.lit(3)), F.lit(3)))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def quality_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the counts that the rules use to ``docs``, whose columns stay (NULL text: no words)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parts = "_".join(["parts", *docs.columns])  # a name that no column has
    held = docs.select("*", F.struct(words.alias("words"), lines.alias("lines")).alias(parts))
    words, lines = F.col(f"`{parts}`.words"), F.col(f"`{parts}`.lines")
    return held.select(
        *docs.columns,
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        _repeated_words(words).alias("n_repeat_words"),
    )


def quality_verdicts(docs: DataFrame, thresholds: dict[str, tuple[float | None, float | None]] = THRESHOLDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` for every row of ``docs``.

    ``base_failed``: too few words, or too many of them in repeated runs. ``kept``: not failed,
    and all ratios within ``thresholds``. Texts without a word fail. Other columns are ignored.
    """
    counted = quality_counts(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))).drop("text")
    ratios = {
        "word_length": F.try_divide("word_chars", "n_words"),
        "symbols_per_word": F.try_divide("n_symbols", "n_words"),
        "stop_word_share": F.try_divide("n_stop_words", "n_words"),
        "duplicate_line_share": F.try_divide("n_dup_lines", "n_lines"),
    }
    kept = ~F.col("base_failed")
    for name, (least, most) in thresholds.items():
        if least is not None:
            kept &= ratios[name] >= least
        if most is not None:
            kept &= ratios[name] <= most
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", kept)
