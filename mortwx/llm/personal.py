"""Finds and masks personal data: e-mail and IP addresses, payment cards, phone numbers and secrets.

Four kinds follow from fixed patterns. Secrets (keys, tokens, account numbers) have no such
pattern: every word that mixes letters and digits is a candidate, and simple labelers vote on
it by its shape, by word lists for what stands before it, and by its context. Nobody says
which votes are right; expectation maximisation estimates how far to trust each labeler, and
a logistic classifier learns from its result to decide on any combination of votes. Fitting
needs only the number of candidates per combination, a table of bounded size. Everything else
is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortwx.llm.storage import saved

# Patterns are written so that a search never tries a run of characters again from its middle.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_CODE = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+"

KINDS = ("email", "ip", "card", "phone")
# Words that announce a secret, and words that announce a harmless number.
SECRET_WORDS = "token key secret password passwd pwd apikey auth bearer credential iban passport account konto cuenta compte contraseña passwort clave"
PLAIN_WORDS = "version page chapter section figure table model part issue volume isbn doi commit build release"
_BEFORE = 32
# Characters of the pieces in which a text is held for cutting parts out of it.
_PAGE = 1024

_SPANS = "array<struct<start:int,end:int,hit:string>>"


def _luhn(digits: Column) -> Column:
    worth = F.transform(F.split(F.reverse(digits), ""), lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(F.when(d >= "5", 2 * d.cast("int") - 9).otherwise(2 * d.cast("int"))))
    return F.aggregate(worth, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str) -> Callable[[Column], Column]:
    """Whether a hit of this kind's pattern is one: address parts, check digits, number of digits."""

    def digits(span: Column) -> Column:
        return F.regexp_replace(span["hit"], "[^0-9]", "")

    def is_byte(part: Column) -> Column:
        return F.regexp_replace(part, "^0+(?=[0-9])", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")

    rules = {
        "ip": lambda span: F.forall(F.split(span["hit"], r"\."), is_byte),
        "card": lambda span: _luhn(digits(span)),
        "phone": lambda span: F.length(digits(span)).between(8, 15),
    }
    return rules.get(kind, lambda span: F.lit(True))


def _of_kind(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each integer of an array, what ``combine`` makes of it and all before it, from 0 on.

    Appending copies what is there already, so the array is gone through in parts of about the
    root of its length.
    """

    def scan(part: Column, first: Column) -> Column:
        found = F.aggregate(part, F.array(first), lambda held, v: F.concat(held, F.array(combine(F.element_at(held, -1), v))))
        return F.slice(found, 2, F.size(part))

    def joined(parts: Column) -> Column:
        totals = scan(F.transform(parts, lambda p: F.aggregate(p, F.lit(0), combine)), F.lit(0))
        return _let(totals, lambda t: F.flatten(F.transform(parts, lambda p, k: scan(p, F.coalesce(F.get(t, k - 1), F.lit(0))))))

    def parted(v: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(v))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(v), size), lambda k: F.slice(v, k, size))

    return _let(values, lambda v: F.when(F.size(v) > 0, _let(parted(v), joined)).otherwise(F.array().cast("array<int>")))


def _further(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _pages(text: Column) -> Column:
    """The text in pieces of equal length, from which :func:`_cut` takes a part without counting from the start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE}}}"), 0)


def _cut(pages: Column, start: Column, end: Column) -> Column:
    first = F.floor(start / _PAGE).cast("int")
    near = F.array_join(F.slice(pages, first + 1, F.floor(end / _PAGE).cast("int") - first + 1), "")
    return F.substring(near, start - first * _PAGE + 1, end - start)


def _placed(text: Column, hits: Column, pattern: str) -> Column:
    """Start and end of each hit in code points: the lengths of what lies between them add up."""

    def placed(hits: Column) -> Column:
        lengths = F.zip_with(F.slice(F.split(text, pattern), 1, F.size(hits)), hits, lambda gap, hit: F.length(gap) + F.length(hit))
        ends = _running(lengths, lambda total, length: total + length)
        return F.zip_with(ends, hits, lambda end, hit: F.struct((end - F.length(hit)).alias("start"), end.alias("end"), hit.alias("hit")))

    return F.when(F.size(hits) > 0, _let(hits, placed)).otherwise(F.array().cast(_SPANS))


def _apart(spans: Column, others: Column) -> Column:
    """Those of ``spans``, which never overlap each other, that overlap none of ``others``."""

    def marks(found: Column, own: bool) -> Column:
        hit = (lambda s: s["hit"]) if own else (lambda s: F.lit(""))
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(own).alias("own"), s["end"].alias("end"), hit(s).alias("hit")))

    def kept(order: Column) -> Column:
        reach = _running(F.transform(order, lambda m: F.when(m["own"], 0).otherwise(m["end"])), _further)

        def is_free(reach: Column) -> Callable[[Column, Column], Column]:
            following = lambda k: F.get(order, k + 1)
            return lambda m, k: m["own"] & (F.get(reach, k) <= m["start"]) & F.coalesce(following(k)["own"] | (following(k)["start"] >= m["end"]), F.lit(True))

        return _let(reach, lambda r: F.filter(order, is_free(r)))

    free = _let(F.sort_array(F.concat(marks(spans, True), marks(others, False))), kept)
    free = F.transform(free, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), m["hit"].alias("hit")))
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), free).otherwise(spans)


# name -> vote of a labeler on a candidate: 1 for a secret, 0 against, NULL for no opinion
def _votes(hit: Column, before: Column) -> dict[str, Column]:
    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, 1).when(no, 0)

    switches = F.length(F.regexp_replace(F.regexp_replace(hit, "[0-9]+", "0"), "[^0]+", "a"))
    word = F.lower(F.regexp_extract(before, r"([\p{L}_]+)[^\p{L}]*$", 1))
    return {
        "length": vote(F.length(hit) >= 20, F.length(hit) < 12),
        "shape": vote(hit.rlike("[A-Za-z]") & (switches >= 6), (switches <= 3) | hit.rlike("^[0-9-]+$")),
        "word": vote(word.rlike(f"(?:^|_)(?:{SECRET_WORDS.replace(' ', '|')})$"), word.isin(PLAIN_WORDS.split())),
        "context": vote(before.rlike(r"""[=:]\s*["']?$"""), before.rlike(r"(?:^|[.!?]\s|[(/#])$")),
    }


LABELERS = ("length", "shape", "word", "context")


def _found(docs: DataFrame) -> DataFrame:
    """``docs`` with the spans of the fixed kinds and the candidates for secrets with their votes."""
    text, none = F.col("_text"), F.array().cast("array<string>")
    gates = {"email": text.contains("@"), "phone": text.contains("+")}
    patterns = {"email": _EMAIL, "ip": _IP, "card": _CARD, "phone": _PHONE, "code": _CODE}
    hits = {k: F.when(gates.get(k, F.col("_digits")), F.regexp_extract_all(text, F.lit(p), 0)).otherwise(none) for k, p in patterns.items()}
    docs = docs.withColumn("_digits", text.rlike("[0-9]")).select("*", F.struct(*[h.alias(k) for k, h in hits.items()]).alias("_hits"))
    docs = docs.select("*", F.struct(*[_placed(text, F.col(f"_hits.{k}"), p).alias(k) for k, p in patterns.items()]).alias("_spans"))
    base = F.concat(*[_of_kind(k, F.filter(F.col(f"_spans.{k}"), _valid(k))) for k in KINDS])
    docs = docs.select("*", base.alias("_base"))

    def judged(pages: Column) -> Column:
        def votes(s: Column, before: Column) -> Column:
            return F.struct(s["start"].alias("start"), s["end"].alias("end"), *[v.cast("int").alias(k) for k, v in _votes(s["hit"], before).items()])

        return F.transform(F.col("_free"), lambda s: _let(_cut(pages, F.greatest(F.lit(0), s["start"] - _BEFORE), s["start"]), lambda before: votes(s, before)))

    docs = docs.select("*", _apart(F.col("_spans.code"), F.col("_base")).alias("_free"))
    pages = F.when(F.size("_free") > 0, _pages(text)).otherwise(none)
    return docs.select("*", _let(pages, judged).alias("_codes")).drop("_digits", "_hits", "_spans", "_free")


def fit_votes(patterns: list[tuple], counts: list[int], rounds: int = 50) -> tuple[np.ndarray, float]:
    """Weight of each labeler's vote (+1, -1, or 0 for none) and the base of the log-odds of a secret.

    ``patterns`` are the occurring combinations of votes. Expectation maximisation takes the
    labelers as independent given the truth and starts from the majority; the classifier is
    fitted to its estimates.
    """
    if not patterns:
        return np.zeros(len(LABELERS)), -1.0
    votes = np.array([[0 if v is None else 2 * v - 1 for v in p] for p in patterns])
    weight = np.array(counts, float)
    truth = 1 / (1 + np.exp(-2.0 * votes.sum(axis=1) + 1))
    for _ in range(rounds):
        prior = np.clip((weight * truth).sum() / weight.sum(), 1e-3, 1 - 1e-3)
        odds = np.full(len(votes), np.log(prior / (1 - prior)))
        for k in range(votes.shape[1]):
            for vote in (-1, 0, 1):
                cast = votes[:, k] == vote
                yes, no = ((weight * t * cast).sum() + 1 for t in (truth, 1 - truth))
                odds += cast * np.log(yes / ((weight * truth).sum() + 3) / (no / ((weight * (1 - truth)).sum() + 3)))
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    features = np.column_stack([votes, np.ones(len(votes))])
    share, weights = weight / weight.sum(), np.zeros(votes.shape[1] + 1)
    for _ in range(2000):
        weights += 0.5 * features.T @ (share * (truth - 1 / (1 + np.exp(-features @ weights)))) - 1e-4 * weights
    return weights[:-1], float(weights[-1])


def personal_spans(docs: DataFrame, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Adds ``spans`` to ``docs``: an array of kind, start and end (code points, end exclusive).

    The kinds are those of ``KINDS`` and ``secret``, in this order and then by start. Secrets
    never overlap the other kinds, which may overlap each other. NULL texts have no spans. All
    rows and columns stay, but for the text if ``keep_text`` is false. A column ``spans`` is replaced.
    """
    names = [c for c in docs.columns if (keep_text or c != text_col) and c != "spans"]
    # the columns travel in one of their own, so that none of them meets a helper's name
    found = _found(docs.select(F.struct(*names).alias("_row"), F.coalesce(F.col(text_col), F.lit("")).alias("_text")))
    found = saved(found.select("_row", "_base", "_codes"))
    voted = found.select(F.explode("_codes").alias("c")).groupBy(*[F.col(f"c.{k}").alias(k) for k in LABELERS]).count().collect()
    weights, base = fit_votes([tuple(r[k] for k in LABELERS) for r in voted], [r["count"] for r in voted])

    def secret(c: Column) -> Column:
        odds = F.lit(base)
        for name, weight in zip(LABELERS, weights):
            odds += F.coalesce(2 * c[name] - 1, F.lit(0)) * float(weight)
        return odds > 0

    return found.select(*[F.col("_row")[c].alias(c) for c in names], F.concat("_base", _of_kind("secret", F.filter("_codes", secret))).alias("spans"))


def masked(found: DataFrame, text_col: str = "text") -> DataFrame:
    """``found`` with each span of its text replaced by its kind in angle brackets, and without ``spans``."""
    text = F.col(text_col)

    def replaced(order: Column, reach: Column, pages: Column) -> Column:
        def put(s: Column, k: Column) -> Column:
            at = F.coalesce(F.get(reach, k - 1), F.lit(0))
            return F.when(s["start"] >= at, F.concat(_cut(pages, at, s["start"]), F.lit("<"), s["kind"], F.lit(">"))).otherwise("")

        return F.concat(F.array_join(F.transform(order, put), ""), _cut(pages, F.element_at(reach, -1), F.length(text)))

    order = F.sort_array(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    reach = lambda o: _running(F.transform(o, lambda s: s["end"]), _further)
    whole = _let(order, lambda o: _let(reach(o), lambda r: _let(_pages(text), lambda pages: replaced(o, r, pages))))
    return found.withColumn(text_col, F.when(F.size("spans") > 0, whole).otherwise(text)).drop("spans")
