"""Personal data in texts, with built-in expressions only.

Emails, IP addresses, card and phone numbers have exact rules.  Beyond those,
weak supervision finds credentials, written-out addresses and identity numbers:
labelers that know formats, word lists, contexts and shapes vote on every
candidate, expectation-maximisation estimates from their agreement how
reliable each is, and the result trains the classifier that decides.  Only
counts of vote and feature patterns, whose number is fixed, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive quantifiers keep long runs from being tried again and again.  A
# match may start where a run of its characters does, or where the last one ended.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

SPAN = "struct<start: int, end: int, value: string>"
#: Values that are summed up one after the other.
RUN = 256

KINDS = ("email", "ip", "card", "phone")

CANDIDATE = (r"(?<![A-Za-z0-9_+/-])(?:"
             r"(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+"
             r"|[0-9]{2,4}(?:[ .-][0-9]{2,4}){2,4}+(?![0-9])"
             r"|[A-Za-z0-9._-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++)")
#: Formats of keys, digests, identity numbers and written-out addresses.
FORMAT = (r"^(?:AKIA[0-9A-Z]{12,}|gh[pousr]_[A-Za-z0-9]{20,}|sk-[A-Za-z0-9-]{16,}|(?=[0-9]*+[a-f])[0-9a-f]{16,}"
          r"|[0-9]{3}-[0-9]{2}-[0-9]{4}|.*[\[(]at[\])].*)$")
#: Words that announce private values, in English, Spanish, French and German.
ANNOUNCING = (
    # credentials
    "password", "passwd", "pwd", "passphrase", "passcode", "pin", "secret", "token", "key", "apikey", "credential", "login", "bearer",
    "contraseña", "clave", "mot de passe", "clé", "jeton", "identifiant", "passwort", "kennwort", "schlüssel", "zugangscode",
    # identity documents
    "ssn", "social security", "passport", "tax id", "national id", "dni", "nif", "pasaporte", "seguridad social", "passeport",
    "sécurité sociale", "reisepass", "personalausweis", "steuernummer", "versicherungsnummer",
    # accounts
    "account", "iban", "bic", "swift", "cuenta", "compte", "konto", "kontonummer",
    # contacts
    "phone", "mobile", "cell", "tel", "fax", "contact", "mail", "email", "teléfono", "telefono", "móvil", "correo", "téléphone",
    "courriel", "telefon", "handy", "rufnummer",
)
ANNOUNCED = (r"(?iu)(?<![\p{L}0-9])(?:api[_ -])?(?:" + "|".join(ANNOUNCING)
             + r")(?:[_ .-]?(?:number|num|no|nr|id|code))?[^\p{L}0-9]{0,4}$")
ASSIGNED = r"""[=:]\s*["']?$"""
PLAIN = r"[\p{L},.] $"
#: Characters before a candidate that the labelers look at.
CONTEXT = 24

#: Weight of the labelers' expected reliability, as a share of all candidates.
PRIOR_SHARE = 0.25

VOTES = ("format_vote", "list_vote", "context_vote", "shape_vote")
FEATURES = ("length", "digits", "letters", "before")


class SpanModel(NamedTuple):
    """Log-odds of a private span, and what each feature value adds."""

    prior: float
    weights: dict[str, dict[int, float]]


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each of an array of integers, the total of all up to it.

    Totals are taken within parts of the array and then over the parts, as a
    list that grows by one value at a time is copied for each.
    """
    append = lambda done, value: F.array_append(done, add(F.element_at(done, -1), value))
    none = F.array().cast("array<int>")

    def joined(parts: Column) -> Column:
        before = F.aggregate(F.transform(parts, lambda part: F.aggregate(part, F.lit(0), add)), F.array(F.lit(0)), append)
        return F.flatten(F.zip_with(parts, before, lambda part, start: F.when(
            part.isNotNull(), F.slice(F.aggregate(part, F.array(start), append), 2, RUN)).otherwise(none)))

    cut = lambda own: F.transform(F.sequence(F.lit(0), F.floor((F.size(own) - 1) / RUN).cast("int")), lambda k: F.slice(own, k * RUN + 1, F.lit(RUN)))
    return let(values, lambda own: F.when(F.size(own) > 0, let(cut(own), joined)).otherwise(none))


def spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, value), in characters."""
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))

    def placed(values: Column) -> Column:
        lengths = F.filter(F.zip_with(values, gaps, lambda value, gap: F.length(value) + gap), lambda n: n.isNotNull())
        return F.zip_with(values, running(lengths, lambda a, b: a + b), lambda value, end: F.struct(
            (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def apart(candidates: Column, taken: Column) -> Column:
    """Candidates that overlap none of the ``taken`` spans.

    Both are read in one order: a candidate overlaps if a span that starts
    before its end reaches beyond its start.
    """
    events = F.array_sort(F.concat(
        F.transform(candidates, lambda c: F.struct(c["end"].alias("at"), F.lit(0).alias("reach"), c.alias("span"))),
        F.transform(taken, lambda s: F.struct(s["start"].alias("at"), s["end"].alias("reach"), F.lit(None).cast(SPAN).alias("span")))))

    def free(events: Column) -> Column:
        reached = running(F.transform(events, lambda e: e["reach"]), lambda a, b: F.greatest(a, b))
        return F.filter(F.zip_with(events, reached, lambda e, end: F.when(end <= e["span"]["start"], e["span"])), lambda c: c.isNotNull())

    return let(events, free)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _base(text: Column) -> dict[str, Column]:
    """Valid spans of each kind with an exact rule; most texts lack its telling character."""
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    none = F.array().cast(f"array<{SPAN}>")
    size = lambda s: F.length(_digits(s["value"]))
    digit = F.regexp_like(text, F.lit("[0-9]"))
    return {
        "email": F.when(F.contains(text, F.lit("@")), spans(text, EMAIL)).otherwise(none),
        "ip": F.when(digit, F.filter(spans(text, IP), lambda s: F.regexp_like(s["value"], F.lit(rf"^{part}(?:\.{part}){{3}}$")))).otherwise(none),
        "card": F.when(digit, F.filter(spans(text, CARD), lambda s: size(s).between(13, 19)
                                       & F.call_function("luhn_check", _digits(s["value"])))).otherwise(none),
        "phone": F.when(F.contains(text, F.lit("+")), F.filter(spans(text, PHONE), lambda s: size(s).between(9, 15))).otherwise(none),
    }


def find_base(docs: DataFrame) -> DataFrame:
    """``docs`` with an array of spans for each of ``KINDS``, and ``candidates`` for more."""
    text = F.coalesce("text", F.lit(""))
    worth = F.regexp_like(text, F.lit(r"[0-9]|[\[(]at[\])]"))
    none = F.array().cast(f"array<{SPAN}>")
    docs = docs.withColumns({**_base(text), "candidates": F.when(worth, spans(text, CANDIDATE)).otherwise(none)})
    taken = F.concat(*KINDS)
    crowded = (F.size("candidates") > 0) & (F.size(taken) > 0)
    return docs.withColumn("candidates", F.when(crowded, apart(F.col("candidates"), taken)).otherwise(F.col("candidates")))


def _before(span: Column) -> Column:
    start = F.greatest(span["start"] - CONTEXT, F.lit(0))
    return F.substring(F.col("text"), start + 1, span["start"] - start)


def _features(span: Column) -> dict[str, Column]:
    value, before = span["value"], _before(span)
    return {
        "length": F.least(F.length(value) / 4, F.lit(12)).cast("int"),
        "digits": (8 * F.length(_digits(value)) / F.length(value)).cast("int"),
        "letters": F.regexp_like(value, F.lit("[a-z]")).cast("int") + 2 * F.regexp_like(value, F.lit("[A-Z]")).cast("int"),
        "before": F.when(F.regexp_like(before, F.lit(ANNOUNCED)), 3).when(F.regexp_like(before, F.lit(ASSIGNED)), 2)
        .when(F.regexp_like(before, F.lit(PLAIN)), 1).otherwise(0),
    }


def _votes(span: Column) -> dict[str, Column]:
    """1 for private, -1 against, 0 for no opinion."""
    value, before = span["value"], _before(span)
    says = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    mixed = F.regexp_like(value, F.lit("[A-Za-z]")) & (F.length(_digits(value)) >= 3)
    return {
        "format_vote": says(F.regexp_like(value, F.lit(FORMAT)), F.regexp_like(value, F.lit("^[0-9]+$"))),
        "list_vote": says(F.regexp_like(before, F.lit(ANNOUNCED)), F.lit(False)),
        "context_vote": says(F.regexp_like(before, F.lit(ASSIGNED)), F.lit(False)),
        "shape_vote": says(mixed, ~F.regexp_like(value, F.lit("[A-Za-z]")) | (F.length(_digits(value)) <= 1)),
    }


def reliabilities(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that candidates of each vote pattern are private, by expectation-maximisation.

    Each labeler has its own chances of every vote for private and for other
    candidates.  They start from the majority of the votes, and a prior worth a
    part of the data holds that labelers are right more often than not, so that
    a corpus without any other candidates is not split in two.
    """
    strength = 5 + PRIOR_SHARE * sum(patterns.values())
    expected = {side: {vote: strength * share for vote, share in ((1 - 2 * (1 - side), 0.6), (0, 0.3), (1 - 2 * side, 0.1))} for side in (0, 1)}
    belief = {v: 1 / (1 + exp(-2.0 * sum(v))) for v in patterns}
    for _ in range(rounds):
        mass = [strength, strength]
        chance = [[dict(expected[side]) for _ in VOTES] for side in (0, 1)]
        for votes, n in patterns.items():
            for side, share in enumerate((1 - belief[votes], belief[votes])):
                mass[side] += n * share
                for k, vote in enumerate(votes):
                    chance[side][k][vote] += n * share
        for votes in patterns:
            odds = log(mass[1] / mass[0])
            for k, vote in enumerate(votes):
                odds += log(chance[1][k][vote] / mass[1]) - log(chance[0][k][vote] / mass[0])
            belief[votes] = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
    return belief


def fit_spans(found: DataFrame) -> SpanModel:
    """Train the span classifier on the ``candidates`` of all texts in ``found``."""
    spans_ = found.select("text", F.explode("candidates").alias("span"))
    rows = (spans_.select(*(c.alias(k) for k, c in {**_votes(F.col("span")), **_features(F.col("span"))}.items()))
            .groupBy(*VOTES, *FEATURES).count().collect())
    patterns: dict[tuple[int, ...], int] = {}
    for row in rows:
        votes = tuple(row[k] for k in VOTES)
        patterns[votes] = patterns.get(votes, 0) + row["count"]
    belief = reliabilities(patterns)
    total, sums = [1.0, 1.0], {k: {} for k in FEATURES}
    for row in rows:
        share = belief[tuple(row[k] for k in VOTES)]
        for side, part in enumerate((row["count"] * (1 - share), row["count"] * share)):
            total[side] += part
            for k in FEATURES:
                sums[k].setdefault(row[k], [0.5, 0.5])[side] += part
    weights = {k: {v: log(b / total[1]) - log(a / total[0]) for v, (a, b) in own.items()} for k, own in sums.items()}
    return SpanModel(log(total[1] / total[0]), weights)


def _private(span: Column, model: SpanModel) -> Column:
    odds = F.lit(model.prior)
    for name, value in _features(span).items():
        if known := model.weights[name]:
            table = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
            odds = odds + F.coalesce(F.try_element_at(table, value), F.lit(0.0))
    return odds > 0


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data of each text.

    Adds an array of (start, end, value) for each of ``KINDS`` and for
    ``private``, the spans that weak supervision adds; they never overlap the
    others.  Positions count characters and ends are exclusive.  A null text
    counts as empty.  Existing columns of these names are replaced.
    """
    found = find_base(docs.drop(*KINDS, "candidates", "private"))
    model = fit_spans(found)
    kept = F.filter("candidates", lambda span: _private(span, model))
    return found.withColumn("private", F.when(F.size("candidates") > 0, kept).otherwise(F.col("candidates"))).drop("candidates")
