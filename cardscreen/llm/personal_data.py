"""Personal data and credentials in texts, as spans.

Addresses and numbers of fixed forms are found by patterns. Credentials, names, postal
addresses and identity numbers have no fixed form: patterns only say what may be one.
Labelers vote on these candidates by their make-up (pattern), by telling words before
them (word list) and by what else stands there (context). How far each can be trusted is
estimated from their agreement, and a classifier is trained on the resulting probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cardscreen.llm.arrays import begins, bind
from cardscreen.llm.weak_labels import Reliability, fit
from cardscreen.plans.store import materialize

#: Patterns by kind. The look-behinds only keep the search from starting again
#: inside a run that has already failed, which would take quadratic time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
CREDENTIAL_WORDS = r"(?i)\b(?:token|secret|password|passwd|pwd|api.?key|key|auth|bearer|credential)s?\b"

#: Common given names; other names count after a title or a telling phrase.
GIVEN_NAMES = (
    "Ahmed Alexander Ali Amanda Andrew Anna Anthony Barbara Carlos Carol Charles Christopher Daniel David Deborah "
    "Elena Elizabeth Emily Emma Fatima Francesco George Giulia Hans Ivan James Jennifer Jessica John Jose Joseph "
    "Juan Julia Karen Kevin Laura Linda Lisa Margaret Maria Mark Mary Matthew Michael Mohammed Nancy Natalia Olga "
    "Patricia Paul Peter Pierre Richard Robert Sandra Sarah Sergey Sofia Sophie Stephen Susan Thomas William"
).split()
TITLES = r"\b(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|[Mm]y name is|[Nn]ame:|[Ss]igned,?|[Rr]egards,|[Dd]ear)\.?\s"
STREETS = "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Square|Way"
IDENTITY_WORDS = (r"(?i:\b(?:ssn|social security|passport|identity card|id card|id|driver'?s licen[cs]e|tax id)"
                  r"(?: number| no\.?)?)")
PLACES = rf"(?:{STREETS}|River|Lake|Island|University|College|School|Hotel|Hospital)$"
OTHER_NUMBERS = r"\b(?i:part|order|item|model|invoice|isbn|ticket)\b"
ALWAYS, NEVER = "", "(?!)"


@dataclass(frozen=True)
class Guess:
    """What may be personal data: ``pattern`` finds candidates, its group 1 is the span.

    Each labeler has a pattern for yes and one for no, tried in this order; it abstains if
    neither fits. ``form`` reads the span, the others the 24 characters before it.
    """

    kind: str
    pattern: str
    form: tuple[str, str]
    word: tuple[str, str]
    context: tuple[str, str]


GUESSES = {
    "long_credential": Guess(
        "credential", r"(?<![A-Za-z0-9_/+-])([A-Za-z0-9_/+-]{20,}+)",
        ("[0-9].*[A-Za-z]|[A-Za-z].*[0-9]", ALWAYS), (CREDENTIAL_WORDS, ALWAYS),
        (r"[=:]\s*[\"'`]?$", r"^$|[\s\w]$")),
    "short_credential": Guess(
        "credential", r"(?i)\b(?:passwords?|passwd|pwd|passcode|secret|api.?key|token)\b(?: is)?\s{0,3}[:=]?\s{0,3}[\"'`]?"
        r"([\w!@#$%^&*/+-]{6,19}+)(?![\w!@#$%^&*/+-])",
        ("[0-9!@#$%^&*]", ALWAYS), (ALWAYS, NEVER), (r"(?:[=:]\s*| is )[\"'`]?$", ALWAYS)),
    "name": Guess(
        "name", rf"(?:{TITLES}(?=[A-Z])|\b(?=[A-Z])(?=(?:{'|'.join(GIVEN_NAMES)})\b))"
        r"([A-Z][a-z]++(?: [A-Z]\.)?(?: [A-Z][a-z'-]++){1,2})(?![A-Za-z])",
        (rf"^(?:{'|'.join(GIVEN_NAMES)}) (?!.*{PLACES})", PLACES), (TITLES + "$", NEVER),
        (NEVER, r"(?i)\b(?:the|a|an|in|at|of)\s$")),
    "address": Guess(
        "address", rf"(?<![\w.,])([0-9]{{1,5}}[a-z]? (?:[A-Z][a-z]++ ){{1,3}}(?:{STREETS})\b"
        r"(?:,? (?:Apt|Suite|Unit)\.? [0-9A-Z]+)?(?:, [A-Z][a-z]+(?: [A-Z][a-z]+)?)?(?:,? [A-Z]{2}\b)?(?:,? [0-9]{5}\b)?)",
        (", [A-Z]|[0-9]{5}$", ALWAYS),
        (r"(?i)\b(?:address|lives?|living|resid\w+|ship|deliver|mail|home)\b", NEVER),
        (r"(?:\b(?:at|to)|:)\s$", r"(?i)\b(?:in|since|the|of|by)\s$")),
    "identity": Guess(
        "identity", rf"(?:{IDENTITY_WORDS}(?: is\b)?[:#\s]{{1,3}}|(?<![\w-])(?=[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}(?![\w-])))"
        r"([A-Z]{0,3}[0-9]{2,}+(?:[ -][0-9]{2,}+){0,7})(?![\w-])",
        ("(?:[0-9][ -]?){7}", ALWAYS), (IDENTITY_WORDS, NEVER),
        (rf"(?s)^(?!.*{OTHER_NUMBERS}).*(?:[:#]\s*| is )$", OTHER_NUMBERS)),
}
LABELERS = ("form", "word", "context")
SHAPES = ("[0-9]", "[A-Za-z]", "^(?:[0-9a-f]+|[0-9A-F]+)$", "^.{32}")
QUOTED = "[\"'`]$"
BELIEF = Reliability(0.5, ((0.95, 0.4), (0.9, 0.1), (0.9, 0.1)))

SPAN = "struct<kind: string, start: int, end: int>"


def located(text: Column, pattern: str) -> Column:
    """Every match with its place in code points and the 24 characters before it."""
    def place(between: Column, found: Column) -> Column:
        lengths = F.transform(found, lambda x, i: F.length(x) + F.length(between[i]))
        return bind(begins(lengths), lambda at: F.transform(found, lambda x, i: F.struct(
            (at[i] + F.length(between[i])).cast("int").alias("start"),
            (at[i] + F.length(between[i]) + F.length(x)).cast("int").alias("end"),
            x.alias("found"), F.right(between[i], F.lit(24)).alias("before"))))

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), lambda found: F.when(
        F.size(found) > 0, bind(F.split(text, pattern, -1), lambda between: place(between, found)))
        .otherwise(F.array()))


def _holds(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        part = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"
        return F.regexp_like(found, F.lit(rf"^{part}(?:\.{part}){{3}}$"))
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _pattern_spans(text: Column, kind: str) -> Column:
    spans = F.transform(F.filter(located(text, PATTERNS[kind]), lambda s: _holds(kind, s["found"])),
                        lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"]))
    none = F.array().cast(f"array<{SPAN}>")
    return F.when(F.contains(text, F.lit(NEEDS[kind])), spans).otherwise(none) if kind in NEEDS else spans


def _candidates(text: Column, name: str) -> Column:
    """The candidates of one guess with the labelers' votes and the classifier's features."""
    guess = GUESSES[name]

    def fits(part: Column, pattern: str) -> Column:
        return F.regexp_like(part, F.lit(pattern))

    def vote(part: Column, patterns: tuple[str, str]) -> Column:
        yes, no = patterns
        return F.when(fits(part, yes), 1).when(fits(part, no), -1).otherwise(0)

    def judged(s: Column) -> Column:
        before, span = s["before"], s["span"]
        votes = [vote(span, guess.form), vote(before, guess.word), vote(before, guess.context)]
        features = [fits(span, shape) for shape in SHAPES] + [v > 0 for v in votes] + [v < 0 for v in votes] + [
            fits(before, QUOTED)]
        return F.struct(
            F.lit(name).alias("guess"), (s["end"] - F.length(span)).alias("start"), s["end"].alias("end"),
            *(v.alias(n) for n, v in zip(LABELERS, votes)), F.array(*(f.cast("int") for f in features)).alias("features"))

    # The match may begin with telling words; the span is its end.
    spans = F.transform(located(text, guess.pattern), lambda s: bind(
        F.regexp_extract(s["found"], guess.pattern, 1), lambda span: F.struct(
            s["end"].alias("end"), span.alias("span"), F.right(F.concat(s["before"], F.left(
                s["found"], F.length(s["found"]) - F.length(span))), F.lit(24)).alias("before"))))
    return F.transform(spans, judged)


def train_classifier(rows: Sequence[tuple[Sequence[int], float, int]], rounds: int = 500) -> list[float]:
    """Logistic regression on (features, probability, count); the bias comes last."""
    weights = [0.0] * (len(rows[0][0]) + 1)
    total = sum(n for _, _, n in rows) or 1
    for _ in range(rounds):
        slope = [0.001 * w for w in weights]
        for x, p, n in rows:
            x = (*x, 1)
            miss = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x)))) - p
            slope = [s + miss * v * n / total for s, v in zip(slope, x)]
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return weights


def _classifier(seen: Sequence[Row]) -> list[float]:
    """The span classifier of one guess, trained on what its labelers' votes make likely."""
    bias, trust = fit([(tuple(r[c] for c in LABELERS), r["rows_seen"]) for r in seen], BELIEF).weights()

    def believed(row: Row) -> float:
        odds = bias + sum(w[0] if row[c] > 0 else w[1] for c, w in zip(LABELERS, trust) if row[c])
        return 1 / (1 + math.exp(-odds))

    return train_classifier([(r["features"], believed(r), r["rows_seen"]) for r in seen])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, ``base`` and ``spans``, arrays of (kind, start, end).

    ``base`` holds what the patterns find, by kind as in ``PATTERNS`` and then by
    place; ``spans`` adds credentials, names, postal addresses and identity numbers in the
    same way. Ends are exclusive. A null text counts as empty; repeated rows are all returned.
    """
    text = F.coalesce("text", F.lit(""))
    found = materialize(docs.select(
        "doc_id", F.concat(*(_pattern_spans(text, kind) for kind in PATTERNS)).alias("base"),
        F.concat(*(_candidates(text, name) for name in GUESSES)).alias("candidates")), "spans")

    # Combinations of a few votes and features: their number has a fixed bound.
    seen = found.select(F.explode("candidates").alias("c")).select("c.*").groupBy(
        "guess", *LABELERS, "features").agg(F.count("*").alias("rows_seen")).collect()
    by_guess: dict[str, list[Row]] = {}
    for row in sorted(seen):
        by_guess.setdefault(row["guess"], []).append(row)
    weights = {name: _classifier(rows) for name, rows in by_guess.items()}

    def accepted(c: Column) -> Column:
        answer = F.lit(False)
        for name, (*slopes, start) in weights.items():
            score = sum((c["features"][i] * w for i, w in enumerate(slopes)), F.lit(start))
            answer = F.when(c["guess"] == name, score > 0).otherwise(answer)
        return answer

    def spans(kind: str) -> Column:
        names = [name for name, guess in GUESSES.items() if guess.kind == kind]
        return F.array_sort(F.transform(
            F.filter("kept", lambda c: c["guess"].isin(names)),
            lambda c: F.struct(F.lit(kind).alias("kind"), c["start"].alias("start"), c["end"].alias("end"))))

    kinds = dict.fromkeys(guess.kind for guess in GUESSES.values())
    return found.withColumn("kept", F.filter("candidates", accepted)).select(
        "doc_id", "base", F.concat("base", *(spans(kind) for kind in kinds)).alias("spans"))


def span_text(spans: str) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
