"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

All of it is Spark SQL functions.  Patterns are possessive and start where no
earlier character could have started them, so the time for a text stays
proportional to its length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.tables import whole_text

CONTEXT = 40  # characters before and after a span that may speak for it
MARK = "\x01"  # stands for a match
LISTED = rf"{MARK}(?:[^{MARK}]{{0,{CONTEXT}}}{MARK})*+"
LEAST_SCORE = 0.5
SPANS = "array<struct<start: int, kind: int, end: int, score: double>>"
BLOCK = 256


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """12 to 19 digits whose Luhn sum ends in 0."""
    def value(digits: Column, i: Column) -> Column:
        doubled = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    def check(digits: Column) -> Column:
        total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: value(digits, i)), F.lit(0), lambda a, b: a + b)
        return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(False)

    return bound(_digits(match), check)


def passes_mod_97(match: Column) -> Column:
    """An account number whose check digits give 1 modulo 97, letters counting from 10."""
    def step(rest: Column, sign: Column) -> Column:
        number = F.ascii(sign)
        return F.when(number < 58, (rest * 10 + number - 48) % 97).otherwise((rest * 100 + number - 55) % 97)

    def check(number: Column) -> Column:
        moved = F.concat(F.substring(number, 5, 34), F.substring(number, 1, 4))
        signs = F.transform(F.sequence(F.lit(1), F.length(number)), lambda i: F.substring(moved, i, F.lit(1)))
        return F.aggregate(signs, F.lit(0), step) == 1

    return bound(F.regexp_replace(match, "\\x20", ""), check)


def _octets(match: Column) -> Column:
    return F.forall(F.split(match, "\\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


def _always(match: Column) -> Column:
    return F.lit(True)


# Length of an account number in IBAN form, by country code.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban() -> str:
    """Account numbers as long as their country's are, or of any length for other countries."""
    known = [rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_COUNTRIES.items()]
    return rf"(?<![A-Za-z0-9])(?:{'|'.join(known)}|[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}+)(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; ``hint`` holds words that raise its score when they stand near it."""

    name: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    hint: str
    base: bool = False


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", _always, 0.9, "mail|contact", True),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _octets, 0.7, r"\bip\b|address|host|server", True),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", passes_luhn, 0.7, "card|visa|credit|payment", True),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15), 0.7, "phone|tel|call|mobile|fax", True),
    Kind("iban", _iban(), passes_mod_97, 0.9, "iban|account|bank"),
    Kind("card_number", r"(?<![0-9])(?:[0-9]{4}[\x20-]?){3}[0-9]{4}(?![0-9])", passes_luhn, 0.7, "card|visa|credit|payment"),
    Kind("phone_number", r"(?<![0-9+])(?:\+?[0-9]{1,3}[\x20.-]?)?\([0-9]{2,4}\)\x20?[0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9])", _always, 0.6, "phone|tel|call|mobile|fax"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _always, 0.3, r"\bssn\b|social security|insurance|tax"),
    Kind("secret", r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+", _always, 0.3, "token|secret|passw|credential|key"),
)
BASE_KINDS = [k.name for k in KINDS if k.base]


def _hinted(kind: Kind, between: Column) -> Column:
    """For each match, whether a hint word stands near it, given the texts between matches.

    Matches at most CONTEXT characters apart are a list and share their context,
    so that a heading speaks for every entry.
    """
    def judge(held: Column) -> Column:
        def near(entries: Column, i: Column) -> Column:
            context = F.concat(F.right(F.get(held["around"], i), F.lit(CONTEXT)), entries, F.left(F.get(held["around"], i + 1), F.lit(CONTEXT)))
            return F.array_repeat(F.lower(context).rlike(kind.hint), F.size(F.split(entries, MARK)) - 1)

        return F.flatten(F.transform(held["lists"], near))

    def lists(text: Column) -> Column:
        return bound(F.struct(F.regexp_extract_all(text, F.lit(LISTED), F.lit(0)).alias("lists"), F.split(text, LISTED, -1).alias("around")), judge)

    return bound(F.array_join(F.transform(between, lambda gap: F.translate(gap, MARK, " ")), MARK), lists)


def _score(kind: Kind, match: Column, near: Column) -> Column:
    """The kind's score, raised by hint words near the match; 0 for a match that its checksum refutes."""
    return F.when(kind.confirms(match), F.when(near, min(1.0, kind.score + 0.3)).otherwise(kind.score)).otherwise(0.0)


def _found(text: Column, kind: Kind, use: Callable[[Column, Column], Column], nothing: Column) -> Column:
    """``use(matches, texts between them)`` for texts that have a match, else ``nothing``."""
    possible = text.contains("@") if kind.name == "email" else text.rlike("[0-9]")
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    used = bound(matches, lambda m: F.when(F.size(m) > 0, use(m, F.split(text, kind.pattern, -1))).otherwise(nothing))
    return F.when(possible, used).otherwise(nothing)


def _placed(steps: Column, number: int) -> Column:
    """Spans from steps (gap before a match, its length, its score): blocks are added up first, then joined."""
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(held: Column, step: Column) -> Column:
        start = held["at"] + step["gap"]
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), (start + step["size"]).alias("end"), step["score"].alias("score"))
        return F.struct((start + step["size"]).alias("at"), F.concat(held["spans"], F.array(span)).alias("spans"))

    def join(held: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: F.struct((s["start"] + held["at"]).alias("start"), s["kind"].alias("kind"), (s["end"] + held["at"]).alias("end"), s["score"].alias("score")))
        return F.struct((held["at"] + block["at"]).alias("at"), F.concat(held["spans"], moved).alias("spans"))

    def blocks(all_steps: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(all_steps), F.lit(BLOCK))
        return F.transform(starts, lambda i: F.aggregate(F.slice(all_steps, i, F.lit(BLOCK)), nothing, add))

    return F.aggregate(bound(steps, blocks), nothing, join)["spans"]


def _spans(text: Column, number: int) -> Column:
    kind = KINDS[number]

    def place(matches: Column, between: Column) -> Column:
        scored = F.zip_with(matches, _hinted(kind, between), lambda m, near: F.struct(F.length(m).alias("size"), _score(kind, m, near).alias("score")))
        steps = F.zip_with(
            scored, F.slice(between, F.lit(1), F.size(matches)),
            lambda s, b: F.struct(F.length(b).alias("gap"), s["size"].alias("size"), s["score"].alias("score")),
        )
        least = 1e-9 if kind.base else LEAST_SCORE
        return F.filter(_placed(steps, number), lambda s: s["score"] >= least)

    return _found(text, kind, lambda matches, between: bound(between, lambda b: place(matches, b)), F.array().cast(SPANS))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans (kind, start, end, score) of every whole text, by start and then by order of KINDS.

    Places count code points, ends are exclusive.  Matches of one kind never
    overlap; those of different kinds may.  Null and empty texts have no spans.
    """
    names = F.array(*(F.lit(k.name) for k in KINDS))
    found = F.array_sort(F.concat(*(_spans(F.col("text"), i) for i in range(len(KINDS)))))
    named = F.transform(found, lambda s: F.struct(names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["score"].alias("score")))
    return docs.select("doc_id", whole_text().alias("text")).select("doc_id", named.alias("spans"))


def _replaced(text: Column, kind: Kind) -> Column:
    least, tag = (1e-9 if kind.base else LEAST_SCORE), F.lit(f"<{kind.name.upper()}>")

    def join(matches: Column, between: Column) -> Column:
        def show(match: Column, near: Column) -> Column:
            return F.when(_score(kind, match, near) >= least, tag).otherwise(match)

        if kind.score < least:
            shown = F.zip_with(matches, _hinted(kind, between), show)
        else:  # enough without a hint
            shown = F.transform(matches, lambda m: show(m, F.lit(False)))
        return F.array_join(F.zip_with(between, shown, lambda gap, m: F.concat(gap, F.coalesce(m, F.lit("")))), "")

    return _found(text, kind, join, text)


def redacted(text: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; null stays null."""
    for kind in KINDS:
        text = bound(text, lambda known: _replaced(known, kind))
    return text
