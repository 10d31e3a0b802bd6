"""Personal data in texts: patterns propose spans, checksums confirm them, and words nearby raise or lower their score.

Everything is a column expression, so Spark evaluates it where it reads the texts.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Kind(NamedTuple):
    """``hint``: what a text must contain for the pattern to be tried. ``context``: words that speak for the kind."""

    name: str
    pattern: str
    hint: str
    context: str
    score: float


# The quantifiers with a second plus never give characters back; none of these patterns could match if they did. A pattern
# starts where a run of its characters starts, or where the last match ended, so that no long run is tried from each place.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         r"mail|contact|kontakt|correo|courriel", 0.9),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", r"\bip\b|address|host|server|login", 0.7),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", "", r"card|visa|credit|payment|karte|tarjeta|carte", 0.8),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", r"phone|call|tel|fax|mobil|whatsapp", 0.7),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
         "", r"iban|account|bank|konto|cuenta|compte", 0.9),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", "-",
         r"\bssn\b|social security|security number", 0.4),
)
BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARACTERS = 40
#: A word that ends a list of values: one in small letters, other than "and" and "or". Names may stand between the values.
OTHER_WORD = r"(?<!\p{L})(?!(?:and|or|und|oder|y|e|o|u|et|ou)(?!\p{L}))\p{Ll}"
CONTEXT_SCORE = 0.2
LEAST_SCORE = 0.5
SUM_BLOCK = 256


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), use)[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, x: total + x)


def _running_totals(numbers: Column) -> Column:
    """The sum up to and including each number, by way of the sums of whole blocks."""

    def summed(x: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.size(x), F.lit(SUM_BLOCK)), lambda at: _total(F.slice(x, at + 1, SUM_BLOCK)))
        return _bound(blocks, lambda sums: _bound(
            F.transform(sums, lambda _, block: _total(F.slice(sums, F.lit(1), block))),
            lambda before: F.transform(x, lambda _, i: F.element_at(before, F.floor(i / SUM_BLOCK).cast("int") + 1) + _total(
                F.slice(x, (i - i % SUM_BLOCK) + 1, i % SUM_BLOCK + 1)))))

    return _bound(numbers, summed)


def _proposed(text: Column, kind: Kind) -> Column:
    """The pattern's matches from left to right: value, end (in characters) and whether words nearby speak for the kind."""
    pieces, found = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    both = _bound(pieces, lambda own: F.arrays_zip(
        F.slice(own, F.lit(1), F.size(found)).alias("before"), found.alias("value"), _near(own, kind).alias("near")))
    sized = _bound(both, lambda own: F.struct(
        own.alias("own"), _running_totals(F.transform(own, lambda x: F.length(x["before"]) + F.length(x["value"]))).alias("ends")))
    return _bound(sized, lambda s: F.transform(s["own"], lambda x, i: F.struct(
        x["value"].alias("value"), (x["near"] == "+").alias("near"), s["ends"][i].alias("end"))))


def _near(pieces: Column, kind: Kind) -> Column:
    """For each match between ``pieces`` of a text, "+" if context stands before or after it or another one of its list, else "-".

    A list is a run of matches with little between them and no ``OTHER_WORD``. The marks of all lists are put in one string,
    with a bar before each list, as strings are split and joined in one pass however long a list is.
    """

    def speaks(part: Column) -> Column:
        return F.lower(part).rlike(kind.context)

    def mark(piece: Column, i: Column) -> Column:
        before, after = F.right(piece, F.lit(CONTEXT_CHARACTERS)), F.left(F.get(pieces, i + 1), F.lit(CONTEXT_CHARACTERS))
        same_list = (i > 0) & (F.length(piece) <= CONTEXT_CHARACTERS) & ~piece.rlike(OTHER_WORD)
        return F.concat(F.when(same_list, "").otherwise("|"), F.when(speaks(before) | speaks(after), "+").otherwise("-"))

    marks = F.array_join(F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), mark), "")
    lists = F.transform(F.split(marks, r"\|"), lambda own: F.when(F.contains(own, F.lit("+")), F.translate(own, "-", "+")).otherwise(own))
    return F.slice(F.split(F.array_join(lists, ""), ""), F.lit(1), F.size(pieces) - 1)


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits ends in the right check digit."""
    doubled = F.translate(digits, "0123456789", "0246813579")
    odd = F.length(digits) % 2
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + F.when(
        i % 2 == odd, F.substring(digits, i, F.lit(1))).otherwise(F.substring(doubled, i, F.lit(1))).cast("int"))
    return total % 10 == 0


def iban_valid(value: Column) -> Column:
    """Whether an account number, read from its fifth character on and with letters as 10 to 35, leaves 1 modulo 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    left = F.aggregate(F.split(turned, ""), F.lit(0), lambda left, x: F.when(
        x.rlike("[0-9]"), left * 10 + F.coalesce(F.try_to_number(x, F.lit("9")).cast("int"), F.lit(0))).otherwise(left * 100 + F.ascii(x) - 55) % 97)
    return left == 1


def _confirmed(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    match kind:
        case "ip":
            return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
        case "card":
            return F.length(digits).between(13, 19) & luhn_valid(digits)
        case "phone":
            return F.length(digits).between(9, 15)
        case "iban":
            return iban_valid(value)
    return F.lit(True)


def personal_data(text: Column) -> Column:
    """All spans of a text as an array of (kind, start, end, value, score), by kind in the order of ``KINDS``, then start.

    Starts count characters from 0, ends are exclusive. Spans of one kind never overlap; those of different kinds may. A
    match that fails its check is dropped. The base kinds keep every confirmed span, the others those with a score of at
    least ``LEAST_SCORE``: a plain number in groups is a social security number only where words around it, or around the list
    that it stands in, say so.
    """
    return F.concat(*(_spans(text, kind) for kind in KINDS))


def _spans(text: Column, kind: Kind) -> Column:
    def span(x: Column) -> Column:
        return F.struct(
            F.lit(kind.name).alias("kind"), (x["end"] - F.length(x["value"])).alias("start"), x["end"].alias("end"),
            x["value"].alias("value"), (F.lit(kind.score) + F.when(x["near"], CONTEXT_SCORE).otherwise(0.0)).alias("score"))

    spans = F.transform(F.filter(_proposed(text, kind), lambda x: _confirmed(kind.name, x["value"])), span)
    if kind.name not in BASE_KINDS:
        spans = F.filter(spans, lambda x: x["score"] >= LEAST_SCORE)
    likely = F.contains(text, F.lit(kind.hint)) & (F.lit(kind.name == "email") | text.rlike("[0-9]"))
    return F.when(likely, spans).otherwise(F.array())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans of each of ``docs`` (doc_id, text); a null text counts as empty, a text without any gives none."""
    return docs.select("doc_id", personal_data(F.coalesce("text", F.lit(""))).alias("spans"))
