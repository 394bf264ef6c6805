"""Personal data in texts, found by expanding anchors.

An Aho-Corasick automaton runs over each text once and stops at anchors: at-signs,
plus signs, digits, web schemes and words that announce an account.  A small
parser for the anchor's kind then finds where the match begins and ends around it,
and checks it.  Text without anchors costs nothing but the one pass.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.sources.tables import read_table

BASE = ["email", "ip", "card", "phone"]
KINDS = [*BASE, "link", "account"]

SCHEMES = ["http://", "https://", "ftp://", "www."]
ACCOUNT_CUES = ["iban", "account", "konto", "compte", "cuenta", "passport", "reisepass", "ssn"]

LOCAL_PART = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")  # read backwards from the at-sign
DOMAIN = regex.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = regex.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
DIGITS = regex.compile(r"[0-9]+")
CARD = regex.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = regex.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LINK = regex.compile(r"""[^\s<>"]*[^\s<>".,;:!?)\]}']""")
# A link is personal if it names a user: before the host, or as part of the path.
OF_A_PERSON = regex.compile(r"[^/?#]+@[^/?#]+|[^/?#@]+\.[^/?#@]+/(?:[^?#]*/)?(?:~|@|users?/|profiles?/|people/)[^/?#]+")
AFTER_CUE = regex.compile(r"(?:[ \t]*(?:number|nummer|no|nr|n°|#|:|\.|-|is|ist)){0,4}[ \t]*")
IBAN = regex.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
ACCOUNT = regex.compile(r"[0-9](?:[ -]?[0-9]){5,19}(?![0-9])")


@functools.cache
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in (("email", "@"), ("phone", "+"), ("number", "0123456789"), ("link", SCHEMES),
                        ("account", [f(cue) for cue in ACCOUNT_CUES for f in (str.lower, str.title, str.upper)])):
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def has_luhn_digit(digits: str) -> bool:
    """Whether the last digit checks the others as card numbers do."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def is_byte(number: str) -> bool:
    number = number.lstrip("0") or "0"
    return len(number) <= 3 and int(number) <= 255


def is_iban(number: str) -> bool:
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def account_after(text: str, start: int, end: int) -> tuple[int, int] | None:
    """The account number that the cue from start to end announces."""
    if text[start - 1:start].isalpha() or text[end:end + 1].isalpha():
        return None
    place = AFTER_CUE.match(text, end).end()
    if found := IBAN.match(text, place):
        number = found.group()
        while len(number) > 14:  # a word in capitals may follow the number
            if is_iban(number.replace(" ", "")):
                return place, place + len(number)
            number = number[:-1].rstrip()
    found = ACCOUNT.match(text, place)
    return found and found.span()


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all personal data, by kind and place.

    Per kind, matches are leftmost and don't overlap.  What an expanded match
    covers is used up even if the match fails its check.
    """
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end
        if valid:
            found[kind].append((start, end))

    for last, (kind, size) in anchors().iter(text):
        start, end = last + 1 - size, last + 1
        if kind == "number":
            if start >= done["ip"]:
                if match := ADDRESS.match(text, start):
                    take("ip", *match.span(), all(map(is_byte, match.groups())))
                else:
                    done["ip"] = DIGITS.match(text, start).end()
            if start >= done["card"]:
                if match := CARD.match(text, start):
                    digits = match.group().replace(" ", "").replace("-", "")
                    take("card", *match.span(), 16 <= len(digits) <= 19 and has_luhn_digit(digits))
                else:
                    done["card"] = end
        elif start < done[kind]:
            continue
        elif kind == "email":
            before, after = LOCAL_PART.match(text, done["email"], start), DOMAIN.match(text, start)
            if before and after:
                take("email", before.start(), after.end())
        elif kind == "phone":
            if match := PHONE.match(text, start):
                take("phone", *match.span(), 8 <= sum(map(str.isdigit, match.group())) <= 15)
        elif kind == "link":
            if match := LINK.match(text, end):
                take("link", start, match.end(), bool(OF_A_PERSON.match(match.group())))
        elif span := account_after(text, start, end):
            take("account", *span)
    known = {span for kind in BASE for span in found[kind]}
    for kind in KINDS[len(BASE):]:  # what has been found already isn't reported again
        found[kind] = [(a, b) for a, b in found[kind] if (a, b) not in known]
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find e-mail and network addresses, card, phone and account numbers and personal links.

    Returns per row: the key, ``spans`` (kind, start and end in characters, the end
    exclusive; ordered by kind as in ``KINDS``, then by start) and ``masked``, the text with
    each span replaced by its kind in brackets.  A null text has no spans and stays
    null; null and repeated keys keep their rows; other columns are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
        parts, place = [], 0
        for kind, start, end in sorted(spans, key=lambda s: s[1:]):
            if start >= place:
                parts += [text[place:start], f"[{kind}]"]
            place = max(place, end)
        return "".join([*parts, text[place:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            spans = [personal_spans(t) if t else [] for t in texts]
            named = [[{"kind": k, "start": a, "end": b} for k, a, b in own] for own in spans]
            masked = [mask(t, own) if own else t for t, own in zip(texts, spans, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(named, pa.list_(span)), pa.array(masked, pa.string())],
                names=[key, "spans", "masked"])

    rows = docs.select(F.col(key).alias(key), F.col(text).cast("string").alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(
        run, f"`{key}` {kind}, spans array<struct<kind: string, start: long, end: long>>, masked string")


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much personal data of each kind every document has, and where."""
    of_kind = lambda *kinds: F.filter("spans", lambda s: s.kind.isin(*kinds))
    return find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id", *(F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in BASE),
        F.sha2(written(of_kind(*BASE)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
