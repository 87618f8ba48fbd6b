"""Find personal data: patterns propose, validators confirm, context words weigh.

Emails, IP addresses, payment cards (Luhn) and international phone numbers count
once their validator accepts them, as do bank accounts (IBAN, mod 97).  Card
numbers of under 16 digits and national phone numbers need context words nearby.
Secrets, such as access keys, are random characters behind a name like "token".
Everything is a DataFrame expression; spans are in code points, end exclusive.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

BASE = ("email", "ip", "card", "phone")
LOCAL, HOST = r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]"
# Possessive quantifiers, and starts only where a run starts or the last match ended, find the same
# matches as the plain patterns without rescanning long runs or deep recursion.
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@{HOST}++(?:\.{HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "secret": r"(?<![A-Za-z0-9+/_-])(?:(?<=(?i:token|secret|password|passwd|[ _-]key)[\"']?\x20{0,2}[:=]\x20{0,2}[\"']?)[A-Za-z0-9+/_-]{16,}+"
              r"|AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36})(?![A-Za-z0-9+/_-])",
    "local_phone": r"(?<![0-9+(])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
# What a text must contain for a pattern to be tried; the others need a digit.
NEEDS = {"email": "@", "phone": "+"}
RANDOM = 3.0  # bits per character that tell a secret from a word or a placeholder; hexadecimal digits have up to 4
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Words near a span that make its kind more likely, in the corpus's languages.
CONTEXT = {
    "card": "cards?|visa|credit|debit|amex|tarjeta|carte|(kredit)?karte",
    "iban": "iban|accounts?|bank|konto|compte|cuenta",
    "local_phone": "(tele|cell)?phone|call|tel|mobile|fax|móvil|portable",
}
NEARBY = 40  # code points before a span in which context words count


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod97(iban: Column) -> Column:
    """Remainder of an IBAN's number: first four characters last, letters as 10 to 35."""
    plain = F.replace(iban, F.lit(" "))
    order = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    value = lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
    return F.aggregate(F.split(order, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(
        (rest * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97))


def _entropy(text: Column) -> Column:
    """Bits per character of a short text, by how often each of its characters comes."""
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / F.length(text)
    characters = F.array_distinct(F.filter(F.split(text, ""), lambda c: c != ""))
    return F.aggregate(characters, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.length(_digits(match)).between(13, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(8, 15)
    if kind == "iban":
        return _mod97(match) == 1
    if kind == "secret":
        return _entropy(match) >= RANDOM
    return F.lit(True)


def _score(kind: str, match: Column, before: Column) -> Column:
    """Confidence in a valid span: what its form is worth, and more for context words before it."""
    alone = {"iban": F.lit(0.6), "local_phone": F.lit(0.3),
             "card": F.when(F.length(_digits(match)) >= 16, 1.0).otherwise(0.2)}.get(kind, F.lit(1.0))
    if kind not in CONTEXT:
        return alone
    return F.least(F.lit(1.0), alone + F.when(F.lower(before).rlike(rf"(?<!\p{{L}})(?:{CONTEXT[kind]})(?!\p{{L}})"), 0.4).otherwise(0.0))


BLOCK = 128  # matches that are placed together; the time for a text then grows with its matches, not their square


def spans_of(text: Column, kind: str) -> Column:
    """Valid spans of one kind in a non-null text, as an array of (kind, start, end, score).

    The text between matches and the matches themselves give the positions: first
    those of blocks of matches, then those within each block.
    """
    found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    pieces = F.arrays_zip(F.split(text, PATTERNS[kind], -1).alias("gap"), found.alias("match"))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    name = F.lit(kind)
    length = lambda piece: F.length(piece["gap"]) + F.coalesce(F.length(piece["match"]), F.lit(0))

    def step(state: Column, piece: Column) -> Column:
        match, begin = piece["match"], state["at"] + F.length(piece["gap"])
        end = begin + F.length(match)
        label = F.when(F.length(_digits(match)) < 16, "short_card").otherwise(name) if kind == "card" else name
        span = F.struct(label.alias("kind"), begin.alias("start"), end.alias("end"),
                        _score(kind, match, F.right(piece["gap"], F.lit(NEARBY))).alias("score"))
        spans = F.when(match.isNotNull() & _valid(kind, match), F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(F.coalesce(end, begin).alias("at"), spans.alias("spans"))

    def placed(all_pieces: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(all_pieces) - 1) / BLOCK).cast("int")),
                             lambda k: F.slice(all_pieces, k * BLOCK + 1, F.lit(BLOCK)))
        starts = F.aggregate(blocks, F.array(F.lit(0)), lambda at, b: F.array_append(
            at, F.element_at(at, -1) + F.aggregate(b, F.lit(0), lambda n, p: n + length(p))))
        spans = F.zip_with(blocks, starts, lambda b, at: F.coalesce(
            F.aggregate(b, F.struct(at.alias("at"), none.alias("spans")), step)["spans"], none))
        return F.flatten(spans)

    # The pieces are computed once: a lambda's argument isn't put in place of its uses.
    spans = F.flatten(F.transform(F.array(pieces), placed))
    possible = F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else text.rlike("[0-9]")
    return F.when(possible, spans).otherwise(none)


def find_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` with ``pii``: the spans of personal data in every whole text, with their scores.

    Spans are ordered by pattern, as in ``PATTERNS``, then by place; those under
    the score ``least`` are left out, and spans of different kinds may overlap.
    Null and empty texts have no spans; repeated rows each have theirs.  A column named ``pii`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("pii", F.filter(F.concat(*(spans_of(text, k) for k in PATTERNS)), lambda s: s["score"] >= least))
