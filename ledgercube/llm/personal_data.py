"""Find and mask personal data with Spark's own functions.

Regular expressions propose spans, checks confirm them (address parts, digit
counts, the Luhn sum of cards, the mod-97 sum of bank accounts), and words near
a span adjust its score.  Everything is a column expression: there is no
shuffle and no Python in the row path.

Null and empty texts have no spans.  Positions are 0-based code points, the end
exclusive.  Other columns pass through; columns named like the ones added are
replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,score:double>"

#: An address part of at most 255, leading zeros allowed.
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``base`` kinds are kept whenever their check passes; the others also need a
    score of at least ``KEEP``, which context words can give or take away.
    ``hint`` is a cheap pattern without which no match is possible.
    """

    name: str
    pattern: str
    hint: str
    score: float
    context: str
    base: bool = True


#: Patterns never backtrack over a run of characters, so time stays linear in
#: the text; look-behinds make matches start where a leftmost search would.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", 0.9, r"mail|contact|write to"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", 0.7, r"\bip\b|address|host|server|login"),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])(?=(?:[0-9][ -]?){12})[0-9]++(?:[ -][0-9]++)*+",
         r"[0-9][ -]?[0-9][ -]?[0-9]", 0.8, r"card|visa|master|amex|credit|debit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", 0.7, r"phone|tel|call|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         r"[A-Z]{2}[0-9]{2}", 0.8, r"iban|account|bank|konto|cuenta|compte", base=False),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"-[0-9]{2}-", 0.3,
         r"ssn|social security|tax id|taxpayer", base=False),
)
KEEP = 0.5
#: Words that mark a number as something else.
DENIES = r"order|invoice|version|serial|tracking|isbn|part no"
#: Code points before and after a span in which context words count.
BEFORE, AFTER = 40, 20


def _valid(kind: str) -> str:
    """The check of one kind, as SQL over the matched text ``m``."""
    digits = "regexp_replace(m, '[^0-9]', '')"
    plain = "replace(m, ' ', '')"
    # A bank account has remainder 1 by 97: its first four characters go to the
    # end, and letters count as 10 to 35.
    mod97 = f"""aggregate(
        regexp_extract_all(concat(substr({plain}, 5), substr({plain}, 1, 4)), '.', 0), 0,
        (rest, c) -> if(c >= 'A', (rest * 100 + ascii(c) - 55) % 97, (rest * 10 + ascii(c) - 48) % 97)) = 1"""
    return {
        "ip": rf"m rlike r'^{_OCTET}(?:\.{_OCTET}){{3}}$'",
        "card": f"length({digits}) between 12 and 19 and luhn_check({digits})",
        "phone": f"length({digits}) between 9 and 15",
        "iban": f"length({plain}) between 15 and 34 and {mod97}",
    }.get(kind, "true")


def _spans(text: str, kind: Kind) -> Column:
    """The spans of one kind whose check passes, in text order.

    The text between the matches and the matches themselves, walked together,
    give every position in one pass.
    """
    return F.expr(f"""
        if({text} rlike r'{kind.hint}', aggregate(
            zip_with(split({text}, r'{kind.pattern}', -1), regexp_extract_all({text}, r'{kind.pattern}', 0),
                     (gap, m) -> struct(length(gap) as gap, m, coalesce(length(m), 0) as size,
                                        coalesce({_valid(kind.name)}, false) as valid)),
            struct(0 as at, cast(array() as array<{SPAN}>) as spans),
            (s, p) -> struct(
                s.at + p.gap + p.size as at,
                if(p.valid and p.m is not null,
                   concat(s.spans, array(struct('{kind.name}' as kind, s.at + p.gap as start,
                                                s.at + p.gap + p.size as end, {kind.score}D as score))),
                   s.spans) as spans),
            s -> s.spans), cast(array() as array<{SPAN}>))""")


def _scored(text: str, spans: str, kind: Kind) -> str:
    """The spans with context words counted in, as (start, rank, span)."""
    near = f"lower(substr({text}, greatest(s.start - {BEFORE}, 0) + 1, s.end - greatest(s.start - {BEFORE}, 0) + {AFTER}))"
    points = f"s.score + if({near} rlike r'{kind.context}', 0.4D, 0D) - if({near} rlike r'{DENIES}', 0.2D, 0D)"
    scored = f"""transform({spans}, s -> struct(s.start as start, {KINDS.index(kind)} as rank,
        struct(s.kind as kind, s.start as start, s.end as end, greatest(0D, least(1D, {points})) as score) as span))"""
    return scored if kind.base else f"filter({scored}, s -> s.span.score >= {KEEP})"


def find_personal_data(docs: DataFrame, text: str = "text", output: str = "spans") -> DataFrame:
    """Add ``output``: every span as (kind, start, end, score), by start, then
    in the order of ``KINDS``."""
    names = [f"__spans_{kind.name}" for kind in KINDS]
    found = docs.withColumn("__content", F.coalesce(F.col(text), F.lit("")))
    found = found.withColumns({name: _spans("__content", kind) for name, kind in zip(names, KINDS)})
    every = ", ".join(_scored("__content", name, kind) for name, kind in zip(names, KINDS))
    return found.withColumn(output, F.expr(f"transform(array_sort(concat({every})), s -> s.span)")).drop(
        "__content", *names
    )


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span of personal data in ``text`` by its kind in angle
    brackets, e.g. ``<email>``.  Where spans overlap, the first stays and
    those beginning inside it are removed with it.  Texts without
    spans, nulls included, stay as they are."""
    found = find_personal_data(docs, text, "__found")
    masked = F.expr(f"""aggregate(
        __found, struct(0 as at, cast(array() as array<string>) as pieces),
        (s, x) -> struct(
            greatest(x.end, s.at) as at,
            concat(s.pieces, array(
                if(x.start >= s.at, concat(substr(`{text}`, s.at + 1, x.start - s.at), '<', x.kind, '>'), ''))) as pieces),
        s -> concat(array_join(s.pieces, ''), substr(`{text}`, s.at + 1)))""")
    return found.withColumn(text, F.when(F.size("__found") > 0, masked).otherwise(F.col(text))).drop("__found")


def span_digest(spans: DataFrame) -> DataFrame:
    """Per document: how many spans of each base kind, a digest of their
    positions, and all spans as ``kind:start:end`` joined by commas."""
    base = [kind.name for kind in KINDS if kind.base]
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    of_base = "filter(spans, s -> s.kind in ({}))".format(", ".join(f"'{name}'" for name in base))
    return spans.selectExpr(
        "doc_id",
        *(f"cast(size(filter(spans, s -> s.kind = '{name}')) as bigint) as n_{name}" for name in base),
        f"sha2({joined.format(of_base)}, 256) as base_sha256",
        f"{joined.format('spans')} as spans",
    )
