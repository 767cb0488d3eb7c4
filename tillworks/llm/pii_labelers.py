"""PII kind definitions and the weak labelers that vote on their candidate spans."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from tillworks.llm.arrays import let

LABELERS = ("format", "gazetteer", "context", "boundary")

# Shape features: at least 20 characters, mixed case, grouped digits, capitalised.
SHAPES = (r"^.{20}", r"\p{Ll}\p{Lu}", r"\d[ .-]\d", r"^\p{Lu}")

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    Alice Ana Andrea Andreas Anna Anne Antonio Barbara Bob Camille Carlos Carmen Charles Claire
    Daniel David Elena Elizabeth Emily Emma Francisco François George Hans Isabel Isabelle James
    Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda
    Louis Lucía Luis Lukas Manuel Maria María Marie Mark Martin Mary Michael Michel Miguel Monika
    Nathalie Nicolas Olivia Patricia Paul Peter Petra Philippe Pierre Richard Robert Sabine Sarah
    Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()

# Street types in the same languages.
STREET_WORDS = """
    Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd Court Place Square Way Straße Strasse Weg
    Platz Allee Gasse Rue Chemin Quai Calle Avenida Plaza Paseo
""".split()

# Titles and salutations that precede a person's name.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Dear Herr Frau Monsieur Madame Señor Señora Sr Sra".split()
)

# API key prefixes of well-known services.
KEY_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|sk-|sk_live_|xox[abp]-"

# Context words that usually precede a non-personal number or code.
NON_PII_CUES = (
    "version|build|release|isbn|sku|order|invoice|section|chapter|page|commit|checksum"
)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Candidates are the leftmost non-overlapping matches of `pattern` in texts containing `marker`.
    `well_formed` returns true, false or null to abstain, and alone decides for a `strict` kind.
    `gazetteer` is a regex of known values; if `exhaustive`, unlisted values get a negative vote.
    `cues` are context words that typically precede such a value.
    """

    name: str
    pattern: str
    well_formed: Callable[[Column], Column]
    cues: str
    gazetteer: str | None = None
    exhaustive: bool = False
    strict: bool = False
    marker: str = ""

    def votes(self, value: Column, before: Column, after: Column) -> Column:
        """Return one vote per labeler in `LABELERS`: 1 for PII, -1 for non-PII, 0 to abstain."""
        unlisted_vote = -1 if self.exhaustive else 0
        gazetteer_vote = when(value.rlike(self.gazetteer or "(?!)"), 1).otherwise(
            unlisted_vote
        )
        context_vote = (
            when(_ends_with_cue(before, self.cues), 1)
            .when(_ends_with_cue(before, NON_PII_CUES), -1)
            .otherwise(0)
        )
        has_suffix = after.rlike(r"^([\p{L}\p{N}_/]| ?[%€])")
        is_partial_token = before.rlike(r"[\p{L}\p{N}_/#$€£]\z") | has_suffix
        return array(
            coalesce(2 * self.well_formed(value).cast("int") - 1, lit(0)),
            gazetteer_vote,
            context_vote,
            -is_partial_token.cast("int"),
        )


def shape_features(value: Column) -> Column:
    """Return a 0/1 feature per pattern in `SHAPES`, used by the classifier alongside the votes."""
    return array(*(value.rlike(shape).cast("int") for shape in SHAPES))


def _ends_with_cue(before: Column, cues: str) -> Column:
    filler = r"(?:\W{1,3}(?:is|ist|est|es|at|on|me|to|no|number|address)){0,2}"
    return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{cues}){filler}\W{{1,5}}\z")


def _build_word_pattern(words: list[str]) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike(r"^0*+(1?\d?\d|2[0-4]\d|25[0-5])?$"),
    )


def _is_card(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def to_luhn_term(digit: Column, position: Column) -> Column:
            doubled = translate(digit, "0123456789", "0246813579")
            return when(position % 2 == 1, doubled).otherwise(digit).cast("int")

        terms = transform(split(reverse(digits), ""), to_luhn_term)
        return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0

    def is_valid(digits: Column) -> Column:
        return when(length(digits).between(16, 19), passes_luhn(digits)).otherwise(
            False
        )

    return let(_extract_digits(value), is_valid)


def _make_regex_check(pattern: str) -> Callable[[Column], Column]:
    return lambda value: when(value.rlike(pattern), True)


# Lookbehinds and possessive quantifiers keep matching linear and avoid Java stack overflows on
# long runs of letters or digits. They do not change what the strict kinds match.
KINDS = (
    PiiKind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        well_formed=lambda value: lit(True),
        cues="e-?mail|mail|contact|write|courriel|correo",
        gazetteer=r"(?i)\.(?:com|org|net|edu|gov|io|uk|de|fr|es)$",
        strict=True,
        marker="@",
    ),
    PiiKind(
        "ip",
        r"\d(?<!\d\d)\d*+(?:\.\d++){3}",
        well_formed=_is_ip,
        cues="ip|host|client|server|from",
        gazetteer=r"^(?:10|172|192\.168)\.",
        strict=True,
    ),
    PiiKind(
        "card",
        r"\d(?:[ -]?\d)++",
        well_formed=_is_card,
        cues="card|visa|mastercard|karte|carte|tarjeta",
        gazetteer=r"^(?:4\d|5[1-5]|2[2-7]|35|6[0245])(?:[ -]?\d){14}",
        exhaustive=True,
        strict=True,
    ),
    PiiKind(
        "phone",
        r"\+\d[ ().0-9-]+\d",
        well_formed=lambda value: length(_extract_digits(value)).between(8, 15),
        cues="phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
        gazetteer=r"^\+(?:1|33|34|39|41|43|44|49|52|61|81|86|91)",
        strict=True,
        marker="+",
    ),
    PiiKind(
        "address",
        r"\d(?<![\d.]\d)\d{0,4}+,?(?: \p{Lu}\p{Ll}{1,24}+){2,4}",
        well_formed=lambda value: lit(None),
        cues="address|lives?|living|deliver|ship|adresse|dirección",
        gazetteer=_build_word_pattern(STREET_WORDS),
        exhaustive=True,
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}{1,24}+ (?<!"
        + _build_word_pattern(TITLES)
        + r" )\p{Lu}\p{Ll}{1,24}+",
        well_formed=lambda value: lit(None),
        cues="|".join([*TITLES, "name|signed|regards|nom|nombre"]),
        gazetteer=f"^{_build_word_pattern(GIVEN_NAMES)}",
    ),
    PiiKind(
        "number",
        r"[(\d](?<![+\d(].)(?<![\d)][ ./-].)(?:[ ./)-]{0,2}+\d){6,14}+(?![ ./-]?\d)",
        well_formed=_make_regex_check(
            r"^(?:\d{3}-\d\d-\d{4}|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4})$"
        ),
        cues="ssn|security|passport|licen[cs]e|account|born|birth|dob|phone|tel|call|mobile|fax",
    ),
    PiiKind(
        "secret",
        rf"(?<![\w-])(?=[\w-]{{20}})(?:{KEY_PREFIXES}|[A-Za-z_-]*+\d)[\w-]*+",
        well_formed=_make_regex_check(r"^[A-Z]{2}\d\d[A-Z0-9]{16,30}$"),
        cues="key|token|secret|password|bearer|iban",
        gazetteer=f"^(?:{KEY_PREFIXES})",
    ),
)
