"""Generate candidate PII spans and extract numeric features from their format and context.

Each *base* generator has a validator, and a match that passes it is always treated as PII.
The *wide* generators favour recall. Their spans may overlap any others and are scored by a classifier.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    forall,
    get,
    lead,
    left,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    transform,
    when,
)

from tripclock.llm.corpus import KEY_COLUMNS, build_key_columns, text_or_empty

KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 24


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex for one PII kind. ``needs`` is a cheap prefilter regex that rules out texts that cannot match."""

    kind: str
    base: bool
    needs: str
    pattern: str


_LOCAL = "[A-Za-z0-9._%+-]"
_AT = r"(?: ?[\[(]at[\])] ?| at | @ )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"

# Lookbehinds and possessive quantifiers do not change what the base patterns match. They keep
# matching linear and avoid stack overflows on very long runs of letters or digits.
GENERATORS = (
    CandidateGenerator(
        "email",
        True,
        "@",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator("ip", True, "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    CandidateGenerator("card", True, "[0-9]", r"[0-9](?:[ -]?[0-9])++"),
    CandidateGenerator("phone", True, "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
    CandidateGenerator(
        "email",
        False,
        r"(?i)[\[(@]| dot ",
        rf"(?i)(?<!{_LOCAL}){_LOCAL}++(?! at [a-z0-9-]++\.){_AT}[a-z0-9-]++(?:{_DOT}[a-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", False, ":", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        False,
        "[0-9]",
        r"(?<![\d-])\d{4}([ ./-]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        False,
        "[0-9]",
        r"(?<!\w)(?:\(\d{2,5}\) ?|\d{2,5}[ ./-]?)\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\w)",
    ),
)

# Context keywords that typically precede PII and non-PII numbers, respectively.
_PERSONAL_CUES = r"(?i)\b(call|card|cell|contact|e?-?mail|fax|host|ip|mobile|phone|tel|telephone|visa)\b"
_OTHER_CUES = r"(?i)\b(date|invoice|isbn|item|order|price|ref|serial|sku|total|tracking|version)\b"


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return one row per match: document key, ``generator``, ``kind``, ``start``, ``end``, ``value`` and context.

    ``kind`` is an index into :data:`KINDS`. ``valid`` is the validation result for a base generator
    and null for a wide one. Offsets are zero-based code point positions, and ``end`` is exclusive.
    """
    text = col("text")
    match_cols = [
        when(text.rlike(g.needs), regexp_extract_all(text, lit(g.pattern), 0)).alias(
            f"found_{index}"
        )
        for index, g in enumerate(GENERATORS)
    ]

    def zip_with_gaps(index: int) -> Column:
        """Pair each match with the text before it, from which offsets and context are derived."""
        matches = col(f"found_{index}")
        gaps = split(text, GENERATORS[index].pattern)
        return when(
            size(matches) > 0,
            arrays_zip(matches, gaps).cast("array<struct<value: string, gap: string>>"),
        )

    match_window = Window.partitionBy(*KEY_COLUMNS, "generator").orderBy("number")
    kinds = lit([KINDS.index(generator.kind) for generator in GENERATORS])
    return (
        docs.select(*build_key_columns(), text_or_empty().alias("text"))
        .select(*KEY_COLUMNS, text, *match_cols)
        .select(
            *KEY_COLUMNS,
            posexplode_outer(array(*map(zip_with_gaps, range(len(GENERATORS))))).alias(
                "generator", "all"
            ),
        )
        .select(*KEY_COLUMNS, "generator", posexplode("all").alias("number", "match"))
        .select(
            *KEY_COLUMNS,
            "generator",
            "number",
            "match.value",
            length("match.gap").alias("skipped"),
            left("match.gap", lit(CONTEXT_CHARS)).alias("gap_start"),
            right("match.gap", lit(CONTEXT_CHARS)).alias("before"),
        )
        .distinct()
        .withColumn(
            "end",
            F.sum(col("skipped") + length("value")).over(match_window).cast("int"),
        )
        .withColumn("after", lead("gap_start").over(match_window))
        .filter("value IS NOT NULL")
        .withColumns(
            {"start": col("end") - length("value"), "kind": get(kinds, "generator")}
        )
        .withColumn(
            "valid",
            when(
                get(lit([g.base for g in GENERATORS]), "generator"), _passes_validator()
            ),
        )
        .drop("number", "skipped", "gap_start")
    )


def features() -> dict[str, Column]:
    """Return the classifier's feature expressions for a candidate span, keyed by column name."""
    value = col("value")

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    feature_cols = {
        "generator": col("generator"),
        "length": length(value),
        "digits": length(_extract_digits()),
        "letters": count_matches("[A-Za-z]"),
        "digit_groups": count_matches("[0-9]+"),
        "first_group": length(regexp_extract(value, "[0-9]+", 0)),
        "last_group": length(regexp_extract(reverse(value), "[0-9]+", 0)),
        "dots": count_matches(r"\."),
        "dashes": count_matches("-"),
        "spaces": count_matches(" "),
        "colons": count_matches(":"),
        "brackets": count_matches(r"[(\[]"),
        "checksum": _passes_luhn(),
        "like_a_date": value.rlike(
            r"^(19|20)\d\d[ ./-]|^\d\d[./-]\d\d[./-](19|20)\d\d"
        ),
        "joined_before": col("before").rlike(r"\w[.,/=-]?\z"),
        "joined_after": col("after").rlike(r"^[.,/-]?\w"),
        "personal_cue": col("before").rlike(_PERSONAL_CUES),
        "other_cue": col("before").rlike(_OTHER_CUES),
    }
    return {
        f"feature_{name}": column.cast("double")
        for name, column in feature_cols.items()
    }


def _extract_digits() -> Column:
    return regexp_replace("value", "[^0-9]+", "")


def _passes_luhn() -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    total = aggregate(
        transform(split(reverse(_extract_digits()), ""), luhn_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(length(_extract_digits()).between(13, 19), total % 10 == 0).otherwise(
        False
    )


def _passes_validator() -> Column:
    kind = get(lit(list(KINDS)), "kind")
    return (
        when(
            kind == "ip",
            forall(split("value", r"\."), lambda octet: octet.cast("double") <= 255),
        )
        .when(kind == "card", _passes_luhn())
        .when(kind == "phone", length(_extract_digits()).between(9, 15))
        .otherwise(True)
    )
