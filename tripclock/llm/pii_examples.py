"""Synthetic labelled sentences for training the span classifier on formats that no validator covers.

Values are generated from templates: each ``#`` becomes a pseudorandom digit, ``%`` a hexadecimal digit
and ``~`` a letter. The card numbers are the payment networks' published test numbers.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    get,
    lit,
    pmod,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

_PHONES = [
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "### ### ####",
    "0## #### ####",
    "0# ## ## ## ##",
]
_EMAILS = [
    "~~~~ [at] ~~~~~ [dot] com",
    "~~~.~~~(at)~~~~.org",
    "~~~~~# at ~~~~ dot net",
    "~~~ @ ~~~~~~.~~",
]
_IPV6_ADDRESSES = [
    "2001:db8:%%%%:%%%:%%%%:%%:%%%%:%%%%",
    "2001:db8::%%%%:%%",
    "fe80::%%%%",
]
_CARDS = [
    "4111.1111.1111.1111",
    "5555/5555/5555/4444",
    "3782 822463 10005",
    "4012888888881881",
    "6011-1111-1111-1117",
]
_BARE_NUMBERS = ["##########", "###########", "#### ######", "###-####", "0###/######"]
_OTHER_NUMBERS = [
    "20##-0#-1#",
    "1#.0#.19##",
    "0#/2#/20##",
    "19##-20##",
    "1#:3#:4#",
    "## ### ###",
    "###.###.###",
    "####.##",
    "##.######",
    "978-#-###-#####-#",
    "######",
    "1234 5678 9012 3456",
    "1234.5678.9012.3456",
    "1234567890123456",
]
_NEUTRAL_PREFIXES = ["", "It is ", "and then "]
_PHONE_CUES = ["Phone: ", "Call us on ", "tel. ", "Fax "]
_OTHER_CUES = ["Order no. ", "Invoice ", "serial ", "SKU: "]

# Each entry is (kind, prefixes, value formats). A kind of None marks a negative example.
_EXAMPLE_TEMPLATES = [
    ("phone", _NEUTRAL_PREFIXES + _PHONE_CUES, _PHONES),
    ("phone", _PHONE_CUES, _BARE_NUMBERS),
    ("email", [*_NEUTRAL_PREFIXES, "Mail "], _EMAILS),
    ("ip", [*_NEUTRAL_PREFIXES, "host "], _IPV6_ADDRESSES),
    ("card", [*_NEUTRAL_PREFIXES, "Card ", "order paid by "], _CARDS),
    (None, _NEUTRAL_PREFIXES + _OTHER_CUES, _BARE_NUMBERS),
    (None, _NEUTRAL_PREFIXES + _OTHER_CUES + _PHONE_CUES[:2], _OTHER_NUMBERS),
    (None, _OTHER_CUES, _PHONES[1:]),
]
_ALPHABETS = {
    "#": "0123456789",
    "%": "0123456789abcdef",
    "~": "abcdefghijklmnopqrstuvwxyz",
}


def generate_format_examples(spark: SparkSession, count: int = 4000) -> DataFrame:
    """Generate rows of ``text`` labelled with their PII ``kind``, which is null for negative examples."""

    def choose(choices: Column, salt: Column) -> Column:
        return get(choices, pmod(xxhash64("id", salt), size(choices)).cast("int"))

    def fill_wildcard(char: Column, index: Column) -> Column:
        cases = [
            when(char == wildcard, choose(lit(list(alphabet)), index))
            for wildcard, alphabet in _ALPHABETS.items()
        ]
        return coalesce(*cases, char)

    templates = [
        struct(lit(kind).cast("string"), *map(lit, choices))
        for kind, *choices in _EXAMPLE_TEMPLATES
    ]
    template = choose(array(*templates), lit("lesson")).alias("lesson")
    value = array_join(
        transform(split(choose(col("formats"), lit("format")), ""), fill_wildcard), ""
    )
    suffix = choose(lit(["", ".", " or so", ", thanks"]), lit("ending"))
    return (
        spark.range(count, numPartitions=1)
        .select("id", template)
        .select("id", "lesson.*")
        .toDF("id", "kind", "intros", "formats")
        .select(
            concat(choose(col("intros"), lit("intro")), value, suffix).alias("text"),
            "kind",
        )
    )
