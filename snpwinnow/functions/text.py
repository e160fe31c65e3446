"""Column expressions for text."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    url_encode,
    when,
)

# Translation table from accented Latin letters to their base letters under NFD decomposition.
_ACCENTED_LETTERS = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x180))
    if unicodedata.normalize("NFD", letter) != letter
)
_UNACCENTED_LETTERS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_LETTERS
)

# Inflectional and derivational suffixes, stripped only if at least three letters remain. The first group
# gives Greek-derived pairs such as synapse/synaptic and mitosis/mitotic the same stem.
_SUFFIX_PATTERN = (
    "(?<=.{3})(?:(?<=[poy])(?:sis|ses?|tic)"
    "|i[sz](?:ations?|e[sd]?|ing)|at(?:ions?|ory|ors?|e[sd]?|ing)|it(?:y|ies)|ions?|ive|ical|ics?|al"
    "|ing|ies|ied|e[sd]?|y|(?<![su])s)$"
)


def escape_regex(text: str) -> str:
    """Return a Java regular expression that matches ``text`` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def percent_encode(text: Column | str) -> Column:
    """Percent-encode text for use in a file name; ASCII letters, digits and ``.-_`` are unchanged."""
    encoded = replace(url_encode(text), lit("+"), lit("%20"))
    return replace(encoded, lit("*"), lit("%2A"))


def percent_decode(text: str) -> str:
    """Return SQL that reverses :func:`percent_encode`; text that is not validly encoded is unchanged."""
    return f"coalesce(if(contains({text}, '%'), try_url_decode(replace({text}, '+', '%2B')), NULL), {text})"


def sorted_names(column: str) -> Column:
    """Aggregate the distinct values of a SQL expression into a comma-separated string, sorted in byte order."""
    return expr(f"array_join(sort_array(collect_set({column})), ',')")


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens with accents removed."""
    lowercased = lower(text)
    is_ascii = length(text) == octet_length(text)
    unaccented = regexp_replace(
        translate(lowercased, _ACCENTED_LETTERS, _UNACCENTED_LETTERS), r"\p{M}", ""
    )
    normalized = when(is_ascii, lowercased).otherwise(unaccented)
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def stem_word(word: Column | str) -> Column:
    """Strip the suffix from a lowercase English word, so that forms of the same word compare equal."""
    return regexp_replace(word, _SUFFIX_PATTERN, "")
