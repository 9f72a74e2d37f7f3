"""Column expressions for parsing raw annotations into class labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, when

from reqsift.functions.text import null_to_empty, strip

BENIGN = 0
ATTACK = 1

# Text labels that annotators use for the two classes.
BENIGN_WORDS = ("normal", "benign")
ATTACK_WORDS = ("anomalous", "attack")

# Stricter than a cast, which would also accept "1d", "0x1p0", "inf" and "NaN".
_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
# Matches digits beyond double precision, which are zeroed so 0.999... does not round up to 1.
_EXCESS_DIGIT = r"((?:\A[+-]?[0.]*+[0-9.]{15}|(?!\A)\G)\.?)[0-9]"


def parse_label(raw_label: Column) -> Column:
    """Parse a raw label as an integer, returning null if it is invalid.

    Numeric labels are truncated toward zero and need not be 0 or 1; text labels ignore case.
    """
    text = strip(raw_label)
    word = lower(text)
    number = regexp_replace(text, _EXCESS_DIGIT, r"$1\0").try_cast("double")
    # Fast path: most labels are exactly "0" or "1" and can skip regex matching.
    return (
        when(raw_label == "0", BENIGN)
        .when(raw_label == "1", ATTACK)
        .when(text.rlike(_DECIMAL_NUMBER), number.try_cast("int"))
        .when(word.isin(*BENIGN_WORDS), BENIGN)
        .when(word.isin(*ATTACK_WORDS), ATTACK)
    )


def classify_label_format(raw_label: Column) -> Column:
    """Classify the format of a raw label as ``number``, ``word`` or ``unusable``."""
    return (
        when(parse_label(raw_label).isNull(), "unusable")
        .when(strip(raw_label).rlike(_DECIMAL_NUMBER), "number")
        .otherwise("word")
    )


def rejection_reason(raw_label: Column) -> Column:
    """Return the reason an invalid label failed to parse."""
    text = strip(null_to_empty(raw_label))
    return (
        when(text == "", "missing")
        .when(text.rlike(_DECIMAL_NUMBER), "out_of_range")
        .otherwise("unknown_text")
    )


def is_binary(label: Column) -> Column:
    """Check whether a label is ``BENIGN`` or ``ATTACK``."""
    return label.isin(BENIGN, ATTACK)


def class_name(label: Column) -> Column:
    """Return the class name used in reports, or null for a non-binary label."""
    return when(label == BENIGN, "Benign").when(label == ATTACK, "Attack")
