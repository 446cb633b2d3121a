"""Column expressions for name normalization and phonetic encoding."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_VOWEL = "[aeiouyAEIOU]"
_CONSONANT = "[^aeiouyAEIOU]"
# A consonant followed by a silent e, which makes the preceding vowel long.
_SILENT_E_PATTERN = "([^aeiouyAEIOUx])e"
_LONG_VOWELS = {"a": "A", "e": "E", "[iy]": "I", "o": "O", "u": "U"}

# Regex replacements that (nearly) preserve English pronunciation, applied in order to a lowercased
# name with accents removed. Uppercase letters encode long vowels or sounds with no letter of their
# own, ' marks a stressed final syllable, and @ is the vowel of an unstressed one (schwa).
_PHONETIC_RULES = (
    # Consonants.
    (r"^kn|^gn|^pn", "n"),
    (r"^wr|rh", "r"),
    (r"ph", "f"),
    (rf"gh(?={_VOWEL})", "g"),
    (rf"(?<={_VOWEL})gh", ""),
    (rf"ch(?=[rl])|(?<={_VOWEL})ch(?=o|a(?!rd))", "k"),
    (r"sc?h", "S"),
    (r"t?ch", "C"),
    (r"th", "T"),
    (r"c(?=[eiy])|z", "s"),
    (r"qu", "kw"),
    (r"[cq]|kh", "k"),
    (rf"(?<={_VOWEL})h(?!{_VOWEL})", ""),
    # A vowel between th and r is elided, and a suffix after that cluster is unstressed.
    (rf"T[ae]r(?={_VOWEL})", "Tr"),
    (r"(?<=Tr)[iy]ne$", "in"),
    # French suffixes, which are stressed.
    (r"(?<=ar)(ie|ee)$", "E"),
    (rf"({_VOWEL}.*)(?:ell?e)$", "$1'el"),
    (rf"({_VOWEL}.*)ette$", "$1'et"),
    (rf"({_VOWEL}.*)anne?$", "$1'an"),
    (rf"({_VOWEL}{_CONSONANT}+)[ie]ne$", "$1En"),
    # Vowel digraphs and vowels lengthened by a silent e.
    (r"(?<=.)(ee|ie|ey|ei)$", "i"),
    (r"a[eiy]|e[iy]", "A"),
    (r"ee|ea(?!$)", "E"),
    (r"oo|ou", "U"),
    (rf"a[uw](?!{_VOWEL})", "W"),
    *[
        (rf"^({_CONSONANT}*){short}{_SILENT_E_PATTERN}(?=s?$|l[iy]n)", f"$1{long}$2")
        for short, long in _LONG_VOWELS.items()
    ],
    *[(rf"{short}{_SILENT_E_PATTERN}$", f"{short.upper()}$1") for short in "aou"],
    (rf"^({_CONSONANT}*)a(?=[dkst][aeioy]n$)", "$1A"),
    (rf"(?<=[AEIOU]{_CONSONANT}|ll|nn|tt)e(?=s?$)", ""),
    (r"y", "i"),
    (r"x", "ks"),
    (r"(.)\1+", "$1"),
    # Unstressed vowels before a final n or l reduce to a schwa.
    (rf"({_VOWEL}[^aeiouAEIOU']+)[aeio](?=[nl]$)", "$1@"),
)


def normalize_unicode(text: Column, form: str) -> Column:
    """Apply Unicode normalization with a pandas UDF, since Spark has no built-in for it."""

    def normalize(values: pd.Series) -> pd.Series:
        return values.str.normalize(form)

    return F.pandas_udf(normalize, "string")(text)


def normalize_label(label: Column) -> Column:
    """Trim and lowercase a label."""
    return F.lower(F.trim(label))


def fold_label(label: Column) -> Column:
    """Canonicalize a label by trimming, lowercasing and applying NFC normalization."""
    return normalize_unicode(normalize_label(label), "NFC")


def sound_key(label: Column) -> Column:
    """Build a phonetic key shared by names that sound alike, such as Kaitlyn and Caitlin.

    Unlike Soundex, it keeps vowels and encodes the whole name, so Alexa and Alexis get different
    keys. A label with no letters is returned unchanged.
    """
    key = F.regexp_replace(F.lower(normalize_unicode(label, "NFKD")), r"\P{L}", "")
    for pattern, replacement in _PHONETIC_RULES:
        key = F.regexp_replace(key, pattern, replacement)
    return F.coalesce(F.nullif(key, F.lit("")), label)
