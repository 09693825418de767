"""Text normalization and similarity for matching names across sites and writing systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Revised Romanization of Hangul's initials, vowels and finals, in Unicode order.
_INITIALS = "g,kk,n,d,tt,r,m,b,pp,s,ss,,j,jj,ch,k,t,p,h"
_VOWELS = "a,ae,ya,yae,eo,e,yeo,ye,o,wa,wae,oe,yo,u,wo,we,wi,yu,eu,ui,i"
_FINALS = ",k,k,k,n,n,n,t,l,k,m,l,l,l,p,l,m,p,p,t,t,ng,t,t,k,t,p,t"
# Base code points for precomposed syllables and for the initial, vowel and final jamo.
_SYLLABLE_BASE = 0xAC00
_INITIAL_BASE = 0x1100
_VOWEL_BASE = 0x1161
_FINAL_BASE = 0x11A7
_VOWEL_COUNT, _FINAL_COUNT = 21, 28

_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuyy"

# Title qualifiers: bracketed text, anything after a space-delimited dash, or a part number.
_TITLE_QUALIFIER_PATTERN = r"(?i)[(\[][^)\]]*[)\]]?|\h-\h.*|\b(pt\.|part)\h*[0-9]+"
# Qualifiers that indicate a different recording. Featured artists, remasters and edits do not.
_ALTERNATE_VERSION_PATTERN = (
    r"[(\[-]\h*(remix|live|acoustic|inst|sped|slowed|demo)|\b(?:pt\.|part)\h*[0-9]+"
)
# Delimiters between names in a credit. Parentheses contain the same name in another script.
_NAME_SEPARATORS = r"(?i)[,&()]|\hfeat(uring|\.)\h"


def trigrams(text: Column) -> Column:
    """Return the distinct code point trigrams. A shorter string is returned as the only element."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1)))
    return F.array_distinct(
        F.transform(starts, lambda start: F.substring(text, start, F.lit(3)))
    )


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two arrays of distinct values, or 0 if both are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    return intersection_size / F.greatest(
        F.size(left) + F.size(right) - intersection_size, F.lit(1)
    )


def has_hangul(text: Column) -> Column:
    return text.rlike(r"\p{IsHangul}")


def romanize(text: Column) -> Column:
    """Transliterate Hangul to Latin letters, leaving other characters unchanged."""

    def romanize_jamo(lookup_table: str, index: Column) -> Column:
        return F.get(F.split(F.lit(lookup_table), ","), F.floor(index).cast("int"))

    def romanize_character(character: Column) -> Column:
        code_point = F.ascii(character)
        syllable_index = code_point - _SYLLABLE_BASE
        romanized_syllable = F.concat(
            romanize_jamo(_INITIALS, syllable_index / (_VOWEL_COUNT * _FINAL_COUNT)),
            romanize_jamo(_VOWELS, syllable_index / _FINAL_COUNT % _VOWEL_COUNT),
            romanize_jamo(_FINALS, syllable_index % _FINAL_COUNT),
        )
        return F.coalesce(
            F.when(code_point < _INITIAL_BASE, character),
            romanized_syllable,
            romanize_jamo(_INITIALS, code_point - _INITIAL_BASE),
            romanize_jamo(_VOWELS, code_point - _VOWEL_BASE),
            romanize_jamo(_FINALS, code_point - _FINAL_BASE),
            character,
        )

    romanized = F.array_join(F.transform(F.split(text, ""), romanize_character), "")
    return F.when(has_hangul(text), romanized).otherwise(text)


def fold(text: Column) -> Column:
    """Lowercase the text, strip accents and remove non-alphanumeric characters."""
    return F.regexp_replace(
        F.translate(F.lower(text), _ACCENTED, _UNACCENTED), r"[^\p{L}\p{N}]", ""
    )


def title_key(title: Column) -> Column:
    """Build a romanized match key without qualifiers, shared by most variants of a title."""
    return fold(romanize(F.regexp_replace(title, _TITLE_QUALIFIER_PATTERN, "")))


def recording_tags(title: Column) -> Column:
    """Extract version tags (remix, live, part number, etc.) as a sorted, space-separated string."""
    tags = F.regexp_extract_all(F.lower(title), F.lit(_ALTERNATE_VERSION_PATTERN), 0)
    return F.array_join(F.sort_array(F.array_distinct(F.transform(tags, fold))), " ")


def artist_keys(credit: Column) -> Column:
    """Split a credit from any site into normalized, romanized match keys, lead artist first."""
    names = F.transform(F.split(romanize(credit), _NAME_SEPARATORS), fold)
    return F.array_remove(F.array_distinct(names), "")
