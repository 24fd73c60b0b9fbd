"""The Porter stemmer (M. F. Porter, "An algorithm for suffix stripping", 1980) as a column function.

The whole text is reversed and stemmed at once. In reversed text, a word's suffix directly follows a
space, a condition on the stem is a lookahead, and consecutive steps that only remove letters become
consecutive optional groups in one pattern. The algorithm only ever appends a final ``i`` or ``e``,
so three regex passes are enough: one for each letter, and one to strip suffixes.

Example output of each pass, shown unreversed::

    word            append i        append e        strip suffix
    possibility     possibiliti     possible        possibl
    filing          filing          file            file
    adoptions       adoptions       adoptions       adopt

This keeps stemming inside the task that reads the text. A word-to-stem lookup table would have to be
joined to every word in the corpus, and grows too large to broadcast.
"""

from collections.abc import Iterable, Mapping
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, reverse, rtrim

from topicmill.functions.expressions import apply_regex_replacements

# The paper's suffix rules by step, including Porter's two later amendments (bli and logi).
STEP_1A = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "logi": "log",
}
STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
STEP_4 = "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split()

# All patterns below match reversed words. A y is a vowel after a consonant, so repeated y's alternate in type.
_AFTER_CONSONANT = r"(?:yy)*+(?:[^aeiouy ]|y(?![^aeiou ]))"
_V = rf"(?:[aeiou]|y(?={_AFTER_CONSONANT}))"
_C = rf"(?:[^aeiouy ]|y(?!{_AFTER_CONSONANT}))"

# The paper's conditions on the stem: *v*, m > 0, m > 1, and m = 1 combined with *o.
_HAS_VOWEL = f"{_C}*+{_V}"
_MEASURE_OVER_0 = f"{_V}*+{_C}++{_V}"
_MEASURE_OVER_1 = f"{_V}*+{_C}++{_V}++{_C}++{_V}"
_ONE_SHORT_SYLLABLE = f"[^aeiouwxy ]{_V}{_C}++(?![^ ])"


def _longest_suffix_pattern(suffixes: Iterable[str]) -> str:
    """Build a pattern that matches the longest suffix without backtracking to a shorter one."""
    reversed_suffixes = sorted((suffix[::-1] for suffix in suffixes), reverse=True)
    by_letter = groupby(reversed_suffixes, key=lambda suffix: suffix[0])
    return (
        "(?>"
        + "|".join(
            f"{letter}(?:{'|'.join(s[1:] for s in group)})"
            for letter, group in by_letter
        )
        + ")"
    )


def _apply(rules: Mapping[str, str], condition: str = "", adding: str = "") -> str:
    """Build a pattern for the letters a step removes, limited to rules that append exactly ``adding``."""
    alternatives = []
    for suffix, replacement in rules.items():
        prefix = commonprefix([suffix, replacement])
        if replacement == prefix + adding:
            longer_suffix_guard = "".join(
                f"(?!{other[::-1]})" for other in rules if other[1:].endswith(suffix)
            )
            alternatives.append(
                f"{longer_suffix_guard}{suffix.removeprefix(prefix)[::-1]}(?={prefix[::-1]})"
            )
    return (
        f"(?={_longest_suffix_pattern(rules)}{condition})(?:{'|'.join(alternatives)})"
    )


def _chain_optional_steps(*steps: str) -> str:
    """Concatenate the step patterns in order as optional possessive groups."""
    return "".join(f"(?:{step})?+" for step in steps)


def _word_ending_pattern(suffixes: Iterable[str]) -> str:
    """Match the end of a word of three or more characters. Checking the last letter rejects most words early."""
    return f" (?=[{''.join(sorted({suffix[-1] for suffix in suffixes}))}][^ ][^ ])"


_ED_OR_ING = f"(?:de(?!e)|gni)(?={_HAS_VOWEL})"

# The trailing letters that each step removes. Step 1b also reduces a double consonant to one, as in "hopping".
_STRIP_1A = _apply(STEP_1A)
_STRIP_1B = (
    rf"d(?=ee{_MEASURE_OVER_0})|{_ED_OR_ING}(?:(?=(?<twin>[^lsz])\k<twin>){_C})?+"
)
_STRIP_2 = _apply(STEP_2, _MEASURE_OVER_0)
_STRIP_3 = _apply(STEP_3, _MEASURE_OVER_0)
_STRIP_4 = f"(?!noi[^st]){_longest_suffix_pattern(STEP_4)}(?={_MEASURE_OVER_1})"
_STRIP_5A = f"e(?={_MEASURE_OVER_0})(?!{_ONE_SHORT_SYLLABLE})"
_STRIP_5B = f"l(?=l)(?={_MEASURE_OVER_1})"

# The letters replaced by an appended i or e. Only "biliti" retains an inner letter, the l of "ble".
_APPEND_I_1C = f"y(?={_HAS_VOWEL})"
_APPEND_E_1B = f"{_ED_OR_ING}(?=ta|lb|zi|{_ONE_SHORT_SYLLABLE})"
_APPEND_E_2 = f"{_apply(STEP_2, _MEASURE_OVER_0, adding='e')}|iti(?=lib{_MEASURE_OVER_0})(?<ell>l)i"

# Cheap prefilters that let most words skip a pass's full pattern. They affect performance only.
_INFLECTIONS = ("s", "ed", "ing")
_APPEND_E_SUFFIXES = [
    suffix
    for suffix, repl in STEP_2.items()
    if repl.endswith("e") and not suffix.startswith(repl)
]
_APPEND_I_PREFILTER = (
    _word_ending_pattern([*_INFLECTIONS, "y"]) + "(?=s?+(?:de|gni)?+y)"
)
_APPEND_E_PREFILTER = (
    _word_ending_pattern([*_INFLECTIONS, *_APPEND_E_SUFFIXES])
    + f"(?=(?:se?+)?+(?:de|gni|{_longest_suffix_pattern(_APPEND_E_SUFFIXES)}))"
)
_STRIP_SUFFIX_PREFILTER = _word_ending_pattern(
    [*_INFLECTIONS, *STEP_2, *STEP_3, *STEP_4, "e", "l"]
)

_REGEX_PASSES = (
    (
        f"{_APPEND_I_PREFILTER}{_chain_optional_steps(_STRIP_1A, _STRIP_1B)}{_APPEND_I_1C}",
        " i",
    ),
    (
        f"{_APPEND_E_PREFILTER}{_chain_optional_steps(_STRIP_1A)}(?:{_APPEND_E_1B}|{_chain_optional_steps(_STRIP_1B)}(?:{_APPEND_E_2}))",
        " e${ell}",
    ),
    (
        f"{_STRIP_SUFFIX_PREFILTER}{_chain_optional_steps(_STRIP_1A, _STRIP_1B, _STRIP_2, _STRIP_3, _STRIP_4, _STRIP_5A, _STRIP_5B)}(?<! )",
        " ",
    ),
)


def stem(text: Column) -> Column:
    """Stem one or more lowercase words separated by single spaces.

    Words of one or two characters are left unchanged. Regardless of language, every character is treated
    as a consonant except a, e, i, o, u and a y that follows a consonant.
    """
    reversed_text = concat(lit(" "), reverse(text))
    return rtrim(reverse(apply_regex_replacements(reversed_text, *_REGEX_PASSES)))
