"""Regex search helpers. User-supplied Perl-style patterns are translated to the Java syntax that Spark uses."""

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat, lit, try_reflect

# U makes case folding and \w cover Cyrillic; d makes line feed the only line terminator, as in Perl.
_CASE_SENSITIVE_FLAGS = "(?Ud)"
_CASE_INSENSITIVE_FLAGS = "(?iUd)"

# POSIX character classes mapped to their Java names.
_POSIX_CLASSES = {
    "alnum": "Alnum",
    "alpha": "Alpha",
    "ascii": "ASCII",
    "blank": "Blank",
    "cntrl": "Cntrl",
    "digit": "Digit",
    "graph": "Graph",
    "lower": "Lower",
    "print": "Print",
    "punct": "Punct",
    "space": "Space",
    "upper": "Upper",
    "word": "IsWord",
    "xdigit": "XDigit",
}

# Named groups match constructs that differ between dialects; the rest match similar syntax that must stay unchanged.
_REGEX_CONSTRUCT_PATTERN = re.compile(
    r"""
      \(\?(?:P?<|')(?P<group>\w+)[>']
    | (?:\(\?P=|\\k[<'{])(?P<backreference>\w+)[)>'}]
    | (?P<comment>\(\?\#[^)]*\))
    | (?P<opening>\[\^?+)(?P<members>\]?+(?:\[:\^?[a-z]+:\]|\\.|[^\]])*+)\]
    | \{,(?P<at_most>[0-9]+)\}
    | \\Q.*?(?:\\E|\Z) | \\[pPxN]\{[^}]*\} | \\. | \{[0-9]+(?:,[0-9]*)?\}
    | (?P<brace>\{)
    """,
    re.VERBOSE | re.DOTALL,
)
_CLASS_MEMBER_PATTERN = re.compile(
    r"\[:(?P<negated>\^?)(?P<name>[a-z]+):\]|\\.|(?P<plain>[\[\]&])", re.DOTALL
)


def matches(text: Column, pattern: str, *, ignore_case: bool = False) -> Column:
    """Return whether a regular expression matches anywhere in the text."""
    return text.rlike(
        (_CASE_INSENSITIVE_FLAGS if ignore_case else _CASE_SENSITIVE_FLAGS)
        + _to_java_regex(pattern)
    )


def is_valid_pattern(pattern: Column | str) -> Column:
    """Return whether ``matches`` would accept a pattern, or each pattern in a column. Null is invalid."""

    def translate_batch(patterns: pa.Array) -> pa.Array:
        return pa.array(
            [regex and _to_java_regex(regex) for regex in patterns.to_pylist()],
            pa.string(),
        )

    java_regex = (
        lit(_to_java_regex(pattern))
        if isinstance(pattern, str)
        else arrow_udf(translate_batch, "string")(pattern)
    )
    regex_with_flags = concat(lit(_CASE_INSENSITIVE_FLAGS), java_regex)
    return try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), regex_with_flags
    ).isNotNull()


def _to_java_regex(pattern: str) -> str:
    return _REGEX_CONSTRUCT_PATTERN.sub(_translate_construct, pattern)


def _translate_construct(form: re.Match) -> str:
    # Java allows only ASCII letters and digits in group names.
    match form.lastgroup:
        case "group":
            return f"(?<g{form['group'].encode().hex()}>"
        case "backreference":
            return rf"\k<g{form['backreference'].encode().hex()}>"
        case "comment":
            return ""
        case "members":
            return f"{form['opening']}{_CLASS_MEMBER_PATTERN.sub(_translate_class_member, form['members'])}]"
        case "at_most":
            return f"{{0,{form['at_most']}}}"
        case "brace":
            return r"\{"
    return form[0]


def _translate_class_member(member: re.Match) -> str:
    if member["name"]:
        return rf"\{'P' if member['negated'] else 'p'}{{{_POSIX_CLASSES.get(member['name'], '')}}}"
    return rf"\{member[0]}" if member["plain"] else member[0]
