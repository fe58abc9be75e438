"""Rule-based ticket classifiers, compiled to native ``CASE WHEN`` chains.

Each classifier walks its ordered rules and returns the label of the first rule
with a term in the text.  Terms are plain substrings; a list of terms becomes
one OR of ``contains`` tests, which Spark evaluates without leaving the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse import rules
from deskpulse.functions.text import _col, normalize_text


def _ci(pattern: str) -> str:
    # Case-insensitive search with Unicode case folding; a dot stops at line feeds only.
    return "(?iud)" + pattern


def matches(c, pattern: str) -> Column:
    """Null-safe case-insensitive regex search: null text never matches."""
    return F.coalesce(_col(c).rlike(_ci(pattern)), F.lit(False))


def is_automated(c, pattern: str = rules.AUTOMATED_PATTERN) -> Column:
    """True when the text looks written by a monitoring or workflow tool."""
    return matches(c, pattern)


def automated_flag(tickets: DataFrame) -> Column:
    """The tickets' own ``automated`` column where they have one, else :func:`is_automated` of their text."""
    return F.col("automated") if "automated" in tickets.columns else is_automated("description_clean")


def mentions_logic_app(c, pattern: str = rules.LOGIC_APP_PATTERN) -> Column:
    """True when the text mentions the workflow tool whose failures are noise."""
    return matches(c, pattern)


def workflow_flag(tickets: DataFrame) -> Column:
    """The tickets' own ``workflow_noise`` column where they have one, else :func:`mentions_logic_app` of their text."""
    return F.col("workflow_noise") if "workflow_noise" in tickets.columns else mentions_logic_app("description_clean")


def tag_source(c, pattern: str = rules.AUTOMATED_PATTERN,
               automated: str = rules.AUTOMATED_LABEL,
               human: str = rules.HUMAN_LABEL) -> Column:
    """``Automated`` or ``Human-Reported``."""
    return F.when(is_automated(c, pattern), F.lit(automated)).otherwise(F.lit(human))


def _any_contains(text: Column, terms) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(t) for t in terms])


def first_rule(text: Column, ordered_rules, default) -> Column:
    """Label of the first ``(label, terms)`` rule with a term in ``text``."""
    chain = None
    for label, terms in ordered_rules:
        cond = _any_contains(text, terms)
        chain = F.when(cond, F.lit(label)) if chain is None else chain.when(cond, F.lit(label))
    default = default if isinstance(default, Column) else F.lit(default)
    return default if chain is None else chain.otherwise(default)


def lower_text(c) -> Column:
    """Lower-cased text with null read as ``nan``, as the building and type rules see it."""
    return F.coalesce(F.lower(_col(c)), F.lit("nan"))


def tag_building(c, buildings=None, default: str = rules.DEFAULT_BUILDING) -> Column:
    """First building (in list order) whose lower-case name occurs in the text."""
    buildings = rules.BUILDINGS if buildings is None else buildings
    text = lower_text(c)
    return first_rule(text, [(b, [b.lower()]) for b in buildings], default)


def tag_issue_type(c, issue_types=None, default: str = rules.DEFAULT_ISSUE_TYPE) -> Column:
    """Coarse issue type from lower-case terms."""
    issue_types = rules.ISSUE_TYPES if issue_types is None else issue_types
    return first_rule(lower_text(c), issue_types, default)


def tag_issue_group(c, issue_groups=None, default: str = rules.DEFAULT_ISSUE_GROUP,
                    normalized: bool = False) -> Column:
    """Fine issue group from upper-case terms on stripped, upper-cased text."""
    issue_groups = rules.ISSUE_GROUPS if issue_groups is None else issue_groups
    text = _col(c) if normalized else normalize_text(c)
    return first_rule(text, issue_groups, default)


def canonical_description(c, phrases=None, normalized: bool = False) -> Column:
    """The target of the first phrase found replaces the whole text; else the text."""
    phrases = rules.CANONICAL_DESCRIPTIONS if phrases is None else phrases
    text = _col(c) if normalized else normalize_text(c)
    return first_rule(text, phrases, text)


def has_noise_phrase(c, phrases=None, normalized: bool = False) -> Column:
    """True when the upper-cased text contains any alert-noise phrase."""
    phrases = rules.NOISE_PHRASES if phrases is None else phrases
    text = _col(c) if normalized else normalize_text(c)
    return _any_contains(text, phrases)
