"""Text helpers for tokenization, regex building, concatenation and hashing."""

import re
from collections.abc import Iterable
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a sequence of Unicode letters; an apostrophe between two letters is part of the word.
WORD_PATTERN = r"\p{L}++(?:'\p{L}++)*+"
# Use a flat alternation beyond this trie depth, since each nested group uses stack when matching.
MAX_TRIE_DEPTH = 40


def words(text: Column) -> Column:
    """Tokenize the text into an array of words, preserving order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def build_trie_regex(names: Iterable[str], depth: int = 0) -> str:
    """Build a regex that matches the longest literal name, factoring out common prefixes."""
    names = sorted(set(names))
    if len(names) <= 1 or depth == MAX_TRIE_DEPTH:
        return "|".join(map(re.escape, reversed(names)))
    branches = []
    for _, group in groupby(names, key=lambda name: name[:1]):
        prefix = commonprefix(group := list(group))
        suffix_regex = build_trie_regex(
            (name[len(prefix) :] for name in group), depth + 1
        )
        branches.append(
            re.escape(prefix) + (f"(?:{suffix_regex})" if suffix_regex else "")
        )
    # The empty string sorts first but must be tried last.
    return "|".join(reversed(branches))


def build_alternation_regex(names: Column) -> Column:
    """Build a regex alternation from an array of literal names, ordered longest first."""

    def to_sortable_pattern(name: Column) -> Column:
        escaped = F.regexp_replace(name, r"\p{Punct}", r"\\$0")
        return F.struct(F.length(name).alias("length"), escaped.alias("pattern"))

    return F.array_join(
        F.sort_array(F.transform(names, to_sortable_pattern), asc=False)["pattern"], "|"
    )


def concat_text(*parts: Column) -> Column:
    """Concatenate the parts, treating nulls as empty strings."""
    return F.concat_ws("", *parts)


def concat_distinct(value: Column, separator: str = ", ") -> Column:
    """Aggregate a group's distinct values into a sorted, delimited string, or null if it has none.

    Intended for low-cardinality columns, such as the catalog's model names.
    """
    values = F.sort_array(F.collect_set(value))
    return F.when(F.size(values) > 0, F.array_join(values, separator))


def digest(text: Column) -> Column:
    """Return the binary SHA-256 hash of the text, for use as a join key on rows without IDs."""
    return F.unhex(F.sha2(text, 256))
