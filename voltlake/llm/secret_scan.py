"""Finding credentials in texts with one automaton for all rules.

A single pass over the bytes, from last to first, marks where a match of each rule begins, at a
cost that does not depend on the number of rules. Only the matches are then read again, to find
their ends. The scan is one narrow step of the plan: nothing is shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.automaton import SEPARATOR, compile_patterns
from voltlake.llm.batches import binary_values, list_array, map_texts
from voltlake.llm.frames import select_texts

SPANS_TYPE = "array<struct<kind string, start bigint, end bigint>>"


@dataclass(frozen=True)
class Rule:
    """A secret is a ``lead`` followed by a ``value``; both are patterns over UTF-8 bytes.

    A rule's matches are the leftmost, each as long as possible, and do not overlap. Those whose
    value is shorter than ``min_length`` bytes are then dropped.
    """

    kind: str
    value: str
    lead: str = ""
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        value=r"[A-Za-z0-9+/_.=-]+",
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=18),
    # Counted in the pattern, since short runs of these characters are everywhere in prose.
    Rule("hex", r"[0-9a-f]{16,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(-----END [A-Z ]*KEY-----)?",
    ),
    Rule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=30),
    Rule(
        "authorization",
        r"[\w.~+/=-]+",
        r"(?i:authorization: *(bearer|basic) +)",
        min_length=12,
    ),
    Rule("url_password", r"[^\s:/@]+@", r"[a-z]+://[\w.%-]+:", min_length=5),
    Rule(
        "service_token",
        r"[A-Za-z0-9-]+",
        r"gh[pousr]_|xox[abprs]-|sk_live_",
        min_length=20,
    ),
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """For every row, its ``doc_id`` and the ``secrets`` that `find_secrets` sees in its text.

    Null and empty texts have none, and texts of any length are scanned whole. Rows are scanned
    one by one, so null or repeated ids and repeated rows come back as they were; an empty table
    gives an empty result. Other columns are ignored.
    """
    texts = select_texts(docs, id_column, text_column)
    return texts.select("doc_id", find_secrets(F.col("text"), rules).alias("secrets"))


def find_secrets(text: Column, rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """The ``kind``, ``start`` and exclusive ``end`` in code points of each match, lead included.

    They are ordered by start, and at the same start as their rules are. Those of different rules
    may overlap.
    """
    return map_texts(text, Scanner(rules).spans, SPANS_TYPE)


class Scanner:
    """The compiled rules, as tasks apply them."""

    def __init__(self, rules: Sequence[Rule]):
        patterns = [f"(?:{rule.lead})(?:{rule.value})" for rule in rules]
        self.kinds = pa.array([rule.kind for rule in rules], pa.string())
        self.starts = compile_patterns(patterns, backwards=True, anywhere=True)
        self.readers = [_RuleMatcher(*rule) for rule in zip(rules, patterns)]
        if self.starts.accepted[self.starts.start]:
            raise ValueError("A rule must not match the empty text")

    def spans(self, texts: pa.Array) -> pa.Array:
        """The list of spans of each text."""
        offsets, data = binary_values(texts)
        data = np.insert(data, offsets[1:], SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        from_end, rule_bits = self.starts.scan(data[::-1])
        starts, rule_bits = len(data) - 1 - from_end[::-1], rule_bits[::-1]
        found = sorted(
            (start, number, end)
            for number, reader in enumerate(self.readers)
            for start, end in reader.matches(
                data.data, starts[rule_bits & (1 << number) > 0]
            )
        )
        starts, numbers, ends = np.array(found, np.int64).reshape(-1, 3).T

        inner_bytes = np.flatnonzero(data & 0xC0 == 0x80)
        origins = offsets[np.searchsorted(offsets, starts, "right") - 1]
        in_bytes = np.stack([origins, starts, ends])
        origin, start, end = in_bytes - np.searchsorted(inner_bytes, in_bytes)
        spans = pa.StructArray.from_arrays(
            [self.kinds.take(numbers), start - origin, end - origin],
            ["kind", "start", "end"],
        )
        return list_array(np.searchsorted(starts, offsets), spans)


class _RuleMatcher:
    """Follows one rule forwards from the places where it is known to match."""

    WHOLE, LEAD = 1, 2

    def __init__(self, rule: Rule, pattern: str):
        automaton = compile_patterns([pattern, rule.lead])
        self.min_length = rule.min_length
        self.symbols = automaton.symbols.tolist()
        self.transitions = automaton.transitions.tolist()
        self.accepted = automaton.accepted.tolist()
        self.start = int(automaton.start)
        self.failed = self.transitions[self.start][self.symbols[SEPARATOR]]

    def matches(
        self, data: memoryview, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """The start and end of each match; even one that is too short hides those inside it."""
        place = 0
        while place < len(starts):
            start = int(starts[place])
            value_start, end = self._longest(data, start)
            if end - value_start >= self.min_length:
                yield start, end
            place = np.searchsorted(starts, end)

    def _longest(self, data: memoryview, start: int) -> tuple[int, int]:
        state = self.start
        position = start
        lead_end = start
        longest = (start, start)
        while state != self.failed:
            state = self.transitions[state][self.symbols[data[position]]]
            position += 1
            if self.accepted[state] & self.WHOLE:
                longest = lead_end, position
            if self.accepted[state] & self.LEAD:
                lead_end = position
        return longest
