"""Small synthetic corpora and row-by-row reference implementations of the operators."""

import random
import re
from collections import defaultdict

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, collect_tuples

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row key rank size draw stripe score label fingerprint kept keep_id bucket count length "
    "offset sequence_id target copies digest payload id vector secrets verdict _group _weight a.b"
).split()
SYLLABLES = {
    "en": "th he in er an ou ing sh wh".split(),
    "de": "sch ch ei ung keit ü ß pf zu".split(),
    "fr": "é è ç eau oi que ment ai ê".split(),
}


def prose(seed: int, num_words: int, language: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "web", None),
    (2, "", None, "web", 0),
    (3, " \t\r\n", "en", None, 4),
    (4, "Word", "en", "books", 4),
    (5, "1234 !!!", "de", "books", 8),
    (6, prose(1, 60_000), "en", "web", None),
    (7, prose(2, 40), "en", "web", 1),
    (7, prose(2, 40), "en", "web", 1),
    (7, prose(3, 40, "de"), "de", "books", 1),
    (8, prose(2, 40), None, None, None),
    (None, prose(4, 30, "fr"), "fr", "news", 1),
    (None, None, None, None, None),
    (-(2**63), "İß 😀 é x\0y <|endoftext|>", "fr", "ñ", 1),
    (2**63 - 1, "x" * 20_000, "en", "Web", 1),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, *rows))


def texts(spark: SparkSession, *values: str | None) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", *enumerate(values))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [
        F.lit("clash").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_cols)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = [word.encode().lower() for word in split_on_whitespace(text)]
    starts = range(max(1, len(words) - shingle_size + 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    adjacency, component_ids = defaultdict(set), {}
    for left, right in edges:
        adjacency[left].add(right)
        adjacency[right].add(left)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += adjacency[node]
    return component_ids


def assert_contiguous_packing(packed_df: DataFrame, capacity: int) -> int:
    """Assert sequences are contiguous from offset 0 and within capacity, and return their count."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df["sequence_id", "offset", "length"])
    ):
        assert offset == end_offsets[sequence_id] <= capacity - length
        end_offsets[sequence_id] += length
    return len(end_offsets)
