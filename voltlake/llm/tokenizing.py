"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from voltlake.llm.batches import (
    binary_array,
    iter_chunk_slices,
    list_array,
    list_values,
    map_batches,
    lengths_to_offsets,
    readable,
    offsets_to_segment_ids,
    split_words,
)
from voltlake.llm.frames import select_texts

CHUNK_FIELDS = "piece int, start bigint, length bigint, ids binary"
ID_BYTES = 4
ID_LIST_TYPE = pa.list_(pa.uint32())
CHUNK_BYTES = 4 * 1024**2
MAX_REMEMBERED_BYTES = 16 * 1024**2

# Configuration of tokenizers that lowercase the text and then encode each word independently.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Letters that this configuration transforms independently of adjacent letters from the same set.
PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into chunks of at most ``max_length`` tokens.

    Each chunk has a ``doc_id``, a zero-based index ``piece``, its ``start`` token offset within the
    document, its ``length``, and the ``ids`` packed as little-endian uint32 values. Only the last
    chunk of a document can be shorter than ``max_length``.

    Null and empty texts produce only ``end_id``. Each row is a separate document, including
    duplicate rows and rows with null ids. Empty input produces no chunks, and other columns are
    ignored. ``tokenizer_path`` is a ``tokenizers`` file that only the driver needs to access.
    """
    if max_length < 1:
        raise ValueError("A piece holds at least one token")
    texts_df = select_texts(docs, id_column, text_column).withColumn(
        "text", readable(F.col("text"))
    )
    schema = StructType([texts_df.schema["doc_id"], *StructType.fromDDL(CHUNK_FIELDS)])
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    make_encoder = partial(
        _CachedWordEncoder if _supports_word_caching(tokenizer_json) else _Encoder,
        tokenizer_json,
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or make_encoder().encode
            for row_slice in iter_chunk_slices(batch["text"], CHUNK_BYTES):
                offsets, ids = list_values(encode(batch["text"][row_slice]))
                ids_with_eos = np.insert(
                    ids.astype("<u4", copy=False), offsets[1:], end_id
                )
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice],
                    np.diff(offsets) + 1,
                    ids_with_eos,
                    max_length,
                )

    return map_batches(texts_df, tokenize_batches, schema)


def _build_chunk_batch(
    doc_ids: pa.Array, sizes: np.ndarray, ids: np.ndarray, limit: int
) -> pa.RecordBatch:
    chunk_offsets = lengths_to_offsets(-(-sizes // limit))
    doc_indices = offsets_to_segment_ids(chunk_offsets)
    chunk_indices = np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
    lengths = np.minimum(limit, sizes[doc_indices] - chunk_indices * limit)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * limit,
            "length": lengths,
            "ids": binary_array(ID_BYTES * lengths_to_offsets(lengths), ids),
        }
    )


def _supports_word_caching(tokenizer_json: str) -> bool:
    config = json.loads(tokenizer_json)
    added_tokens = config.get("added_tokens") or []
    return (
        config.get("normalizer")
        == {"type": "Sequence", "normalizers": WORD_NORMALIZERS}
        and config.get("pre_tokenizer")
        == {"type": "Sequence", "pretokenizers": WORD_PRE_TOKENIZERS}
        and not config["model"].get("dropout")
        and all(token["content"].startswith("<|") for token in added_tokens)
        and all(token["content"].strip("<|>").isalnum() for token in added_tokens)
    )


class _Encoder:
    """Encodes whole texts with any tokenizer."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text."""
        encode = partial(self.tokenizer.encode, add_special_tokens=False)
        return pa.array([encode(text).ids for text in texts.to_pylist()], ID_LIST_TYPE)


class _CachedWordEncoder(_Encoder):
    """Caches token ids per word, producing the same output as `_Encoder` about 10x faster."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], ID_LIST_TYPE)
        normalize = self.tokenizer.normalizer.normalize_str
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {
            ord(letter): pre_tokenize(normalize(letter))[0][0]
            for letter in PLAIN_LETTERS
        }

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text."""
        while self.words.nbytes + self.ids.nbytes > MAX_REMEMBERED_BYTES:
            # Evict the newer half of the cache, since words seen first tend to be the frequent ones.
            self.words, self.ids = (
                cache[: len(cache) // 2] for cache in (self.words, self.ids)
            )
        # Punctuation is already a word boundary, so splitting it off improves the cache hit rate.
        spaced_texts = pc.replace_substring_regex(
            texts, f"([{PLAIN_LETTERS}])([!-&(-/:;?@])", r"\1 \2"
        )
        words, offsets = split_words(spaced_texts.cast(pa.string()))
        num_cached = len(self.words)
        encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        self.words = encoded.dictionary
        self.ids = pa.concat_arrays(
            [self.ids, self._encode_words(self.words[num_cached:])]
        )
        ids = self.ids.take(encoded.indices[num_cached:])
        return list_array(ids.offsets.to_numpy()[offsets], ids.values)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode `PLAIN_LETTERS` words directly with the model, others with the full pipeline."""
        is_plain = pc.match_substring_regex(words, f"^[{PLAIN_LETTERS}]+$")
        plain_words = pc.utf8_lower(words.filter(is_plain)).dictionary_encode()
        byte_level_text = " ".join(
            plain_words.dictionary.to_numpy(zero_copy_only=False)
        ).translate(self.spelling)
        tokens = map(self.tokenizer.model.tokenize, byte_level_text.split())
        plain_ids = pa.array(
            [[token.id for token in word] for word in tokens], ID_LIST_TYPE
        )
        fallback_ids = super().encode(words.filter(pc.invert(is_plain)))
        inverse_order = np.argsort(
            np.argsort(is_plain.to_numpy(zero_copy_only=False), kind="stable")
        )
        return pa.concat_arrays(
            [fallback_ids, plain_ids.take(plain_words.indices)]
        ).take(inverse_order)
