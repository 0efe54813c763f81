"""Operator settings shared by the predefined jobs and the corpus pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.language import LanguageModel, fit_language_model
from voltlake.llm.mixing import MixConfig, cyclic_weights
from voltlake.llm.packing import pack_pieces
from voltlake.llm.tokenizing import tokenize_and_chunk

NUM_FOLDS = 5
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2
SEQUENCE_LENGTH = 2048
EOD_TOKEN_ID = 0
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split, whose labels are not trained on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a language identification model, excluding held-out documents."""
    return fit_language_model(docs.filter(~held_out()))


def build_mix_config(docs: DataFrame) -> MixConfig:
    """Build a mix config with a 1.5x word budget, cyclic weights 5, 2, 1 and a two-epoch cap."""
    return MixConfig(cyclic_weights(docs, SOURCE_WEIGHTS), BUDGET_RATIO, MAX_EPOCHS)


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the packed sequences, replacing token ids with a checksum.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_chunk(docs, tokenizer_path, SEQUENCE_LENGTH, EOD_TOKEN_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )
