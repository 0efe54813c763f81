"""Predefined jobs over a data directory with documents, labels, embeddings and pages tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm import recipe
from voltlake.llm.cross_entropy import cross_entropy_difference
from voltlake.llm.exact_dedup import find_exact_duplicates
from voltlake.llm.language import identify_language
from voltlake.llm.mixing import plan_mix
from voltlake.llm.neighbours import nearest_neighbours
from voltlake.llm.recipe import held_out, read_table
from voltlake.llm.secret_scan import BASE_RULES, scan_secrets
from voltlake.llm.simhash import near_duplicates
from voltlake.llm.toxicity import fit_toxicity, score_toxicity
from voltlake.llm.warc_reader import (
    assemble_captures,
    get_metadata_field,
    read_records,
    resolve_revisits,
)
from voltlake.llm.warc_writer import PAGE_ID_FIELD, write_archives
from voltlake.runtime import broadcast_if_small, create_scratch_dir

QUERY_ID_STRIDE = 100
NUM_NEIGHBOURS = 10


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as 'kind:start:end', with counts and a digest for base kinds."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    docs = read_table(spark, data_dir, "documents")
    components = near_duplicates(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def hilbert_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours for each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0)
    return nearest_neighbours(vectors, queries, NUM_NEIGHBOURS)


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference; lower is closer to those labelled high quality.

    Labels of held-out documents are not used, so those documents show how well the score
    generalizes.
    """
    labels = read_table(spark, data_dir, "labels")
    high_quality_ids = (
        labels.filter((F.col("quality") == 1) & ~held_out()).select("doc_id").distinct()
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labelled = docs.join(
        broadcast_if_small(high_quality_ids.withColumn("good", F.lit(True))),
        "doc_id",
        "left",
    )
    return _with_held_out(cross_entropy_difference(labelled, F.col("good")))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical document and the size of each document's exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return _with_held_out(score_toxicity(docs, model))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    return _with_held_out(identify_language(docs, recipe.train_language_model(docs)))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed 2,048-token training sequences."""
    return recipe.build_sequence_layout(read_table(spark, data_dir, "documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's capture details."""
    archive_dir = f"{create_scratch_dir(spark, 'crawl')}/archives"
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    captures = assemble_captures(read_records(spark, archive_dir, keep_payloads=False))
    page_id = get_metadata_field(PAGE_ID_FIELD).cast("bigint")
    resolved = resolve_revisits(captures, page_id).withColumnRenamed("label", "page_id")
    return resolved.drop("target_uri", "capture_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the weighted source mix."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, recipe.build_mix_config(docs))


def _with_held_out(results: DataFrame) -> DataFrame:
    return results.select("doc_id", held_out().alias("held_out"), *results.columns[1:])
