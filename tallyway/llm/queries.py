"""Jobs that run the text operators on an input directory, using the corpus build settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    xxhash64,
)

from tallyway.llm import (
    chat,
    decontamination,
    exact_dedup,
    extraction,
    language,
    licenses,
    mixing,
    near_dedup,
    sharding,
    toxicity,
)
from tallyway.llm.rows import text_or_empty
from tallyway.workspace import materialize

LANGUAGE_FOLD = (2, 4)
TOXICITY_FOLD = (1, 3)
SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``num_folds`` is ``fold``. Used to select the holdout set."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document and its spans, training on three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_FOLD)
    predictions = language.LanguageTagger.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot across eight shards, and its shard after adding a ninth."""
    content = text_or_empty().cast("binary")
    size = (octet_length(content).cast("long") + 1).alias("size")
    docs = read_table(spark, data_dir, "documents")
    manifest = docs.select(
        "doc_id", size, crc32(content).alias("text_crc32"), lit("key").alias("law")
    )
    rebalanced_shard = sharding.shard_for_key(
        col("doc_id"), sharding.build_uniform_tree(SHARDS + 1)
    )
    return sharding.assign_shards(
        manifest, sharding.build_uniform_tree(SHARDS)
    ).withColumn("grown_shard", rebalanced_shard)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most restrictive licence that each document names or quotes, and the spans of all its matches."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def build_corpus_mix(docs: DataFrame) -> mixing.SourceMix:
    return mixing.SourceMix(docs, mixing.cyclic_weights(SOURCE_WEIGHTS), MAX_REPEATS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a mix 1.5 times the corpus size, using each at most twice."""
    return build_corpus_mix(read_table(spark, data_dir, "documents")).decisions(
        MIX_SHARE
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its near-duplicate cluster (Jaccard >= 0.8 on four-word shingles)."""
    return near_dedup.find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_size=4
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and return a digest of the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation with turn markers, using the spans of its assistant messages as the loss mask."""
    return chat.format_chats(
        chat.turns_as_events(read_table(spark, data_dir, "conversations"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, using a model trained on the pages with semantic article markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extraction.Extractor.fit(extraction.label_by_markup(pages)).extract(
        pages
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def train_toxicity_tagger(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityTagger:
    """Train a tagger on at most ``toxicity.MAX_DOCS`` documents per label, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", toxicity.is_toxic().alias("toxic")
    )
    labels = labels.dropna().filter(~in_fold(*TOXICITY_FOLD))
    toxic, clean = (
        labels.filter(condition).orderBy(xxhash64("doc_id"))
        for condition in ("toxic", "NOT toxic")
    )
    sampled = toxic.limit(toxicity.MAX_DOCS).union(clean.limit(toxicity.MAX_DOCS))
    labelled = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
    )
    return toxicity.ToxicityTagger.fit(toxicity.label_spans(materialize(labelled)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, training on labels from two thirds of the documents."""
    scored = train_toxicity_tagger(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", in_fold(*TOXICITY_FOLD).alias("held_out"), "score", predicted, "spans"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical duplicate, ignoring whitespace: the longest text, then the smallest id."""
    docs = read_table(spark, data_dir, "documents")
    return exact_dedup.find_exact_duplicates(
        docs, normalize=exact_dedup.without_blanks, prefer=length
    )
