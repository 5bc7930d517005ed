"""Build training shards from raw documents: filter toxicity, deduplicate, decontaminate, mix sources and shard.

Each stage takes a SparkSession, the output of the previous stage, and the input directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyway.llm import decontamination, near_dedup, queries, sharding
from tallyway.workspace import materialize_result, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.7. Null or empty text is treated as non-toxic."""
    return queries.train_toxicity_tagger(spark, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Documents are linked at a Jaccard similarity of 0.8 or more on five-word shingles. Documents with no words are kept.
    """
    return near_dedup.drop_near_duplicates(docs, shingle_size=5, similarity=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Documents with no words are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each zero to two times. Null is treated as its own source."""
    return queries.build_corpus_mix(docs).rows(queries.MIX_SHARE)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it. Copies of a document go to the same shard."""
    return sharding.assign_shards(docs, sharding.build_uniform_tree(queries.SHARDS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    After each write, the stage's input and intermediate tables are deleted. The ``documents`` table is preserved.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_output = materialize_result(stage, spark, docs, sf_dir)
        release(docs)
        docs = stage_output
    return docs
