"""From raw documents to training tokens, in five stages.

Each stage takes what the one before it kept, as a stored table:
quality rules, one document of each group of similar ones, benchmark decontamination,
blanked secrets, and token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyframes.llm import benchmark_leaks, bpe, quality_rules, secrets, similar_sets, tables

STAGES = [
    ("quality_rules", quality_rules.keep_good),
    ("similar_documents", similar_sets.keep_one_of_each),
    ("benchmark_leaks", benchmark_leaks.drop_leaks),
    ("secrets", secrets.blank_secrets),
    ("tokens", bpe.add_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's result is written and read again."""
    docs = tables.read(spark, root, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, root), name)
    return docs
