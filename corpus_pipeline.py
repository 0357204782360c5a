"""A training corpus from raw documents: quality, language, near duplicates, packing.

    spark-submit --py-files coverset.zip corpus_pipeline.py <folder with documents.parquet> <output>
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession

from coverset.llm.stages import (
    keep_good_quality, keep_known_languages, keep_one_of_each_group, pack_similar_documents,
)
from coverset.session import shared_dir
from coverset.sources.tables import read_table

STAGES = [
    ("quality rules", keep_good_quality),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("packing", pack_similar_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the documents of a folder.

    Each result is written as Parquet under the shared checkpoint folder and read again, so a later
    stage never repeats an earlier one, also when executors are lost.
    """
    folder = shared_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for i, (name, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"{i}-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
