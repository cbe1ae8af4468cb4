"""Cleans a document corpus and packs it into training sequences.

`STAGES` are applied in order to the `documents` table. Each stage's result is
written and read again, so the next one starts from stored data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from couponspark.llm.decontamination import drop_contaminated
from couponspark.llm.line_chunks import drop_repeated_lines
from couponspark.llm.near_duplicates import keep_one_per_group
from couponspark.llm.packing import pack_corpus
from couponspark.llm.storage import corpus_table, stored
from couponspark.llm.toxicity import drop_toxic

STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of all documents that the filtering stages leave."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
