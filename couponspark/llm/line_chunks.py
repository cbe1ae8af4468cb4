"""Removal of repeated groups of lines.

Lines are hashed, and a rolling hash over every two neighbouring lines says where
a chunk ends, so that chunks depend on their own lines only and fall alike in
every copy of a passage, wherever it stands. Chunks that the corpus holds more
than once are compared with their first occurrence, which stays. A passage too
short to hold a whole chunk, and the lines before the first and after the last
boundary of a longer one, are found by every two neighbouring lines in the same
way; inside a repeated chunk they need no comparison of their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType
from xxhash import xxh3_64_intdigest

from couponspark.llm.storage import corpus_table, slices, stored
from couponspark.llm.word_hashes import sequence_hashes

# Shorter passages, such as two one-word lines, recur by chance.
LEAST_CHARS = 30
# One in so many places between two lines ends a chunk.
CHUNK_LINES = 8
NEXT_LINE = re.compile(r"\n(?=[^\S\n]*\S)")
_REF = ["ref_id", "ref_hash"]
_KEY = ["coalesce(CAST(doc_id AS BIGINT), -1) AS ref_id", "xxhash64(text) AS ref_hash"]


def line_chunks(text: str) -> list[str]:
    """The lines of a text, blank ones with the line before them; joined by line feeds they give the text again."""
    lines = NEXT_LINE.split(text)
    if len(lines) > 1 and not lines[0].strip():
        lines[:2] = [f"{lines[0]}\n{lines[1]}"]
    return lines


def _stripped(text: str) -> list[str]:
    """The lines without the blank space around them, which doesn't count."""
    return [line.strip() for line in line_chunks(text)]


def chunk_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first line, number of lines, hash) of every two neighbouring lines and of every longer chunk."""
    hashes = np.array([xxh3_64_intdigest(line.encode("utf-8", "replace")) for line in lines], np.uint64)
    rolling = sequence_hashes(hashes, 2)
    cuts = np.r_[0, np.flatnonzero(rolling % np.uint64(CHUNK_LINES) == 0) + 1, len(lines)]
    long = np.flatnonzero(np.diff(cuts) > 2)
    starts, sizes = cuts[long], np.diff(cuts)[long]
    whole = [xxh3_64_intdigest(hashes[at : at + n].tobytes()) for at, n in zip(starts, sizes, strict=True)]
    return (
        np.r_[np.arange(len(rolling)), starts], np.r_[np.full(len(rolling), 2), sizes],
        np.r_[rolling, np.array(whole, np.uint64)].view(np.int64),
    )


def _hash_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for docs in slices(batches):
        found = [chunk_hashes(_stripped(text)) for text in docs["text"]]
        counts = [len(places) for places, _, _ in found]
        columns = (np.concatenate(c) for c in zip(*found, strict=True)) if found else ([], [], [])
        keys = {c: np.repeat(docs[c].to_numpy(), counts) for c in _REF}
        yield pd.DataFrame(keys | dict(zip(("place", "n_lines", "chunk_hash"), columns, strict=True)))


def _text_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["place", "n_lines", "chunk_hash", "first", "overlaps"]
    for docs in slices(batches):
        rows = []
        for ref_id, ref_hash, text, places in zip(docs["ref_id"], docs["ref_hash"], docs["text"], docs["places"], strict=True):
            lines = _stripped(text)
            inside = {k for p in places if p["n_lines"] > 2 and not p["first"] for k in range(p["place"], p["place"] + p["n_lines"] - 1)}
            for p in places:
                if p["first"] or p["n_lines"] > 2 or p["place"] not in inside:
                    rows.append((ref_id, ref_hash, *(p[c] for c in columns), "\n".join(lines[p["place"] : p["place"] + p["n_lines"]])))
        yield pd.DataFrame(rows, columns=[*_REF, *columns, "chunk"])


def without_lines(text: str, repeated: set[int]) -> tuple[str, int]:
    """The text without its repeated lines, and how many went; passages too short to tell from chance stay."""
    kept, n_removed = [], 0
    for again, run in groupby(enumerate(line_chunks(text)), lambda line: line[0] in repeated):
        lines = [line for _, line in run]
        if again and sum(map(len, lines)) >= LEAST_CHARS:
            n_removed += len(lines)
        else:
            kept += lines
    return "\n".join(kept), n_removed


def _without(text: pd.Series, repeated: pd.Series) -> pd.DataFrame:
    rows = zip(text, repeated, strict=True)
    return pd.DataFrame([without_lines(t, set(lines)) if lines is not None else (None, 0) for t, lines in rows], columns=["text", "n_removed"])


# Declared as not repeatable so that Spark runs it once per row, also where its result is filtered.
_cut_text = F.pandas_udf(_without, StructType().add("text", StringType()).add("n_removed", LongType())).asNondeterministic()


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Per document with repeated passages: ref_id, ref_hash and the places of the lines they cover."""
    texts = documents.where("text IS NOT NULL").selectExpr(*_KEY, "text")
    found = stored(texts.mapInPandas(_hash_batches, "ref_id bigint, ref_hash bigint, place int, n_lines int, chunk_hash bigint"), "line-chunks")
    place = F.struct(*_REF, "place")
    common = found.groupBy("chunk_hash", "n_lines").agg(F.min(place).alias("least"), F.max(place).alias("most")).where("least != most")
    # Stored first, so that Spark can split the rows of a very common chunk between tasks.
    common = stored(common.select("chunk_hash", "n_lines", "least"), "common-chunks")
    # In a run of equal lines the second pair shares a line with the first one, which stays whole.
    overlaps = (F.col("n_lines") == 2) & (F.struct(*_REF, (F.col("place") - 1).alias("place")) == F.col("least"))
    mark = F.struct("place", "n_lines", "chunk_hash", (place == F.col("least")).alias("first"), overlaps.alias("overlaps"))
    marked = found.join(common, ["chunk_hash", "n_lines"]).select(*_REF, mark.alias("p")).groupBy(*_REF).agg(F.collect_set("p").alias("places"))

    # The tables of repeated chunks grow with the corpus, so both joins with the texts are merge joins at every size.
    schema = "ref_id bigint, ref_hash bigint, place int, n_lines int, chunk_hash bigint, first boolean, overlaps boolean, chunk string"
    chunks = stored(texts.join(marked.hint("merge"), _REF).mapInPandas(_text_batches, schema), "repeated-chunks")
    kept = stored(chunks.where("first").select("chunk_hash", F.col("chunk").alias("first_chunk")).distinct(), "first-chunks")
    removed = chunks.where("NOT first").join(kept, "chunk_hash").where("chunk = first_chunk")
    removed = removed.select(*_REF, F.explode(F.expr("sequence(place + IF(overlaps, 1, 0), place + n_lines - 1)")).alias("line"))
    return stored(removed.groupBy(*_REF).agg(F.collect_set("line").alias("lines")), "repeated-lines")


def _with_cut_text(documents: DataFrame) -> DataFrame:
    """`documents` as a struct `doc`, beside `cut`: the remaining text (null: unchanged) and the number of lines removed."""
    rows = documents.select(F.struct(*documents.columns).alias("doc"), *map(F.expr, _KEY)).join(repeated_lines(documents).hint("merge"), _REF, "left")
    text = F.when(F.col("lines").isNotNull(), F.col("doc.text"))  # other texts need not leave the JVM
    return rows.select("doc", _cut_text(text, "lines").alias("cut"))


def remove_repeated_chunks(documents: DataFrame) -> DataFrame:
    """All rows and columns of `documents`, with repeated passages of two lines or more taken out of text.

    Adds n_removed, the number of lines removed, in place of any column of that name. The first occurrence
    of two neighbouring lines, by doc_id and place, is no reason to remove them; for every line that goes,
    an equal one stays before it. Blank lines count with the line before them. Passages of fewer than
    `LEAST_CHARS` characters stay. A null or empty text is returned as it is. Rows that repeat both doc_id
    and text are one document, whose lines do not count as copies of each other.
    """
    text = F.coalesce("cut.text", "doc.text")
    columns = [(text if c == "text" else F.col("doc").getField(c)).alias(c) for c in documents.columns if c != "n_removed"]
    return _with_cut_text(documents).select(*columns, F.col("cut.n_removed").alias("n_removed"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the groups of lines that an earlier one holds."""
    documents = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_chunks(documents).select("doc_id", "n_removed", "text", F.char_length("text").cast("long").alias("n_chars"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the documents without repeated groups of lines; one that held nothing else goes.

    Keeps the columns of `docs`; n_chars, where there is one, follows the text.
    """
    text, changed = F.coalesce("cut.text", "doc.text"), F.col("cut.n_removed") > 0
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.char_length(text)).otherwise(F.col("doc.n_chars")).cast(dict(docs.dtypes)["n_chars"])
    cleaned = _with_cut_text(docs).where(~changed | (text != ""))
    return cleaned.select(*(new.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns))
