"""Pack tokenised documents into training sequences of fixed capacity, with little padding.

Each document is split into full windows and a tail. Full windows become sequences directly and are
never shuffled. Tails are counted by length across the corpus, ``bin_slack`` turns that histogram
into a packing plan, and each tail is joined to the plan by its length and index within that length.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    substr,
    xxhash64,
)

from colophon.llm.batches import slice_batches
from colophon.llm.bin_slack import Placement, plan_windows
from colophon.llm.groups import store
from colophon.llm.token_ids import build_cached_tokenizer
from colophon.operators.skew import Lookup
from colophon.session import shuffle_partitions

CAPACITY = 1024
MAX_SLACK = 8

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    eos_id: int = 0,
    max_slack: int = MAX_SLACK,
) -> DataFrame:
    """Tokenise documents and pack their pieces into sequences of up to ``capacity`` tokens.

    Returns one row per piece: (doc_id, start, length, doc_tokens, ids, sequence_id, offset).

    Each text is encoded with the ``tokenizers`` file at ``tokenizer_path`` and terminated with
    ``eos_id``. Each of its ``doc_tokens`` token ids is in exactly one piece, which stores ``length``
    ids beginning at ``start`` as little-endian 32-bit integers. The pieces of a sequence are
    contiguous from ``offset`` 0. All sequences but one need at most ``max_slack`` padding tokens;
    set it to ``capacity`` to avoid splitting any document that fits in a sequence.

    Sequence ids are unique but not consecutive. The placement of equal-length tails depends on
    input order; the amount of padding does not. A null text is treated as empty and yields only the
    EOS token. Every row is packed regardless of its id, including duplicates. Other columns are
    ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    pieces = _tokenize_into_pieces(documents, tokenizer_json, capacity, eos_id)
    pieces = store(
        pieces.withColumn("serial", monotonically_increasing_id()), "token-pieces"
    )
    tails = pieces.filter(col("length") < capacity)
    plan = plan_windows(
        dict(tails.groupBy("length").count().collect()), capacity, max_slack
    )
    n_tail_windows = max(
        (placement.first_window + placement.n_pieces for placement in plan), default=0
    )
    full_windows = pieces.filter(col("length") == capacity).withColumns(
        {"sequence_id": col("serial") + n_tail_windows, "offset": lit(0).cast("long")}
    )
    return full_windows.drop("serial").unionByName(
        _apply_packing_plan(_index_tails(tails), plan)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Concatenate and pad packed pieces into rows of (sequence_id, n_tokens, offsets, ids)."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    token_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sorted_pieces["offset"].alias("offsets"),
        rpad(token_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
    )


def _tokenize_into_pieces(
    documents: DataFrame, tokenizer_json: str, capacity: int, eos_id: int
) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = build_cached_tokenizer(tokenizer_json)
        for batch in slice_batches(batches):
            ids, offsets = tokenizer.encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype("<u4")
            yield _split_into_pieces(
                batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity
            )

    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize, _PIECES_SCHEMA
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    start = (
        np.arange(len(doc_idx)) - (np.cumsum(n_pieces) - n_pieces)[doc_idx]
    ) * capacity
    length = np.minimum(doc_lengths[doc_idx] - start, capacity)
    byte_offsets = np.append(0, 4 * np.cumsum(length)).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_lengths[doc_idx],
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
    )


def _index_tails(tails: DataFrame) -> DataFrame:
    """Index the tails of each length from 0, salting so no task sorts an entire length group."""
    n_salts = shuffle_partitions(tails.sparkSession)
    salted = tails.withColumn("slice", pmod(xxhash64("serial"), lit(n_salts)))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    counts = salted.groupBy("length", "slice").count()
    offsets = counts.select(
        "length", "slice", (running_total - col("count")).alias("first")
    )
    rank_in_slice = row_number().over(
        Window.partitionBy("length", "slice").orderBy("serial")
    )
    joined = salted.join(offsets, ["length", "slice"])
    return joined.withColumn("number", col("first") + rank_in_slice - 1)


def _apply_packing_plan(tails: DataFrame, plan: list[Placement]) -> DataFrame:
    columns = np.array(plan, np.int64).reshape(-1, len(Placement._fields)).T
    table = pa.table(dict(zip(Placement._fields, columns, strict=True)))
    plan_df = tails.sparkSession.createDataFrame(table).withColumnRenamed(
        "piece_length", "length"
    )
    index_in_run = col("number") - col("first_piece")

    def to_byte_count(token_count_col: str) -> Column:
        return (4 * col(token_count_col)).cast("int")

    candidates = Lookup(plan_df, table.nbytes).join_onto(tails, "length")
    return candidates.filter(index_in_run.between(0, col("n_pieces") - 1)).select(
        "doc_id",
        (col("start") + col("skipped")).alias("start"),
        col("n_tokens").alias("length"),
        "doc_tokens",
        substr("ids", to_byte_count("skipped") + 1, to_byte_count("n_tokens")).alias(
            "ids"
        ),
        (col("first_window") + index_in_run).alias("sequence_id"),
        "offset",
    )
