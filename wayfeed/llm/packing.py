"""Pack tokenised documents into fixed-length training sequences.

Documents are tokenised once and split into full windows plus a remainder. Only the length histogram is collected
to the driver. The plan built from it (``packing_plan``) assigns a position to the n-th piece of each length, so the
only remaining work is to rank the pieces, which takes one shuffle.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from wayfeed.functions import alias_columns
from wayfeed.llm.arrays import concat_ranges
from wayfeed.llm.bpe import Encoder, Vocabulary
from wayfeed.llm.frames import Columns, id_column, map_slices, store, text_column
from wayfeed.llm.packing_plan import Slot, plan_slots
from wayfeed.llm.text import Texts
from wayfeed.operators.joins import materialize

ID_BYTES = 4


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 1024,
    eos_token_id: int = 0,
    max_padding: float = 0.01,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and ``offset`` in that sequence, contiguous from 0.

    A piece holds ``length`` of its document's ``doc_tokens``, beginning at ``start``, as little-endian 32-bit ``ids``.
    Each document ends with ``eos_token_id``. A remainder is split again only if its sequence's padding fraction would
    otherwise exceed ``max_padding``; a value of 1.0 disables this split.

    A null or empty text encodes to just ``eos_token_id``. Every row is packed, even with a null or duplicate id, and
    ties between pieces are broken by content. Empty input returns no pieces. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("The window must hold at least one token")
    rows = docs.select(
        id_column(doc_id).alias("doc_id"), text_column(text).alias("text")
    )
    pieces, histogram = _rank_by_length(
        store(_split_into_pieces(rows, vocabulary, window, eos_token_id)), window
    )
    slots = _build_slot_table(docs.sparkSession, plan_slots(histogram, max_padding))
    slot_expr = "filter(slots, slot -> rank >= slot.first_rank AND rank < slot.first_rank + slot.count)[0]"
    return (
        pieces.join(broadcast(slots), "length")
        .select("*", *alias_columns(slot=slot_expr))
        .select(
            "*",
            *alias_columns(
                place="slot.first_place + (rank - slot.first_rank) * slot.stride"
            ),
        )
        .select(
            "*",
            *alias_columns(
                sequence_id=f"explode(sequence(place DIV {window}, (place + length - 1) DIV {window}))"
            ),
        )
        .select(
            "*", *alias_columns(skipped=f"greatest(sequence_id * {window} - place, 0)")
        )
        .select(
            "*",
            *alias_columns(
                taken=f"least((sequence_id + 1) * {window} - place, length) - skipped"
            ),
        )
        .select(
            "doc_id",
            *alias_columns(start="start + skipped", length="taken"),
            "doc_tokens",
            "sequence_id",
            *alias_columns(
                offset=f"(place + skipped) % {window}",
                ids=f"substring(ids, int(skipped) * {ID_BYTES} + 1, int(taken) * {ID_BYTES})",
            ),
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``ids``, plus ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces_expr = "array_sort(collect_list(struct(offset, doc_id, length, ids)))"
    ids_expr = (
        "aggregate(pieces.ids, binary(''), (so_far, piece) -> concat(so_far, piece))"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        *alias_columns(pieces=sorted_pieces_expr)
    )
    return sequences.select(
        "sequence_id",
        *alias_columns(doc_ids="pieces.doc_id", lengths="pieces.length", ids=ids_expr),
    )


def _split_into_pieces(
    rows: DataFrame, vocabulary: Vocabulary, window: int, eos_token_id: int
) -> DataFrame:
    encoder = Encoder(vocabulary)

    def encode_and_split(batch: pa.RecordBatch) -> Columns:
        ids, bounds = encoder(Texts.of(batch["text"]))
        ids = np.insert(ids, bounds[1:], eos_token_id)
        bounds = bounds + np.arange(len(bounds))
        token_counts = np.diff(bounds)
        piece_counts = -(-token_counts // window)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        starts = window * concat_ranges(0, piece_counts)
        piece_bounds = np.append(bounds[doc_indices] + starts, len(ids))
        piece_bytes = Texts(ids.astype("<u4").tobytes(), ID_BYTES * bounds).cut(
            ID_BYTES * piece_bounds
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": np.diff(piece_bounds),
            "doc_tokens": token_counts[doc_indices],
            "ids": piece_bytes,
        }

    return map_slices(
        rows,
        encode_and_split,
        "doc_id LONG, start LONG, length LONG, doc_tokens LONG, ids BINARY",
    )


def _rank_by_length(pieces: DataFrame, window: int) -> tuple[DataFrame, np.ndarray]:
    """Return the pieces with a zero-based ``rank`` within each length, and the length histogram.

    Lengths can be heavily skewed, so pieces are ranked per salt (``lane``) and offset by the counts of earlier salts.
    """
    num_salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.select(
        "*",
        *alias_columns(lane=f"pmod(xxhash64(doc_id, start, doc_tokens), {num_salts})"),
    )
    counts = pieces.groupBy("length", "lane").agg(*alias_columns(pieces="count(*)"))
    counts = materialize(
        counts.select(
            "*",
            *alias_columns(
                before="sum(pieces) OVER (PARTITION BY length ORDER BY lane) - pieces"
            ),
        )
    )
    histogram = np.zeros(window + 1, np.int64)
    for length, count in counts.df.groupBy("length").sum("pieces").collect():
        histogram[length] = count

    local_rank_expr = "row_number() OVER (PARTITION BY length, lane ORDER BY doc_id, start, doc_tokens, ids) - 1"
    numbered = pieces.select("*", *alias_columns(in_lane=local_rank_expr))
    ranked = numbered.join(
        counts.select("length", "lane", "before").broadcast_if_small(),
        ["length", "lane"],
    )
    return ranked.select("*", *alias_columns(rank="before + in_lane")), histogram


def _build_slot_table(spark: SparkSession, slots: list[Slot]) -> DataFrame:
    """Build a lookup table of slots by length. Its size is bounded by the window, regardless of corpus size."""
    slots_by_length = defaultdict(list)
    for slot in slots:
        slots_by_length[slot.length].append(slot._asdict())
    slot_type = pa.struct([(name, pa.int64()) for name in Slot._fields])
    schema = pa.schema({"length": pa.int64(), "slots": pa.list_(slot_type)})
    return spark.createDataFrame(
        pa.table(
            {"length": list(slots_by_length), "slots": list(slots_by_length.values())},
            schema,
        )
    )
