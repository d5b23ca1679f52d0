"""Packing of tokenised documents into training sequences of several lengths."""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlog.llm.bpe import ByteLevelBpe, tokenizer_file
from termlog.llm.common import stored

PIECE = "id {kind}, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(docs: DataFrame, id_col: str, text_col: str, ranks_path: str | None, end_id: int, window: int) -> DataFrame:
    """Each document's ids and the end id, cut every `window` ids."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = ByteLevelBpe(ranks_path or tokenizer_file("byte_bpe_50k.tiktoken"))
        for batch in batches:
            row, start, length, crc, total = [], [], [], [], []
            for k, text in enumerate(batch.column(1)):
                ids = np.array([*encoding.encode(text.as_py() or ""), end_id], "<u4")
                for at in range(0, len(ids), window):
                    piece = ids[at : at + window]
                    row.append(k), start.append(at), length.append(len(piece))
                    crc.append(zlib.crc32(piece.tobytes())), total.append(len(ids))
            columns = [batch.column(0).take(pa.array(row, pa.int64()))]
            columns += [pa.array(c, pa.int64()) for c in (start, length, crc, total)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "length", "ids_crc32", "doc_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(of, PIECE.format(kind=rows.schema["id"].dataType.simpleString()))


def plan_sequences(counts: dict[int, int], tiers: tuple[int, ...]) -> list[tuple[int, int, list[tuple[int, int]]]]:
    """(context size, sequences, [(piece length, pieces per sequence)...]) for pieces counted by length.

    A piece belongs to the smallest tier it fits. Tiers are packed from the
    longest down, each from its own longest pieces; gaps take the longest shorter
    piece that fits. A sequence of a shorter tier stays there only if it is
    exactly full; otherwise it goes on filling up to the longest tier.
    """
    left, lengths, plan = dict(counts), sorted(counts), []
    while lengths:
        tier = next(t for t in tiers if lengths[-1] <= t)
        used: dict[int, int] = {}
        gap = tier
        while gap:
            at = bisect_right(lengths, gap) - 1
            while at >= 0 and used.get(lengths[at], 0) == left[lengths[at]]:
                at -= 1
            if at >= 0:
                length = lengths[at]
                times = min(gap // length, left[length] - used.get(length, 0))
                used[length] = used.get(length, 0) + times
                gap -= times * length
            elif tier < tiers[-1]:
                gap, tier = gap + tiers[-1] - tier, tiers[-1]
            else:
                break
        many = min(left[length] // times for length, times in used.items())
        for length, times in used.items():
            left[length] -= many * times
            if not left[length]:
                lengths.remove(length)
        plan.append((tier, many, list(used.items())))
    return plan


def pack_cell(pieces: pd.DataFrame, tiers: tuple[int, ...], step_size: int) -> pd.DataFrame:
    """Sequence, offset, context size and step group of the pieces of one cell."""
    pieces = pieces.sort_values(["length", "id", "start", "ids_crc32"], ignore_index=True)
    length = pieces["length"].to_numpy()
    known, first, count = np.unique(length, return_index=True, return_counts=True)
    unused = dict(zip(known.tolist(), first.tolist()))
    plan = plan_sequences(dict(zip(known.tolist(), count.tolist())), tiers)
    sequence, offset, context = (np.zeros(len(pieces), np.int64) for _ in range(3))
    made = 0
    for tier, many, parts in plan:
        at = 0
        for size, times in parts:
            rows = slice(unused[size], unused[size] + many * times)
            unused[size] = rows.stop
            sequence[rows] = made + np.repeat(np.arange(many), times)
            offset[rows] = at + np.tile(np.arange(times), many) * size
            context[rows] = tier
            at += times * size
        made += many
    # sequences made alike follow each other, so dealing them in turn gives every
    # step the same mix of context sizes and piece lengths
    steps = -(-made // step_size)
    return pieces.assign(sequence=sequence, offset=offset, context_size=context, step=sequence % steps)


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranks_path: str | None = None,
    end_id: int = 1,
    tiers: tuple[int, ...] = (256, 512, 1024, 2048),
    cell_pieces: int = 8192,
    step_size: int = 64,
) -> DataFrame:
    """One row per piece: id, start, length, ids_crc32, doc_tokens, sequence_id, offset, context_size, step_group.

    Documents are tokenised with the BPE ranks at `ranks_path` (by default
    `byte_bpe_50k.tiktoken` in the folder TOKENIZER_DIR), end with `end_id`, and
    are cut only at multiples of the longest tier. `ids_crc32` is the CRC-32 of a
    piece's ids as little-endian 32-bit numbers. Pieces are dealt by hash into
    cells of about `cell_pieces`, and each cell is packed by `plan_sequences`. A
    step group holds about `step_size` sequences of one cell with a like mix of
    context sizes.

    A null or empty text is one piece of the end id alone. Repeated rows and rows
    with a null id are packed each for itself. No rows give no rows.
    """
    pieces = stored(token_pieces(docs, id_col, text_col, ranks_path, end_id, tiers[-1]), "token-pieces")
    cells = max(1, -(-pieces.count() // cell_pieces))
    kind = pieces.schema["id"].dataType.simpleString()
    columns = PIECE.format(kind=kind) + ", cell long, sequence long, offset long, context_size long, step long"

    def pack(cell: pd.DataFrame) -> pd.DataFrame:
        return pack_cell(cell, tiers, step_size)

    packed = (
        pieces.withColumn("cell", F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(cells)))
        .groupBy("cell").applyInPandas(pack, columns)
    )
    unique = F.shiftleft("cell", 32)
    return packed.select(
        F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
        (unique + F.col("sequence")).alias("sequence_id"), "offset", "context_size",
        (unique + F.col("step")).alias("step_group"),
    )
