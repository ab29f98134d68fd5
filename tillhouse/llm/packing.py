"""Best-fit bin packing of token pieces into sequences, planned from a histogram of piece lengths.

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity. Best-fit
decreasing can therefore run on counts: its cost and plan size depend on the capacity rather than the
number of pieces, and the result matches packing the whole corpus one piece at a time. Each piece is
then assigned a slot by joining to the plan on its length and its rank within that length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    when,
)

from tillhouse.operators.sequences import number_rows
from tillhouse.sources.storage import materialise


class SlotRange(NamedTuple):
    """Equal-length pieces ranked ``first_rank`` to ``last_rank``, laid out identically in consecutive sequences."""

    length: int
    first_rank: int
    last_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing on a histogram of piece lengths. Ranks are 1-based and sequence IDs are 0-based.

    The plan size is bounded because each length splits or opens at most two runs of sequences, and
    a sequence holds at most ``sqrt(2 * capacity)`` distinct lengths.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    # Runs of consecutive sequences as (free space, first sequence ID, sequence count), least free space first.
    runs = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            free_space, first_sequence, num_sequences = runs.pop(
                bisect_left(runs, (length,))
            )
            per_sequence = min(free_space // length, count - num_placed)
            num_used = min(num_sequences, (count - num_placed) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    num_placed + 1,
                    num_placed + num_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            num_placed += num_used * per_sequence
            insort(runs, (free_space - per_sequence * length, first_sequence, num_used))
            if num_used < num_sequences:
                insort(
                    runs,
                    (free_space, first_sequence + num_used, num_sequences - num_used),
                )
    return plan


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` (consecutive from 0) and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    No sequence exceeds ``capacity``, and the pieces within a sequence are contiguous. Equal-length
    pieces are assigned slots in ``doc_id`` and ``piece`` order; duplicate rows each get their own
    slot. Raises ``ValueError`` if a length is null or outside the range 1 to ``capacity``.
    """
    materialised_df = materialise(
        pieces_df.select("doc_id", "piece", "length", struct("*").alias("row"))
    )
    # Group all invalid lengths under null, so at most capacity + 1 rows are collected to the driver.
    valid_length = when(col("length").between(1, capacity), col("length"))
    plan = plan_slots(
        dict(materialised_df.groupBy(valid_length).count().collect()), capacity
    )
    plan_columns = np.array(plan, np.int64).reshape(-1, len(SlotRange._fields)).T
    slots_df = pieces_df.sparkSession.createDataFrame(
        pa.table(dict(zip(SlotRange._fields, plan_columns)))
    )

    ranked_df = number_rows(materialised_df, ["length"], ["doc_id", "piece"], "rank")
    assigned_df = ranked_df.join(broadcast(slots_df), "length").filter(
        "rank BETWEEN first_rank AND last_rank"
    )
    sequence_id = expr("first_sequence + (rank - first_rank) DIV per_sequence")
    offset = expr("first_offset + (rank - first_rank) % per_sequence * length")
    row = col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned_df.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its total ``length``, concatenated ``ids`` and layout of ``pieces``."""
    return packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        sort_array(collect_list(struct("offset", "length", "doc_id", "piece"))).alias(
            "pieces"
        ),
    )
