"""Deficit round-robin (Shreedhar and Varghese, 1995) over any number of queues of fixed-size packets.

Each round fills one window. Every queue is credited its quantum, its share of the window's slots, and sends whole
packets on its turn. Unused credit, the deficit, carries over to the next round, so a low-weight queue accumulates
credit over many rounds to send one packet.

If each queue rounded independently, rounds would not align with window boundaries. The queues are therefore split
recursively by weight into a binary tree. At each internal node, or *fork*, one side rounds its cumulative credit to the
nearest packet and the other takes the remaining slots. A queue incurs its share of a half-packet rounding error at
each ancestor fork. Those shares halve towards the root, so its deficit stays below two packets regardless of the
number of queues. When one side is exhausted, the other takes over its slots.

The deficits at the start of a round can be computed from the round number. A task can therefore resume the schedule
at any round with the exact deficits, and needs only the ancestor forks of its own documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    shiftleft,
    sort_array,
    struct,
    when,
)

from tallydesk.operators.joins import join_skewed_lookup
from tallydesk.operators.ordering import (
    sort_into_blocks,
    with_preceding_aggregates,
    total,
)
from tallydesk.sources.folders import materialize

# Slightly over 0.5, so that exact halves round up despite floating-point error.
_HALF = 0.5 + 2.0**-20
_UNBOUNDED = 1 << 52


@dataclass(frozen=True)
class Forks:
    """Parallel arrays describing one ancestor fork per packet. The lighter side is scheduled first.

    Attributes:
        share: The lighter side's fraction of the fork's weight.
        light: The number of packets on the lighter side.
        heavy: The number of packets on the heavier side.
        is_light: Whether the packet is on the lighter side.
    """

    share: np.ndarray
    light: np.ndarray
    heavy: np.ndarray
    is_light: np.ndarray

    def sent_by_light(self, n_slots: np.ndarray) -> np.ndarray:
        """Return how many of the fork's first ``n_slots`` slots go to the lighter side."""
        return np.clip(
            (n_slots * self.share + _HALF).astype(np.int64),
            n_slots - self.heavy,
            self.light,
        )

    def sent_by_own(self, n_slots: np.ndarray) -> np.ndarray:
        light_slots = self.sent_by_light(n_slots)
        return np.where(self.is_light, light_slots, n_slots - light_slots)

    def slots_until(self, n_sent: np.ndarray) -> np.ndarray:
        """Return the number of fork slots needed for the packet's side to send ``n_sent`` packets."""
        required_credit = np.where(self.is_light, n_sent - _HALF, n_sent - 1 + _HALF)
        rate = np.where(
            self.is_light, np.maximum(self.share, 1 / _UNBOUNDED), 1 - self.share
        )
        sibling_packets = np.where(self.is_light, self.heavy, self.light)
        n_slots = np.clip(
            np.ceil(required_credit / rate), n_sent, n_sent + sibling_packets
        ).astype(np.int64)
        n_slots += self.sent_by_own(n_slots) < n_sent
        return n_slots - (self.sent_by_own(n_slots - 1) >= n_sent)


def with_forks(queues_df: DataFrame) -> DataFrame:
    """Add a ``forks`` column listing each queue's ancestor forks from the root down.

    Args:
        queues_df: One row per ``source``, with its number of ``packets``, a positive integer ``weight``, and a
            ``waits`` flag that defers the queue until all unflagged queues are empty.
    """
    sorted_df = sort_into_blocks(queues_df, ["waits"], ["weight", "source"])
    root_bit = (sorted_df.agg(F.sum("weight")).first()[0] or 0).bit_length()
    # Each queue's code is the last unit of its cumulative weight range. Two queues diverge at their highest differing bit.
    path_code = (
        col("_before")
        + col("weight")
        - 1
        + shiftleft(col("waits").cast("bigint"), root_bit)
    )
    cumulative_df = with_preceding_aggregates(
        sorted_df, ["waits"], _before=total(col("weight"))
    )
    encoded_df = materialize(
        cumulative_df.select(*queues_df.columns, path_code.alias("code"))
    )
    paths_df = encoded_df.withColumn(
        "bit", explode(sequence(lit(0), lit(root_bit)))
    ).withColumns(
        {"fork": expr("code >> (bit + 1)"), "side": expr("(code >> bit) & 1")}
    )

    weight = when((col("bit") == root_bit) & col("waits"), 0).otherwise(col("weight"))
    sides_df = paths_df.groupBy("bit", "fork", "side").agg(
        F.sum(weight).alias("weight"), F.sum("packets").alias("packets")
    )
    side_struct = struct("weight", "side", "packets")
    forks_df = sides_df.groupBy("bit", "fork").agg(
        F.min(side_struct).alias("light"), F.max(side_struct).alias("heavy")
    )
    fork_struct = struct(
        "bit",
        (col("light.weight") / (col("light.weight") + col("heavy.weight"))).alias(
            "share"
        ),
        col("light.packets").alias("light"),
        col("heavy.packets").alias("heavy"),
        (col("side") == col("light.side")).alias("is_light"),
    )
    forks_by_source = join_skewed_lookup(
        paths_df, forks_df.filter("light.side != heavy.side"), ["bit", "fork"]
    ).groupBy("source")
    ancestors_df = forks_by_source.agg(
        sort_array(collect_list(fork_struct), asc=False).alias("forks")
    )
    return encoded_df.join(ancestors_df, "source", "left").select(
        *queues_df.columns, coalesce("forks", array()).alias("forks")
    )


def assign_slots(
    forks: pa.ListArray,
    row_idx: np.ndarray,
    packet_idx: np.ndarray,
    slots_per_round: int,
) -> np.ndarray:
    """Return each packet's global slot index. ``row_idx`` selects its queue's ``forks``, as built by `with_forks`."""
    levels = _forks_by_depth(forks, row_idx)
    n_sent = packet_idx + 1
    for level in reversed(levels):
        n_sent = level.slots_until(n_sent)
    turn_start = sent_before = (n_sent - 1) // slots_per_round * slots_per_round
    sent_after = sent_before + slots_per_round
    for level in levels:
        sent_after = np.minimum(sent_after, level.light + level.heavy)
        fork_slots = sent_after - sent_before
        sent_before = level.sent_by_own(sent_before)
        sent_after = level.sent_by_own(sent_after)
        turn_start = turn_start + np.where(
            level.is_light, 0, fork_slots - (sent_after - sent_before)
        )
    return turn_start + packet_idx - sent_before


def _forks_by_depth(forks: pa.ListArray, row_idx: np.ndarray) -> list[Forks]:
    """Return the given rows' forks by depth, padding shorter paths with pass-through forks that grant every slot."""
    offsets = forks.offsets.to_numpy()
    flat_forks = forks.flatten()
    passthrough_fork = {
        "share": 0.0,
        "light": 0,
        "heavy": _UNBOUNDED,
        "is_light": False,
    }
    fields = [
        np.append(flat_forks.field(name).to_numpy(zero_copy_only=False), pad_value)
        for name, pad_value in passthrough_fork.items()
    ]
    starts = (offsets[:-1] - offsets[0])[row_idx]
    n_forks = np.diff(offsets)[row_idx]
    indices_by_depth = (
        np.where(depth < n_forks, starts + depth, -1)
        for depth in range(n_forks.max(initial=0))
    )
    return [
        Forks(*[field[indices] for field in fields]) for indices in indices_by_depth
    ]
