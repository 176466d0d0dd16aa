"""Packing documents into few training sequences, cutting only those that are too long for one.

Pieces are dealt at random to pools of a bounded size, so every pool has the corpus's mix of
lengths. Several islands, each a task's group of its own, evolve packings of a pool (see
`bin_packing`), and between epochs a shuffle carries each island's best packing to the next one in a
ring. Only lengths take part; token ids move once, when the pieces meet their sequences.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)

from ratemill.llm.bin_packing import Island
from ratemill.llm.corpus import join_annotations, map_slices, select_texts
from ratemill.llm.ragged import (
    as_binary,
    as_lists,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from ratemill.llm.tokenizing import TextEncoder
from ratemill.operators.ranking import top_per_group
from ratemill.operators.skew import get_shuffle_partitions
from ratemill.sources.files import observe_aggregates
from ratemill.sources.scratch import materialize

_PACKINGS_SCHEMA = "pool long, island int, lengths array<int>, bins array<int>, n_bins int, slack double"


@dataclass(frozen=True)
class EvolutionConfig:
    """How hard to search. Each of a pool's `islands` breeds `children` in each of `epochs`."""

    pool_pieces: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 32
    seed: int = 0


def split_into_pieces(
    docs: DataFrame, encoder: TextEncoder, capacity: int
) -> DataFrame:
    """Encode every row and cut it into pieces of `capacity` ids, of which the first may be shorter.

    Returns `doc_id`, `piece` (from 0), `start` in the document, `length` and binary `ids`. A null
    or empty text is its end id alone. Every row counts, whatever its id, so a document that a mix
    repeats is packed as often. Other columns are ignored.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(
        select_texts(docs), partial(_encode_and_split, encoder, capacity), schema
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Give every row of `pieces` a `sequence_id` and its `offset` there, without gaps from 0.

    No pool takes more sequences than best fit by decreasing length would. Pieces of equal `length`
    are interchangeable. All other columns are carried along, except that the two results replace
    columns of their names. A length that is null or not from 1 to `capacity` is refused.
    """
    length = col("length").cast("int").alias("length")
    key = monotonically_increasing_id().alias("key")
    keyed, tally = observe_aggregates(
        pieces.select(struct("*").alias("row"), length, key),
        pieces="count(*)",
        fitting=f"count_if(length BETWEEN 1 AND {capacity})",
    )
    keyed = materialize(keyed, "pieces")
    if tally.get["fitting"] < tally.get["pieces"]:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    pools = max(round(tally.get["pieces"] / evolution.pool_pieces), 1)
    pooled = keyed.withColumn("pool", pmod(xxhash64("key"), lit(pools)))

    longest_first = [desc("length"), "key"]
    slot = row_number().over(Window.partitionBy("pool").orderBy(*longest_first)) - 1
    places = _find_best_packings(pooled, capacity, evolution).select(
        "pool", posexplode("bins").alias("slot", "bin")
    )
    filled = F.sum("length").over(
        Window.partitionBy("pool", "bin").orderBy(*longest_first)
    )
    layout = (
        pooled.select("key", "pool", "length", slot.alias("slot"))
        .join(places, ["pool", "slot"])
        .select(
            "key",
            (shiftleft("pool", 32) + col("bin")).alias("sequence_id"),
            (filled - col("length")).alias("offset"),
        )
    )
    placed = col("row")
    for name in ("sequence_id", "offset"):
        placed = placed.withField(name, col(name))
    joined = join_annotations(keyed, materialize(layout, "layout"), "key")
    return joined.select(placed.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: its `ids` end to end, and the `doc_ids` and `lengths` of its pieces."""
    in_order = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    ids = aggregate("pieces.ids", lit(b""), lambda so_far, more: concat(so_far, more))
    return (
        packed.groupBy("sequence_id")
        .agg(in_order.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _find_best_packings(
    pooled: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Each pool's best packing: `bins`, for the pool's lengths in descending order."""
    packings = (
        pooled.groupBy("pool")
        .agg(sort_array(collect_list("length"), asc=False).alias("lengths"))
        .withColumn("island", explode(sequence(lit(0), lit(evolution.islands - 1))))
    )
    for epoch in range(evolution.epochs):
        packings = (
            packings.repartition(get_shuffle_partitions(pooled), "pool", "island")
            .groupBy("pool", "island")
            .applyInArrow(_make_epoch_fn(epoch, capacity, evolution), _PACKINGS_SCHEMA)
        )
    return top_per_group(
        packings, ["pool"], [asc("n_bins"), asc("slack"), asc("bins")], 1
    )


def _make_epoch_fn(
    epoch: int, capacity: int, evolution: EvolutionConfig
) -> Callable[[pa.Table], pa.Table]:
    """One island's work in an epoch. It is seeded, so a task that is run again breeds the same."""

    def breed(residents: pa.Table) -> pa.Table:
        pool = residents["pool"][0].as_py()
        home = residents["island"][0].as_py()
        lengths = residents["lengths"][0].values.to_numpy()
        random = np.random.default_rng([evolution.seed, pool, home, epoch])
        island = Island(lengths, capacity, random)
        if epoch:
            arrived = [
                bins.values.to_numpy().astype(np.int64) for bins in residents["bins"]
            ]
            population = sorted(arrived, key=np.ndarray.tobytes)
        else:
            population = island.founders(evolution.population)
        staying = island.evolve(population, evolution.population, evolution.children)

        packings = [*staying, staying[0]]
        homes = [home] * len(staying) + [(home + 1) % evolution.islands]
        n_bins, slack = zip(*map(island.cost, packings))
        offsets = np.arange(len(packings) + 1) * len(lengths)
        columns = {
            "pool": pa.array([pool] * len(packings), pa.int64()),
            "island": pa.array(homes, pa.int32()),
            "lengths": as_lists(np.tile(lengths, len(packings)), offsets),
            "bins": as_lists(np.concatenate(packings).astype(np.int32), offsets),
            "n_bins": pa.array(n_bins, pa.int32()),
            "slack": pa.array(slack, pa.float64()),
        }
        return pa.table(columns)

    return breed


def _encode_and_split(
    encoder: TextEncoder, capacity: int, texts: pa.RecordBatch
) -> dict:
    ids, offsets = encoder.encode(texts["text"])
    sizes = np.diff(offsets)
    counts = -(-sizes // capacity)
    rows = offsets_to_row_indices(lengths_to_offsets(counts))
    piece = concat_ranges(np.zeros_like(counts), counts)
    stops = sizes[rows] - (counts[rows] - 1 - piece) * capacity
    starts = np.maximum(stops - capacity, 0)
    return {
        "doc_id": texts["doc_id"].take(rows),
        "piece": piece,
        "start": starts,
        "length": stops - starts,
        "ids": as_binary(ids, lengths_to_offsets(stops - starts)),
    }
