"""Build near-duplicate candidate groups and partition groups of any size into bounded tasks."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from reqsift.llm.frames import Steps, map_groups
from reqsift.llm.words import counts_to_bounds, enumerate_groups, run_starts

# Target block size in bytes of text. Each member also adds a fixed overhead, which limits
# the number of short texts per block.
BLOCK_BYTES_SETTING = "spark.reqsift.llm.blockBytes"
DEFAULT_BLOCK_BYTES = 2 << 20
_BYTES_PER_MEMBER = 2048

# Approximate number of members replicated to every block of a group to connect its blocks.
_NUM_ANCHORS = 16

# Small groups are batched up to this many bytes of text. Cross-group edges are also valid.
_BYTES_PER_CALL = 8192
_BYTES_PER_SCREENING = 1 << 15

TILE_COLUMNS = ("group", "first_block", "second_block")


def build_candidate_groups(
    texts: DataFrame, postings: DataFrame, steps: Steps
) -> DataFrame:
    """Assign texts that share a key in the materialised ``postings`` to a common ``group``.

    Each key's group ID is its smallest tag, so the many keys of a near-duplicate cluster produce
    few groups. ``texts`` has ``id``, ``tag`` and ``text``. Identical texts are deduplicated into
    one member with their minimum ``id``, their count in ``copies`` and all their ``groups``.
    """
    key_groups = postings.groupBy("key").agg(
        F.min("tag").alias("group"), F.max("tag").alias("last")
    )
    key_groups = steps.save(key_groups.filter("group != last").drop("last"))
    tag_groups = postings.join(key_groups, "key").select("tag", "group").distinct()
    groups = steps.save(
        tag_groups.groupBy("tag").agg(sort_array(collect_list("group")).alias("groups"))
    )
    # Avoid a broadcast: groups grow with the corpus, and compressed size understates memory use.
    members = steps.save(
        texts.join(groups.hint("merge"), "tag")
        .groupBy("tag", "text", "groups")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("weight", octet_length("text").cast("long") + _BYTES_PER_MEMBER)
    )
    return members.withColumn("group", explode("groups"))


def build_all_tiles(members: DataFrame, steps: Steps) -> DataFrame:
    """Partition each group into blocks, with one tile per block pair, keyed by ``TILE_COLUMNS``.

    Members of the same ``block`` should be compared in the tile that pairs that block with itself.
    """
    sizes = steps.save(
        members.groupBy("group").agg(_count_blocks(members, F.sum("weight")).alias("n"))
    )
    return _assign_tiles(members.join(sizes, "group"), pmod("tag", "n"), col("n"))


def find_spanning_links(
    members: DataFrame,
    cluster_fn: Callable[[pa.Array], np.ndarray],
    steps: Steps,
    prefilter: Callable[[pa.Array, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Return edges between member IDs with the same connected components as all in-group edges.

    ``cluster_fn`` maps each text in a batch to the index of the first text in its component. It
    first runs on each block plus the group's anchors. In multi-block groups, members outside the
    largest component found so far are then compared with all other members. No connectivity is
    lost, and a large near-duplicate cluster costs its size times the number of members outside it.

    ``prefilter`` takes texts and their group IDs, and may mask out texts with no in-group edge.
    """

    def find_roots(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        texts, group_ids = batch["text"], enumerate_groups(np.diff(bounds))[0]
        root_idx = np.arange(len(texts))
        candidates = np.arange(len(texts))
        if prefilter:
            chunks = _slice_at_group_boundaries(texts, group_ids, _BYTES_PER_SCREENING)
            candidates = candidates[
                np.concatenate(
                    [prefilter(texts[chunk], group_ids[chunk]) for chunk in chunks]
                )
            ]
            texts, group_ids = texts.take(candidates), group_ids[candidates]
        for chunk in _slice_at_group_boundaries(texts, group_ids, _BYTES_PER_CALL):
            root_idx[candidates[chunk]] = candidates[chunk][cluster_fn(texts[chunk])]
        return batch.select(["group", "id"]).append_column(
            "root", batch["id"].take(root_idx)
        )

    id_type = members.schema["id"].dataType.simpleString()
    schema = f"group long, id {id_type}, root {id_type}"
    sizes = steps.save(
        members.groupBy("group").agg(
            _count_blocks(members, F.sum("weight")).alias("n"),
            F.count("*").alias("size"),
        )
    )
    is_anchor = pmod(xxhash64("tag"), "size") < _NUM_ANCHORS
    block_ids = when(is_anchor, _index_range(col("n"))).otherwise(
        array(pmod("tag", "n"))
    )
    blocks = members.join(sizes, "group").select(
        "group",
        "id",
        "text",
        is_anchor.alias("is_anchor"),
        explode(block_ids).alias("block"),
    )
    order_by = [desc("is_anchor"), "id"]
    edges = steps.save(
        map_groups(blocks, ["group", "block"], order_by, schema, find_roots)
    )
    multi_block_groups = sizes.filter("n > 1")
    if not multi_block_groups.isEmpty():
        tiles = _build_remaining_tiles(
            members, edges.join(multi_block_groups, "group", "left_semi"), steps
        )
        edges = edges.union(
            map_groups(
                tiles.select(*TILE_COLUMNS, "id", "text"),
                TILE_COLUMNS,
                [],
                schema,
                find_roots,
            )
        )
    return edges.select("id", "root")


def _slice_at_group_boundaries(
    texts: pa.Array, group_ids: np.ndarray, target_bytes: int
) -> list[slice]:
    """Split texts at group boundaries into slices of about ``target_bytes`` each."""
    starts = np.flatnonzero(run_starts(group_ids))
    offsets = counts_to_bounds(pc.binary_length(texts).to_numpy())[starts]
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*starts[run_starts(offsets // target_bytes)], len(texts)]
        )
    ]


def _build_remaining_tiles(
    members: DataFrame, edges: DataFrame, steps: Steps
) -> DataFrame:
    """Build tiles covering all member pairs except those within a group's largest component."""
    roots = edges.groupBy("group", "id").agg(F.min("root").alias("root"))
    members = steps.save(members.drop("groups").join(roots, ["group", "id"]))
    components = members.groupBy("group", "root").agg(F.sum("weight").alias("weight"))
    sizes = components.groupBy("group").agg(
        max_by("root", "weight").alias("core"),
        _count_blocks(members, F.max("weight")).alias("inside"),
        _count_blocks(members, F.sum("weight") - F.max("weight")).alias("outside"),
    )
    in_core = col("root") == col("core")
    n_core_blocks = col("inside")
    n_other_blocks = col("outside")
    return _assign_tiles(
        members.join(steps.save(sizes.filter(n_other_blocks > 0)), "group"),
        when(in_core, n_other_blocks + pmod("tag", n_core_blocks)).otherwise(
            pmod("tag", n_other_blocks)
        ),
        when(in_core, n_other_blocks).otherwise(n_other_blocks + n_core_blocks),
    )


def _assign_tiles(
    members: DataFrame, block_id: Column, n_paired_blocks: Column
) -> DataFrame:
    replicated = members.select(
        "*",
        block_id.alias("block"),
        explode(_index_range(n_paired_blocks)).alias("partner"),
    )
    return replicated.withColumns(
        {
            "first_block": least("block", "partner"),
            "second_block": greatest("block", "partner"),
        }
    )


def _count_blocks(members: DataFrame, weight: Column) -> Column:
    block_bytes = members.sparkSession.conf.get(
        BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)
    )
    return ceil(weight / int(block_bytes))


def _index_range(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)
