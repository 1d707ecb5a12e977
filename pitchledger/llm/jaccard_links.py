"""Exact verification of the candidates of a Jaccard similarity join.

Candidates are partitioned into blocks of bounded size. Two sets that share a group are compared in exactly one tile
(a pair of blocks), however many repetitions found them. Pairs are never materialized as rows: each tile emits match
counts and a spanning forest.

A large group of near-duplicates spans many blocks, so its tile count would grow quadratically. To avoid this, each
such block first computes a centroid: the shingles present in a majority of its sets. Random subsets of one group
tend to produce the same centroid. The core consists of the sets so close to the centroid that any two are guaranteed
to match. Match counts within a core follow from its size, so only sets outside the core are compared against it.

Pages built from the same template are also similar enough to share buckets, but do not match. Prefix filtering
handles these: a set can lack at most a fraction 1 - threshold of a matching set's shingles, so it must contain at
least one shingle from any larger subset. A page with that many rare shingles is therefore removed from its large
group and compared only with sets that contain one of its rarest shingles. No matches are lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from pitchledger.distributed.batches import map_group_batches, find_run_starts
from pitchledger.distributed.components import union_edges
from pitchledger.distributed.skew import skew_join
from pitchledger.functions.expressions import named_columns, union_by_name, with_columns
from pitchledger.llm.documents import (
    DOC_KEY,
    CheckpointStore,
    pack_with_key,
    bitmap_join_distinct,
)
from pitchledger.llm.hashing import window_hashes, word_hashes

_NO_CORE_ID = 0
# Set counts above which a group is considered large and a shingle is considered common within a block, respectively.
_LARGE_GROUP_SETS = 32
_RARE_SHINGLE_MAX_SETS = 8
_SHINGLES_PER_BLOCK = 1_000_000
_COLUMNS_PER_CHUNK = 2_048
_TEXTS_PER_BATCH = 500


def shingle_set(text: str, words: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's shingles."""
    hashes = word_hashes(text.lower().encode().split())
    shingles = np.sort(window_hashes(hashes, min(words, len(hashes))))
    return shingles[find_run_starts(shingles)]


def find_core(sets: list[np.ndarray], threshold: float) -> tuple[int, np.ndarray]:
    """Return a positive ID for the centroid of ``sets`` and a mask of the sets in its core.

    The intersection of two sets is at least the centroid minus the shingles either is missing, and their union is at
    most the centroid plus the shingles either adds. They therefore meet the threshold if each would meet it with its
    own differences counted twice.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    shingles, inverse, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    in_centroid = 2 * frequencies > len(sets)
    centroid = shingles[in_centroid]
    num_shared = np.add.reduceat(in_centroid[inverse], np.cumsum(sizes) - sizes)
    num_missing = len(centroid) - num_shared
    num_added = sizes - num_shared
    in_core = (len(centroid) - 2 * num_missing) / (
        len(centroid) + 2 * num_added
    ) >= threshold
    return xxh3_64_intdigest(centroid, seed=1) >> 1 | 1, in_core


@dataclass(frozen=True)
class CandidateVerifier:
    """Verifies candidates on their full shingle sets, comparing two blocks of about ``block_sets`` sets at a time.

    With ``classes_only``, a core also includes any set that matches one of its members. The connected components
    are unchanged, but match counts are overestimated.
    """

    threshold: float
    shingle_words: int
    block_sets: int
    classes_only: bool

    def links(
        self,
        docs: DataFrame,
        groups: DataFrame,
        sets: DataFrame,
        checkpoints: CheckpointStore,
    ) -> DataFrame:
        """Return ``src`` to ``dst`` edges that connect matching sets. Summing ``links`` over a set's outgoing edges
        gives the number of documents it matches in other sets.
        """
        stored = pack_with_key(docs).select(*DOC_KEY, "row.text")
        groups = self._without_templates(stored, groups, sets, checkpoints)
        home_groups = _assign_home_groups(groups, sets)
        blocks, metrics = checkpoints.keep_and_measure(
            self._in_blocks(home_groups), crowded="any(blocks > 1)"
        )
        if metrics["crowded"]:
            multi_block_sets = bitmap_join_distinct(
                stored, blocks.where("blocks > 1")
            ).select(*home_groups.columns, "block", "text")
            schema = home_groups.schema.toNullable().toDDL()
            with_cores = checkpoints.keep(
                map_group_batches(
                    multi_block_sets,
                    "block",
                    self._find_cores,
                    schema,
                    _TEXTS_PER_BATCH,
                )
            )
            blocks = blocks.where("blocks = 1").unionByName(
                checkpoints.keep(self._in_blocks(with_cores))
            )

        tile_assignments = bitmap_join_distinct(
            stored, checkpoints.keep(_seats(groups, blocks))
        )
        tile_members = tile_assignments.selectExpr(
            "set_id", "copies", "block", "text", "inline(tiles)"
        )
        tile_edges = map_group_batches(
            tile_members,
            "tile",
            self._link_tiles,
            "src long, dst long, links long",
            _TEXTS_PER_BATCH,
        )
        core_edges = blocks.where(f"core != {_NO_CORE_ID}").selectExpr(
            "set_id", "hub", "home_copies - copies"
        )
        return checkpoints.keep(tile_edges).union(core_edges)

    def _without_templates(
        self,
        stored: DataFrame,
        groups: DataFrame,
        sets: DataFrame,
        checkpoints: CheckpointStore,
    ) -> DataFrame:
        """Apply prefix filtering: move eligible sets out of large groups and regroup them by their rarest shingles."""
        large_groups, num_large_groups = checkpoints.keep_and_count(
            groups.groupBy("group").count().where(f"count > {_LARGE_GROUP_SETS}")
        )
        if not num_large_groups:
            return groups
        blocks = checkpoints.keep(
            self._in_blocks(
                _assign_home_groups(
                    groups.join(large_groups, "group", "left_semi"), sets
                )
            )
        )
        members = bitmap_join_distinct(stored, blocks).select("set_id", "block", "text")
        postings = map_group_batches(
            members,
            "block",
            self._survey,
            "shingle long, set_id long, spare long",
            _TEXTS_PER_BATCH,
        )
        postings, metrics = checkpoints.keep_and_measure(
            postings, hopeful="any(spare >= 0)"
        )
        if not metrics["hopeful"]:
            return groups

        # Derive the group ID from its members, so shingles shared by the same sets map to one group.
        shingle_aggs = named_columns(
            holders="count(*)",
            common="any(set_id IS NULL)",
            group="bit_xor(set_id)",
            leader="min(set_id)",
        )
        repeated_shingles = (
            postings.groupBy("shingle").agg(*shingle_aggs).where("holders > 1")
        )
        shared_postings = with_columns(
            skew_join(
                postings.where("set_id IS NOT NULL"), repeated_shingles, ["shingle"]
            ),
            selected="row_number() OVER (PARTITION BY set_id ORDER BY common DESC, holders DESC, shingle) > spare",
            stays="count_if(common) OVER (PARTITION BY set_id) > spare",
        )
        shared_postings = checkpoints.keep(shared_postings)
        sets_to_regroup = (
            postings.where("spare >= 0")
            .select("set_id")
            .subtract(shared_postings.where("stays").select("set_id"))
        )
        regrouped = [
            groups.join(large_groups, "group", "left_anti"),
            groups.join(large_groups, "group", "left_semi").join(
                sets_to_regroup, "set_id", "left_anti"
            ),
            skew_join(
                shared_postings,
                shared_postings.where("selected AND NOT stays")
                .select("group")
                .distinct(),
                ["group"],
            ),
        ]
        return checkpoints.keep(
            union_by_name(df.select(*groups.columns) for df in regrouped).distinct()
        )

    def _survey(self, batch: pa.Table) -> dict:
        """Build an inverted index of each block's shingles.

        Common shingles get one row with a null ``set_id``. Rare shingles get one row per set, where ``spare`` is the
        set's number of rare shingles minus the required prefix length.
        """
        set_ids, tables = batch["set_id"].to_numpy(), []
        for rows, sets in self._sets_by(batch, "block"):
            sizes = np.array([len(shingles) for shingles in sets])
            all_shingles = np.concatenate(sets).view(np.int64)
            shingles, inverse, frequencies = np.unique(
                all_shingles, return_inverse=True, return_counts=True
            )
            is_rare = frequencies[inverse] <= _RARE_SHINGLE_MAX_SETS
            set_indices = np.repeat(np.arange(len(sets)), sizes)[is_rare]
            prefix_lengths = np.ceil((1 - self.threshold) * sizes).astype(int) + 1
            surplus = np.bincount(set_indices, minlength=len(sets)) - prefix_lengths
            rare_postings = {
                "shingle": all_shingles[is_rare],
                "set_id": set_ids[rows[set_indices]],
                "spare": surplus[set_indices],
            }
            tables += [
                pa.table(rare_postings),
                pa.table({"shingle": shingles[frequencies > _RARE_SHINGLE_MAX_SETS]}),
            ]
        postings = pa.concat_tables(tables, promote_options="default")
        return dict(zip(postings.column_names, postings.columns))

    def _in_blocks(self, home_groups: DataFrame) -> DataFrame:
        """Hash-partition the sets of each ``home`` group into as many ``blocks`` as their total size requires."""
        load_expr = f"sum(greatest(size, {_SHINGLES_PER_BLOCK // self.block_sets})) / {_SHINGLES_PER_BLOCK}"
        totals = home_groups.groupBy("home").agg(
            *named_columns(
                blocks=f"ceil({load_expr})",
                home_copies="sum(copies)",
                hub="min(set_id)",
            )
        )
        return with_columns(
            skew_join(home_groups, totals, ["home"]),
            block="xxhash64(home, pmod(set_id, blocks))",
        )

    def _find_cores(self, batch: pa.Table) -> dict:
        """Return the sets with their ``core`` ID and without their text. Core members use that ID as their ``home``."""
        core_ids = np.full(len(batch), _NO_CORE_ID)
        for rows, sets in self._sets_by(batch, "block"):
            core_id, in_core = find_core(sets, self.threshold)
            if self.classes_only:
                in_core[
                    self._linked_pairs(
                        sets, np.flatnonzero(~in_core), np.flatnonzero(in_core)
                    )[0]
                ] = True
            core_ids[rows[in_core]] = core_id
        home_ids = np.where(core_ids == _NO_CORE_ID, batch["home"].to_numpy(), core_ids)
        return {
            name: batch[name] for name in ("set_id", "copies", "size", *DOC_KEY)
        } | {"home": home_ids, "core": core_ids}

    def _link_tiles(self, batch: pa.Table) -> dict:
        """For each set with matches in its tile, return the matched document count and an edge to its component root."""
        set_ids, copies, blocks, is_diagonal = (
            batch[name].to_numpy() for name in ("set_id", "copies", "block", "within")
        )
        match_counts = np.zeros_like(set_ids)
        root_ids = set_ids.copy()
        for rows, sets in self._sets_by(batch, "tile"):
            left = np.flatnonzero(blocks[rows] == blocks[rows[0]])
            right = (
                left
                if is_diagonal[rows[0]]
                else np.flatnonzero(blocks[rows] != blocks[rows[0]])
            )
            src, dst = self._linked_pairs(sets, left, right)
            np.add.at(match_counts, rows[src], copies[rows[dst]])
            if not is_diagonal[rows[0]]:
                np.add.at(match_counts, rows[dst], copies[rows[src]])
            root_ids[rows] = set_ids[rows[union_edges(np.arange(len(rows)), src, dst)]]
        return {
            "src": set_ids[match_counts > 0],
            "dst": root_ids[match_counts > 0],
            "links": match_counts[match_counts > 0],
        }

    def _sets_by(
        self, lot: pa.Table, key: str
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Yield the row indices and shingle sets for each run of consecutive rows with the same ``key``."""
        text = lot["text"]
        for rows in np.split(
            np.arange(len(lot)), find_run_starts(lot[key].to_numpy())[1:]
        ):
            yield rows, [
                shingle_set(text[row].as_py(), self.shingle_words)
                for row in rows.tolist()
            ]

    def _linked_pairs(
        self, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the set indices of all ``left`` and ``right`` pairs that meet the threshold, excluding self-pairs."""
        sizes = np.array([len(shingles) for shingles in sets])
        intersections = _intersection_sizes(sets, left, right)
        similarity = intersections / (sizes[left, None] + sizes[right] - intersections)
        i, j = np.nonzero((similarity >= self.threshold) & (left[:, None] != right))
        return left[i], right[j]


def _assign_home_groups(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each candidate set with a representative document key and the smallest leader of its groups as ``home``."""
    home_groups = (
        groups.groupBy("set_id")
        .agg(*named_columns(home="min(leader)"))
        .join(sets, "set_id")
    )
    return home_groups.select(
        "set_id",
        "copies",
        "size",
        "first.*",
        "home",
        *named_columns(core=f"{_NO_CORE_ID}L"),
    )


def _seats(groups: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return a representative document for each set to compare, with its ``block`` and assigned ``tiles``."""
    members = groups.join(blocks, "set_id").select("group", "set_id", "core", "block")
    group_blocks = members.groupBy("group").agg(
        *named_columns(present="collect_set(struct(core, block))")
    )
    unverified_blocks_expr = (
        f"filter(present, other -> own = {_NO_CORE_ID} OR other.core != own).block"
    )
    by_core_expr = f"inline(transform(array_distinct(present.core), own -> struct(own, {unverified_blocks_expr}))) AS (core, others)"
    comparisons = skew_join(
        members,
        group_blocks.selectExpr("group", by_core_expr).where("size(others) > 0"),
        ["group", "core"],
    )
    comparisons = comparisons.groupBy("set_id").agg(
        *named_columns(others="array_distinct(flatten(collect_list(others)))")
    )
    tile_expr = "struct(xxhash64(least(block, other), greatest(block, other)) AS tile, block = other AS within)"
    tiles = named_columns(tiles=f"transform(others, other -> {tile_expr})")
    return blocks.join(comparisons, "set_id").select(
        "set_id", "copies", *DOC_KEY, "block", *tiles
    )


def _intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes for pairs of distinct sets by multiplying incidence matrices of the repeated shingles."""
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    shingle_ids = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    is_repeated = np.bincount(shingle_ids) > 1
    chunk_ids, column_indices = np.divmod(
        (np.cumsum(is_repeated) - 1)[shingle_ids[is_repeated[shingle_ids]]],
        _COLUMNS_PER_CHUNK,
    )
    set_indices = set_indices[is_repeated[shingle_ids]]
    intersections = np.zeros((len(left), len(right)))
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        incidence = np.zeros((len(sets), _COLUMNS_PER_CHUNK), np.float32)
        incidence[
            set_indices[chunk_ids == chunk_id], column_indices[chunk_ids == chunk_id]
        ] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections
