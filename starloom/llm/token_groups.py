"""Size-bounded groups of similar sets. Each group's token union is a token-group matrix column."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import Any, NamedTuple

import numpy as np

from starloom.llm.shingles import SimilarityConfig

# A group is full once it reaches either limit. Additional similar sets go into new groups.
MAX_GROUP_MEMBERS = 256
MAX_GROUP_TOKENS = 2**20
# Probing beyond the minimum prefix lets the matrix lookup require several hits instead of one.
EXTRA_PROBES = 7
EXTRA_PROBE_SPREAD = 4
# Sentinel component ID for members that are not known to share a connected component.
NO_CLUSTER = -1

_TOKEN_CHUNK_SIZE = 8192


class Member(NamedTuple):
    """A distinct set of `tokens` that occurs `copies` times. Similar sets share an `anchor`."""

    node: int
    copies: int
    anchor: int
    tokens: np.ndarray


class Group(NamedTuple):
    """Per-member `nodes`, `copies` and `sizes`, their union `tokens`, and a `holders` bitmap."""

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    holders: np.ndarray

    SCHEMA = (
        "group long, nodes array<long>, copies array<long>, sizes array<long>, "
        "tokens array<long>, holders binary"
    )

    @classmethod
    def of(cls, members: list[Member]) -> Group:
        nodes, copies, _, token_sets = zip(*members, strict=True)
        sizes = np.array([len(tokens) for tokens in token_sets])
        tokens, rows = np.unique(np.concatenate(token_sets), return_inverse=True)
        bitmap = np.zeros((len(tokens), (len(members) + 7) // 8), np.uint8)
        for member_idx, member_rows in enumerate(np.split(rows, sizes.cumsum()[:-1])):
            bitmap[member_rows, member_idx // 8] |= 0x80 >> member_idx % 8
        return cls(np.array(nodes), np.array(copies), sizes, tokens, bitmap)

    @classmethod
    def from_row(cls, row: Mapping[str, Any], prefix: str = "") -> Group:
        *columns, tokens, bitmap = (row[prefix + name] for name in cls._fields)
        return cls(
            *columns, tokens, np.frombuffer(bitmap, np.uint8).reshape(len(tokens), -1)
        )

    def to_row(self) -> dict[str, Any]:
        return {
            "group": self.nodes[0],
            **self._asdict(),
            "holders": self.holders.tobytes(),
        }

    def held_by(self, member_idx: int) -> np.ndarray:
        """Return a boolean mask of the `tokens` that the given member contains."""
        return (self.holders[:, member_idx // 8] & (0x80 >> member_idx % 8)) > 0

    def held(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the token-by-member incidence matrix for these token rows, in bounded chunks."""
        for start in range(0, len(rows), _TOKEN_CHUNK_SIZE):
            bits = self.holders[rows[start : start + _TOKEN_CHUNK_SIZE]]
            yield np.unpackbits(bits, axis=1, count=len(self.nodes))

    def could_link(self, rows: np.ndarray, similarity: SimilarityConfig) -> np.ndarray:
        """Return the indices of members that could match a set drawn only from these tokens."""
        overlaps = sum(block.sum(axis=0, dtype=np.int64) for block in self.held(rows))
        return np.flatnonzero(similarity.reaches(overlaps, self.sizes))


class GroupPart(NamedTuple):
    """A `group` restricted to tokens shared with others. `spreads` counts the groups per token."""

    group: Group
    spreads: np.ndarray

    SCHEMA = (
        f"{Group.SCHEMA}, spreads array<long>, probes array<int>, needed_hits long, "
        "widest_probe long, crowd long"
    )

    @classmethod
    def from_row(cls, row: Mapping[str, Any]) -> GroupPart:
        return cls(Group.from_row(row), row["spreads"])

    @classmethod
    def pooled(cls, parts: list[GroupPart]) -> GroupPart:
        groups = [part.group for part in parts]
        members = [
            Member(
                node,
                group.copies[member_idx],
                0,
                group.tokens[group.held_by(member_idx)],
            )
            for group in groups
            for member_idx, node in enumerate(group.nodes)
        ]
        sizes = np.concatenate([group.sizes for group in groups])
        _, first_indices = np.unique(
            np.concatenate([group.tokens for group in groups]), return_index=True
        )
        group_frequencies = np.concatenate([part.spreads for part in parts])[
            first_indices
        ]
        return cls(Group.of(members)._replace(sizes=sizes), group_frequencies)

    def only(self, members: np.ndarray) -> GroupPart:
        """Return a part containing only the selected members and their tokens."""
        *columns, tokens, _ = self.group
        blocks = self.group.held(np.arange(len(tokens)))
        bitmap = np.vstack([np.packbits(block[:, members], axis=1) for block in blocks])
        is_used = bitmap.any(axis=1)
        selected = (column[members] for column in columns)
        return GroupPart(
            Group(*selected, tokens[is_used], bitmap[is_used]), self.spreads[is_used]
        )

    def to_row(
        self, similarity: SimilarityConfig, component: int = NO_CLUSTER
    ) -> dict[str, Any]:
        """Serialize the part with `probes`, the number of members probing the matrix per token.

        This is prefix filtering: each member probes with more of its rarest tokens than a match can
        lack, so any group containing a match has at least `needed_hits` of them in its union.
        """
        rarest_first = np.argsort(self.spreads, kind="stable")
        probes = np.zeros(len(self.spreads), np.int32)
        needed_hits = []
        for member_idx, size in enumerate(self.group.sizes.tolist()):
            member_rows = rarest_first[self.group.held_by(member_idx)[rarest_first]]
            max_missing = similarity.spare(size) - (size - len(member_rows))
            frequencies = self.spreads[
                member_rows[max_missing : max_missing + 1 + EXTRA_PROBES]
            ]
            needed_hits.append(
                np.count_nonzero(frequencies <= EXTRA_PROBE_SPREAD * frequencies[0])
            )
            probes[member_rows[: max_missing + needed_hits[-1]]] += 1
        return {
            **self.group.to_row(),
            "spreads": self.spreads,
            "probes": probes,
            "needed_hits": min(needed_hits),
            "widest_probe": self.spreads[probes > 0].max(),
            "crowd": component,
        }


class Links(NamedTuple):
    """Matching pairs as member indices into `query` and `target`, with their Jaccard similarity."""

    query: Group
    target: Group
    in_query: np.ndarray
    in_target: np.ndarray
    jaccard: np.ndarray


def build_groups(
    members: Iterable[Member], max_members: int = MAX_GROUP_MEMBERS
) -> Iterator[Group]:
    """Batch sorted members into groups that share an anchor, skipping duplicates."""
    pending: list[Member] = []
    token_count = 0
    for member in members:
        if pending and member.node == pending[-1].node:
            continue
        is_full = len(pending) >= max_members or token_count >= MAX_GROUP_TOKENS
        if pending and (is_full or member.anchor != pending[0].anchor):
            yield Group.of(pending)
            pending, token_count = [], 0
        pending.append(member)
        token_count += len(member.tokens)
    if pending:
        yield Group.of(pending)


def extract_cross_group_part(
    group: Group,
    shared_tokens: np.ndarray,
    group_frequencies: np.ndarray,
    min_set_sizes: np.ndarray,
    similarity: SimilarityConfig,
) -> GroupPart | None:
    """Return the members that could match outside their group, restricted to `shared_tokens`.

    `min_set_sizes` gives a lower bound on the size of any set containing each token. A set that
    shares n of a member's tokens is therefore at least as large as their nth smallest bound.
    """
    rows = np.searchsorted(group.tokens, shared_tokens)
    projected = group._replace(tokens=shared_tokens, holders=group.holders[rows])

    def passes_size_filter(member_idx: int) -> bool:
        candidate_sizes = np.sort(min_set_sizes[projected.held_by(member_idx)])
        overlaps = np.arange(1, len(candidate_sizes) + 1)
        unions = group.sizes[member_idx] + np.maximum(candidate_sizes - overlaps, 0)
        return similarity.reaches(overlaps, unions).any()

    members = list(
        filter(passes_size_filter, group.could_link(rows, similarity).tolist())
    )
    return (
        GroupPart(projected, group_frequencies).only(np.array(members))
        if members
        else None
    )


def split_by_component(
    labelled_parts: Iterable[tuple[GroupPart, np.ndarray]],
) -> Iterator[tuple[GroupPart, int]]:
    """Regroup parts by their members' connected components, yielding (part, component ID) pairs.

    Members of a part's majority component stay together under that ID. The remaining members of
    consecutive parts with the same majority are merged to reduce the number of groups.
    """
    pending: list[GroupPart] = []
    pending_majority = NO_CLUSTER
    for part, components in labelled_parts:
        ids, counts = np.unique(components, return_counts=True)
        majority = (
            ids[counts.argmax()] if 2 * counts.max() >= len(components) else NO_CLUSTER
        )
        if majority == NO_CLUSTER or len(ids) == 1:
            yield part, majority
            continue
        yield part.only(components == majority), majority
        minority_part = part.only(components != majority)
        sizes = np.concatenate([p.group.sizes for p in (*pending, minority_part)])
        is_full = len(sizes) > MAX_GROUP_MEMBERS or sizes.sum() > MAX_GROUP_TOKENS
        if pending and (is_full or majority != pending_majority):
            yield GroupPart.pooled(pending), NO_CLUSTER
            pending = []
        pending.append(minority_part)
        pending_majority = majority
    if pending:
        yield GroupPart.pooled(pending), NO_CLUSTER


def find_links_within(group: Group, similarity: SimilarityConfig) -> Links:
    """Find matching pairs within a group, returning each pair once."""
    rows = np.arange(len(group.tokens))
    links = _compare_members(
        group, rows, np.arange(len(group.nodes)), group, rows, similarity
    )
    upper_triangle = links.in_query < links.in_target
    return Links(group, group, *(column[upper_triangle] for column in links[2:]))


def find_links_between(
    query: Group, target: Group, similarity: SimilarityConfig
) -> Links | None:
    """Find cross-group matches, pruning `query` members by overlap with `target`'s token union."""
    _, query_rows, target_rows = np.intersect1d(
        query.tokens, target.tokens, assume_unique=True, return_indices=True
    )
    candidates = query.could_link(query_rows, similarity)
    if not len(candidates):
        return None
    return _compare_members(
        query, query_rows, candidates, target, target_rows, similarity
    )


def summarize_links(links: Links) -> dict[str, np.ndarray]:
    """Reduce pairs to one row per linked `node`: `root` (lowest reachable node) and `n_links`."""
    nodes = np.concatenate([links.query.nodes, links.target.nodes])
    nodes, node_indices = np.unique(nodes, return_inverse=True)
    src = node_indices[links.in_query]
    dst = node_indices[len(links.query.nodes) + links.in_target]
    endpoints = np.concatenate([src, dst])
    neighbors = np.concatenate([dst, src])

    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, src, links.target.copies[links.in_target])
    np.add.at(n_links, dst, links.query.copies[links.in_query])
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, endpoints, roots[neighbors])
        roots = roots[roots]
    linked = n_links > 0
    return {
        "node": nodes[linked],
        "root": nodes[roots[linked]],
        "n_links": n_links[linked],
    }


def _compare_members(
    query: Group,
    query_rows: np.ndarray,
    members: np.ndarray,
    target: Group,
    target_rows: np.ndarray,
    similarity: SimilarityConfig,
) -> Links:
    """Match selected `query` members to `target` using exact overlaps from a 0/1 matrix product."""
    overlaps = np.zeros((len(members), len(target.nodes)), np.int64)
    for query_block, target_block in zip(
        query.held(query_rows), target.held(target_rows), strict=True
    ):
        product = query_block[:, members].T.astype(np.float32) @ target_block.astype(
            np.float32
        )
        overlaps += product.astype(np.int64)
    unions = query.sizes[members, None] + target.sizes - overlaps
    linked = np.nonzero(similarity.reaches(overlaps, unions))
    return Links(
        query, target, members[linked[0]], linked[1], overlaps[linked] / unions[linked]
    )
