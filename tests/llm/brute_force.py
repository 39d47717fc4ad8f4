"""Brute-force reference implementations that share no code with the operators under test."""

import re
import struct
import zlib

from xxhash import xxh64_intdigest


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text: str | None, shingle_size: int = 3) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
    hashes = [
        xxh64_intdigest(" ".join(tokens[start : start + shingle_size]), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def hamming_components(fingerprints, max_distance: int) -> dict:
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return components(fingerprints, pairs)


def find_duplicate_spans(
    texts: list[bytes], min_length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by ``min_length``-byte substrings seen earlier in the corpus."""
    seen, spans = set(), []
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if (window := text[start : start + min_length]) in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(window)
        spans.append([match.span() for match in re.finditer(b"x+", duplicate_mask)])
    return spans


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    for start, stop in reversed(spans):
        text = text[:start] + text[stop:]
    return text


def top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    """Return (query, rank, candidate, inner product) rows for each query's top ``k`` candidates, excluding itself."""
    rows = []
    for query_id, query_vector in sorted(queries.items()):
        scores = {
            candidate_id: sum(a * b for a, b in zip(query_vector, vector))
            for candidate_id, vector in candidates.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id},
            key=lambda candidate_id, scores=scores: (
                -scores[candidate_id],
                candidate_id,
            ),
        )[:k]
        rows += [
            (query_id, rank, candidate_id, scores[candidate_id])
            for rank, candidate_id in enumerate(top_ids, 1)
        ]
    return rows


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def pieces(doc_id: int | None, ids: list[int], chunk_size: int) -> list[tuple]:
    """Split token ids into chunks and return (document id, chunk index, start, length, checksum) rows."""
    chunks = {
        start: ids[start : start + chunk_size]
        for start in range(0, len(ids), chunk_size)
    }
    return [
        (doc_id, start // chunk_size, start, len(chunk), zlib.crc32(id_bytes(chunk)))
        for start, chunk in chunks.items()
    ]
