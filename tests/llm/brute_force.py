"""Brute-force Python reference implementations of the exact operators."""

import itertools
import re
from collections import Counter

import xxhash

from tests.llm.corpus import split_words


def simhash(text: str | None) -> int:
    tokens = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [tokens[i : i + 4] for i in range(max(len(tokens) - 3, 1)) if tokens]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_groups(fingerprints: set[int], max_distance: int = 4) -> dict[int, int]:
    pairs = itertools.combinations(fingerprints, 2)
    edges = ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance)
    return connected_components(fingerprints, edges)


def ngrams(tokens: list[str], size: int) -> list[tuple[str, ...]]:
    return [tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)]


def quality_counts(text: str | None) -> tuple[int, ...]:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(doc_ngrams := ngrams(tokens, 8))
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(doc_ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def deduplicate_substrings(rows: list[tuple], ngram_size: int) -> list[list[str]]:
    """Return each row's words, excluding n-grams that also occur in a row with a smaller ID."""
    tokenized_docs = [
        (float("inf") if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_id_by_ngram = {}
    for doc_id, tokens in sorted(tokenized_docs, reverse=True):
        min_id_by_ngram.update(dict.fromkeys(ngrams(tokens, ngram_size), doc_id))
    deduplicated = []
    for doc_id, tokens in tokenized_docs:
        duplicate_starts = [
            i
            for i, ngram in enumerate(ngrams(tokens, ngram_size))
            if min_id_by_ngram[ngram] < doc_id
        ]
        duplicate_positions = {
            i + offset for i in duplicate_starts for offset in range(ngram_size)
        }
        deduplicated.append(
            [token for i, token in enumerate(tokens) if i not in duplicate_positions]
        )
    return deduplicated


def find_secret_spans(
    text: str | None, whole_match: bool = False
) -> list[tuple[str, int, int]]:
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""(?ia)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    access_key_pattern = "AKIA[A-Z0-9]+"
    hex_pattern = "[0-9a-f]+"
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", access_key_pattern, 0, 20),
        ("hex", hex_pattern, 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack lengths with the best-two-fit heuristic, filling one bin at a time."""
    unpacked, bins = sorted(lengths, reverse=True), []
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                unpacked.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        all_pairs = itertools.combinations(unpacked, 2)
        candidate_pairs = [
            pair for pair in all_pairs if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if len(current_bin) > 1 and candidate_pairs:
            unpacked.append(current_bin.pop())
            for length in max(candidate_pairs, key=lambda pair: (sum(pair), min(pair))):
                current_bin.append(length)
                unpacked.remove(length)
            unpacked.sort(reverse=True)
        bins.append(sorted(current_bin))
    return bins


def shingle_set(text: str | None, size: int) -> frozenset[tuple[str, ...]]:
    tokens = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(ngrams(tokens, min(size, len(tokens))) if tokens else ())


def jaccard_groups(rows: list[tuple], shingle_size: int) -> list[tuple]:
    """Return each row's ID, shingle count and the smallest ID in its connected component."""
    shingle_sets = [shingle_set(text, shingle_size) for _, text in rows]
    pairs = itertools.combinations(range(len(rows)), 2)
    edges = (
        (i, j)
        for i, j in pairs
        if (intersection_size := len(shingle_sets[i] & shingle_sets[j]))
        and 100 * intersection_size
        >= 80 * (len(shingle_sets[i]) + len(shingle_sets[j]) - intersection_size)
    )
    roots = connected_components(range(len(rows)), edges)
    min_id_by_root = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            min_id_by_root[roots[i]] = min(doc_id, min_id_by_root.get(roots[i], doc_id))
    return [
        (doc_id, len(shingle_sets[i]), min_id_by_root.get(roots[i]))
        for i, (doc_id, _) in enumerate(rows)
    ]
