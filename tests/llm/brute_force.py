"""Brute-force reference implementations of the corpus operators. ``docs`` maps document IDs to texts."""

import re
from collections import Counter, defaultdict

import numpy as np


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lines(text):
    return re.findall(r"[^\r\n]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def windows(tokens, width):
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def without_repeats(docs, tokenize, width, within_documents):
    """Return each document's tokens, excluding those covered by a previously seen n-gram."""
    seen, deduplicated = set(), {}
    for doc_id in sorted(docs):
        tokens, duplicate_indices = tokenize(docs[doc_id]), set()
        for start, ngram in enumerate(windows(tokens, width)):
            if ngram in seen:
                duplicate_indices.update(range(start, start + width))
            if within_documents:
                seen.add(ngram)
        seen.update(windows(tokens, width))
        deduplicated[doc_id] = [
            token for i, token in enumerate(tokens) if i not in duplicate_indices
        ]
    return deduplicated


def jaccard_components(docs, width=5, percent=75):
    """Return each document's distinct shingle count, component ID and degree in the Jaccard similarity graph."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in docs.items():
        tokens = words(lower_ascii(text))
        shingle_sets[doc_id] = (
            set(windows(tokens, min(width, len(tokens)))) if tokens else set()
        )
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    neighbours = {}
    for doc_id, shingles in shingle_sets.items():
        overlap_counts = Counter(
            other_id
            for shingle in shingles
            for other_id in inverted_index[shingle]
            if other_id != doc_id
        )
        neighbours[doc_id] = {
            other_id
            for other_id, n in overlap_counts.items()
            if 100 * n >= percent * (len(shingles) + len(shingle_sets[other_id]) - n)
        }
    return {
        doc_id: (len(shingle_sets[doc_id]), root, len(neighbours[doc_id]))
        for doc_id, root in components(neighbours).items()
    }


def components(neighbours):
    roots = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return roots


def overlaps(docs, items, width=13):
    """Return each document's word count, matched word count and matched item IDs."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    inverted_index, result = defaultdict(set), {}
    for item_id, text in items:
        for ngram in (
            windows(tokens, min(width, len(tokens)))
            if (tokens := tokenize(text))
            else ()
        ):
            inverted_index[ngram].add(item_id)
    ngram_lengths = set(map(len, inverted_index))
    for doc_id, text in docs.items():
        tokens, matched_indices, matched_item_ids = tokenize(text), set(), set()
        for length in ngram_lengths:
            for start, ngram in enumerate(windows(tokens, length)):
                if ngram in inverted_index:
                    matched_indices.update(range(start, start + length))
                    matched_item_ids |= inverted_index[ngram]
        result[doc_id] = (
            len(tokens),
            len(matched_indices),
            sorted(str(item) for item in matched_item_ids - {None}),
        )
    return result


def nearest(vectors, query_ids, k=10):
    """Return the IDs and Euclidean distances of each query's k nearest neighbours, excluding the query itself."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    result = {}
    for query_id in query_ids:
        distances = np.sqrt(
            np.square(matrix - np.array(vectors[query_id], np.float64)).sum(axis=1)
        )
        top_k_indices = [
            i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != query_id
        ][:k]
        result[query_id] = list(
            zip(ids[top_k_indices].tolist(), distances[top_k_indices].tolist())
        )
    return result
