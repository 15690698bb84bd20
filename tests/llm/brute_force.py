"""Brute-force reference implementations of the operators, shared across test modules."""

from collections import Counter
from itertools import groupby

import numpy as np
import xxhash

from tests.llm.corpora import sort_distinct_documents


def fingerprint(text):
    """Compute the unsigned SimHash of the text's three-word shingles."""
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def remove_duplicate_substrings(rows, min_length):
    """Deduplicate substrings and return a Counter of each row's (id, byte size, removed spans, retained bytes)."""
    seen, results = set(), {}
    for doc_id, text in sort_distinct_documents(rows):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            window = data[start : start + min_length]
            if window in seen:
                duplicate_mask[start : start + min_length] = True
            seen.add(window)
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results[doc_id, text] = (
            doc_id,
            len(data),
            tuple((run[0], run[-1] + 1) for run in runs),
            retained_bytes,
        )
    return Counter(results[row] for row in rows)
