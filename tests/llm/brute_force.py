"""Pure-Python reference implementations of the operators. Each takes a mapping of ID to text."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def find_exact_duplicates(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(doc_id)
    return {
        doc_id: (
            canonical_id,
            len(group),
            doc_id == canonical_id,
            hashlib.sha256(normalized.encode()).hexdigest(),
        )
        for normalized, group in groups.items()
        for canonical_id in [
            min(group, key=lambda doc_id: (-len(texts[doc_id] or ""), doc_id))
        ]
        for doc_id in group
    }


def shingles(text):
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_near_duplicates(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    labels = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
        ):
            low, high = sorted((labels[left_id], labels[right_id]))
            if low != high:
                labels = {
                    doc_id: low if label == high else label
                    for doc_id, label in labels.items()
                }
    return {
        doc_id: (len(shingle_sets[doc_id]), labels[doc_id], doc_id == labels[doc_id])
        for doc_id in texts
    }


def remove_repeated_substrings(texts, window=100):
    """Return the removed spans and remaining bytes for each document."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if data[offset : offset + window] in seen:
                removal_mask[offset : offset + window] = b"\1" * window
            seen.add(data[offset : offset + window])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        result[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return result


def unigram_scores(train_texts, texts):
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    return {
        doc_id: (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[token] + 0.5) / total) for token in tokens),
        )
        for doc_id, text in texts.items()
        for tokens in [[*split_words(text), None]]
    }
