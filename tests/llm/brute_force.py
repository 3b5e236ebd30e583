"""Plain Python reference implementations of the corpus operators. Input texts must be ordered by id."""

import math
import re
import string
from collections import Counter
from hashlib import sha256

from xxhash import xxh64_intdigest

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_duplicate_passages(texts: list[str | None], window_size: int) -> list[str]:
    seen, deduped_texts = set(), []
    for tokens in map(words, texts):
        removed_positions = set()
        for start in range(len(tokens) - window_size + 1):
            window = tuple(tokens[start : start + window_size])
            if window in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        deduped_texts.append(
            " ".join(
                word for i, word in enumerate(tokens) if i not in removed_positions
            )
        )
    return deduped_texts


def remove_repeated_bytes(
    texts: list[str | None], window_size: int
) -> list[tuple[bytes, int]]:
    """Remove repeated byte windows and return each text's remaining bytes and number of removed spans."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + window_size]
        for text in encoded
        for i in range(len(text) - window_size + 1)
    )
    results = []
    for text in encoded:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if counts[text[start : start + window_size]] > 1:
                removal_mask[start : start + window_size] = b"\x01" * window_size
        remaining = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append((remaining, len(re.findall(b"\x01+", removal_mask))))
    return results


def simhash(text: str | None) -> int:
    tokens = words(lower(text))
    shingles = (
        [tokens[i : i + 4] for i in range(max(len(tokens) - 3, 1))] if tokens else []
    )
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(fingerprints: list[int], max_distance: int) -> list[int]:
    """Link fingerprints by Hamming distance and label each with the smallest index in its component."""
    component_ids = [None] * len(fingerprints)
    for root in range(len(fingerprints)):
        frontier = [root] if component_ids[root] is None else []
        while frontier:
            current = fingerprints[frontier.pop()]
            for index, candidate in enumerate(fingerprints):
                if (
                    component_ids[index] is None
                    and (current ^ candidate).bit_count() <= max_distance
                ):
                    component_ids[index] = root
                    frontier.append(index)
    return component_ids


def compute_contamination(
    text: str | None, items: list[tuple[int, str | None]]
) -> tuple[int, list[int], list[str]]:
    """Return the word count, the matched word positions and the ids of the matching benchmark items."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        window_size = min(len(item), 13)
        windows = (
            {
                tuple(item[i : i + window_size])
                for i in range(len(item) - window_size + 1)
            }
            if item
            else set()
        )
        for start in range(len(tokens)):
            if tuple(tokens[start : start + window_size]) in windows:
                matched_positions.update(range(start, start + window_size))
                matched_ids.add(item_id)
    return (
        len(tokens),
        sorted(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def find_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char in string.digits]

    def is_valid_card(value: str) -> bool:
        terms = [
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        ]
        return 13 <= len(terms) <= 19 and sum(terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*fields: object) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def build_merkle_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[str]]]:
    """Return the Merkle root and each leaf's inclusion proof (sibling hashes, bottom up)."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)]
    root, proofs = build_merkle_tree([digest(*group) for group in groups], fan_out)
    return root, [
        group[:i] + group[i + 1 :] + proof
        for group, proof in zip(groups, proofs)
        for i in range(len(group))
    ]


def build_manifest_entries(rows: list[tuple], fan_out: int = 16) -> Counter:
    """Return a multiset of (id, leaf, subroot, root, siblings) for rows starting with an id and a source."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, leaf(*row))
    )
    groups = [[row for row in sorted_rows if row[1] == source] for source in sources]
    trees = [
        build_merkle_tree([leaf(*row) for row in group], fan_out) for group in groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], fan_out)
    return Counter(
        (row[0], leaf(*row), subroot, root, "".join(siblings + subroot_proof))
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, siblings in zip(group, proofs)
    )


def compute_ranking(docs: list[tuple], items: list[tuple], top: int = 10) -> set[tuple]:
    """Return (item id, rank, document id, score) for each item's top matches, given (id, text) rows."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))

    term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)
    n_docs = len(term_freqs)
    total_tokens = sum(counts.total() for _, counts in term_freqs)

    def score(query: set[str], counts: Counter) -> int:
        length_norm = 10 + 90 * counts.total() * n_docs // total_tokens
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query
        }
        return sum(
            w * (10**9 * counts[term] // (1000 * counts[term] + 8 * length_norm))
            for term, w in idf.items()
        )

    rows = set()
    for item_id in {item_id for item_id, _ in items}:
        query = {
            term
            for other_id, text in items
            if other_id == item_id
            for term in tokenize(text)
        }
        scored = sorted(
            (-score(query, counts), doc_id is None, doc_id or 0, doc_id)
            for doc_id, counts in term_freqs
        )
        rows |= {
            (item_id, rank, row[-1], -row[0])
            for rank, row in enumerate(scored[:top], start=1)
            if row[0]
        }
    return rows
