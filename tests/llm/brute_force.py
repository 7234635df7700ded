"""Brute-force Python reference implementations of the exact operators, for small test inputs."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.builders import consecutive_ranges


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def simhash(text: str | None, size: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        words[i : i + size] for i in range(max(1, len(words) - size + 1)) if words
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def close_groups(fingerprints: set[int], max_distance: int) -> dict[int, int]:
    """Map each fingerprint to the smallest in its connected component, by Hamming distance."""
    components = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += [
                    f for f in fingerprints if (f ^ node).bit_count() <= max_distance
                ]
    return components


def find_repeated_spans(rows: list[tuple], width: int) -> list[tuple]:
    """Return the ID, byte length, removed ranges and remaining bytes of each document."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        t[i : i + width] for _, t in texts for i in range(len(t) - width + 1)
    )
    results = []
    for doc_id, text in texts:
        starts = [
            i for i in range(len(text) - width + 1) if counts[text[i : i + width]] > 1
        ]
        removed = {
            i for a, b in consecutive_ranges(starts) for i in range(a, b + width - 1)
        }
        remaining = bytes(byte for i, byte in enumerate(text) if i not in removed)
        results.append((doc_id, len(text), consecutive_ranges(removed), remaining))
    return results


def plain_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def contamination(
    rows: list[tuple], items: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    """Return the ID, word count, matched ranges and benchmark item IDs of each document."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := plain_words(text):
            for i in range(max(1, len(words) - ngram_size + 1)):
                ngram_index[words[i : i + ngram_size]].add(item_id)
    results, lengths = [], set(map(len, ngram_index))
    for doc_id, text in rows:
        words, hits, ids = plain_words(text), set(), set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if words[i : i + length] in ngram_index:
                    hits.update(range(i, i + length))
                    ids |= ngram_index[words[i : i + length]]
        results.append(
            (
                doc_id,
                len(words),
                consecutive_ranges(hits),
                sorted(map(str, ids - {None})),
            )
        )
    return results


def top_k_dot_products(
    queries: list[tuple], vectors: list[tuple], k: int
) -> list[tuple]:
    """Return (query ID, rank, vector ID, score) for each query's top k, excluding self-matches."""
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


def pattern_spans(text: str | None, whole: bool = False) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) of each regex-detected secret, or of its full match if `whole`."""
    assign = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def alignments(docs: list[tuple], a_path: str, b_path: str) -> list[tuple]:
    """Compute alignment counts and group digests from the token pair covering each byte."""
    a_model = Tokenizer.from_file(a_path)
    b_model = SentencePieceProcessor(model_file=b_path)
    a_model.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    unprintable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(b): b for b in printable} | {
        chr(n): b for n, b in enumerate(unprintable, 256)
    }

    def decode_piece(piece: str) -> bytes:
        byte_match = re.fullmatch("<0x(..)>", piece)
        return (
            bytes.fromhex(byte_match[1])
            if byte_match
            else piece.replace("\u2581", " ").encode()
        )

    def tokenize(text: str | None) -> list[list[tuple[int, bytes]]]:
        if not text:
            return [[], []]
        a = a_model.encode(" " + text, add_special_tokens=False)
        seqs = [
            [
                (n, bytes(map(char_to_byte.get, piece)))
                for n, piece in zip(a.ids, a.tokens)
            ],
            [(n, decode_piece(b_model.id_to_piece(n))) for n in b_model.encode(text)],
        ]
        lossless = all(
            b"".join(piece for _, piece in seq) == f" {text}".encode() for seq in seqs
        )
        return seqs if lossless else [[], []]

    aligned = []
    for doc_id, text in docs:
        a, b = seqs = tokenize(text)
        byte_to_token = [
            [i for i, (_, piece) in enumerate(seq) for _ in piece] for seq in seqs
        ]
        links = [(a[i][0], b[j][0]) for i, j in set(zip(*byte_to_token))]
        end_offsets = [list(accumulate(len(piece) for _, piece in seq)) for seq in seqs]
        shared, id_groups = set(end_offsets[0]) & set(end_offsets[1]), []
        for seq, ends in zip(seqs, end_offsets):
            ids = "".join(
                f"{n}{' ' if end in shared else ','}" for (n, _), end in zip(seq, ends)
            )
            id_groups.append(ids.split())
        groups = ";".join(map("|".join, zip(*id_groups)))
        digest = groups and hashlib.sha256(groups.encode()).hexdigest()
        aligned.append(
            ((doc_id, len(a), len(b), len(shared), len(links)), links, digest)
        )
    counts = Counter(pair for _, links, _ in aligned for pair in set(links))
    maxima = Counter()
    for (a_id, _), count in counts.items():
        maxima[a_id] = max(maxima[a_id], count)
    return [
        (
            *stats,
            sum(counts[p] == maxima[p[0]] for p in links),
            sum(map(counts.get, links)),
            sha,
        )
        for stats, links, sha in aligned
    ]


def hashed_features(
    text: str | None, max_n: int = 2, num_buckets: int = 10_000
) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    ngrams = [
        words[i : i + n] for n in range(1, max_n + 1) for i in range(len(words) - n + 1)
    ]
    return [zlib.crc32(" ".join(ngram).encode()) % num_buckets for ngram in ngrams]


def importance_ranks(docs: list[tuple], target: list[str | None]) -> list[tuple]:
    corpus_counts = Counter(
        bucket for _, text in docs for bucket in hashed_features(text)
    )
    target_counts = Counter(
        bucket for text in target for bucket in hashed_features(text)
    )
    ratio = (corpus_counts.total() + 10_000) / (target_counts.total() + 10_000)
    rows = []
    log_ratios = {
        bucket: math.floor(
            1000 * math.log((target_counts[bucket] + 1) / (count + 1) * ratio)
        )
        for bucket, count in corpus_counts.items()
    }
    for doc_id, text in docs:
        feature_weights = [log_ratios[bucket] for bucket in hashed_features(text)]
        weight = sum(feature_weights) // len(feature_weights) if feature_weights else 0
        digest = hashlib.sha256(
            f"7:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        rows.append([doc_id, len(feature_weights), weight, weight + noise, None])
    eligible = [
        row for row, (_, text) in zip(rows, docs) if len(hashed_features(text, 1)) >= 20
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: 25 * len(eligible) // 100], 1):
        row[4] = rank
    return list(map(tuple, rows))


def text_quality_metrics(text: str | None) -> tuple:
    """Return five heuristic quality metrics and whether the text fails the heuristic filters."""
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n for i, gram in enumerate(trigrams) if counts[gram] > 1 for n in range(3)
    }
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    stats = (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return *stats, failed


class KneserNey:
    """Reference byte-level Kneser-Ney model, using the textbook recursion over n-gram counts."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(gram for text in texts for gram in self.ngrams(text))
        for n in range(order, 0, -1):
            freqs, discounts = Counter(counts.values()), []
            if all(freqs[k] for k in (1, 2, 3, 4)):
                base = freqs[1] / (freqs[1] + 2 * freqs[2])
                discounts = [
                    k - (k + 1) * base * freqs[k + 1] / freqs[k] for k in (1, 2, 3)
                ]
            self.discounts[n] = (
                discounts if discounts and min(discounts) > 0 else [0.5, 1.0, 1.5]
            )
            for gram, count in counts.items():
                self.followers[gram[:-1]][gram[-1]] = count
            counts = Counter(gram[1:] for gram in counts)

    def ngrams(self, text: str | None) -> list[bytes]:
        normalized = re.sub("[0-9]", "0", ascii_lower(text)).encode()
        padded = b"\xff" * (self.order - 1) + normalized + b"\xfe"
        return [padded[i : i + self.order] for i in range(len(normalized) + 1)]

    def probability(self, gram: bytes) -> float:
        if not gram:
            return 1 / 256
        backoff_prob = self.probability(gram[1:])
        counts = self.followers.get(gram[:-1])
        if not counts:
            return backoff_prob
        discounts = {
            byte: self.discounts[len(gram)][min(n, 3) - 1] for byte, n in counts.items()
        }
        discounted_count = counts.get(gram[-1], 0) - discounts.get(gram[-1], 0)
        return (discounted_count + sum(discounts.values()) * backoff_prob) / sum(
            counts.values()
        )

    def perplexity(self, text: str | None) -> float:
        counts = Counter(self.ngrams(text))
        log_likelihood = sum(
            n * math.log(self.probability(gram)) for gram, n in counts.items()
        )
        return math.exp(-log_likelihood / counts.total())
