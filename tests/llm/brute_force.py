"""Brute-force reference implementations of the operators, for comparison on small inputs."""

import re
from collections import Counter
from itertools import combinations

import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rank(doc_id: int | None) -> int:
    return 2**63 - 1 if doc_id is None else doc_id


def find_connected_components(items: list, has_edge) -> list[int]:
    """Label each item with the smallest index in its connected component."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and has_edge(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def compute_quality_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    tokens = words(text)
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    covered = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def within_one_edit(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(longer) - len(shorter) > 1:
        return False
    i = next(
        (i for i, character in enumerate(shorter) if character != longer[i]),
        len(shorter),
    )
    return longer[i + 1 :] == shorter[i + (len(a) == len(b)) :]


def deduplicate_lines(
    texts: dict[int, str], is_similar=within_one_edit
) -> dict[int, str]:
    seen_by_len, result = {}, {}
    for doc_id, text in sorted(texts.items()):
        output_lines = []
        for line in text.split("\n"):
            candidates = (
                other
                for n in (-1, 0, 1)
                for other in seen_by_len.get(len(line) + n, ())
            )
            if not words(line) or not any(
                is_similar(line, other) for other in candidates
            ):
                output_lines.append(line)
            if words(line):
                seen_by_len.setdefault(len(line), set()).add(line)
        result[doc_id] = "\n".join(output_lines)
    return result


def find_secrets_by_pattern(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    assignment_regex = (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    )
    patterns = [("assign", assignment_regex, 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16)]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, regex, group, min_length in [*patterns, ("hex", "[0-9a-f]+", 0, 32)]
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def simhash(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [tokens[i : i + 4] for i in range(max(len(tokens) - 3, bool(tokens)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_repeated_spans(rows: list[tuple], n_words: int) -> list[list[tuple[int, int]]]:
    """Return each row's merged spans of text duplicated from an earlier document.

    Spans cover near-duplicate paragraphs and exact repeats of word n-grams.
    """
    ngrams, paragraphs, min_ranks = [], [], {}
    for row_idx, (doc_id, text) in enumerate(rows):
        matches = list(re.finditer(r"[^\x20\x09-\x0D]+", text or ""))
        tokens = [match[0] for match in matches]
        for i in range(len(matches) - n_words + 1):
            ngram = " ".join(tokens[i : i + n_words])
            min_ranks[ngram] = min(min_ranks.get(ngram, rank(doc_id)), rank(doc_id))
            ngrams.append(
                (row_idx, ngram, matches[i].start(), matches[i + n_words - 1].end())
            )
        for line in re.finditer("[^\n]+", text or ""):
            if len(line_tokens := words(line[0])) >= n_words:
                shingles = {
                    tuple(line_tokens[i : i + 5]) for i in range(len(line_tokens) - 4)
                }
                paragraphs.append((rank(doc_id), row_idx, line.span(), shingles))
    spans = [[] for _ in rows]
    for row_idx, ngram, start, end in ngrams:
        if min_ranks[ngram] < rank(rows[row_idx][0]):
            spans[row_idx].append((start, end))
    paragraphs.sort(key=lambda paragraph: paragraph[:3])
    roots = find_connected_components(
        paragraphs, lambda a, b: len(a[3] & b[3]) / len(a[3] | b[3]) >= 0.8
    )
    for (doc_rank, row_idx, span, _), root in zip(paragraphs, roots, strict=True):
        if paragraphs[root][0] < doc_rank:
            spans[row_idx].append(span)
    return [_merge_spans(row_spans) for row_spans in spans]


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
