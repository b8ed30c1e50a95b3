"""Pure Python reference implementations of the corpus operators, written for clarity rather than speed."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby
from string import ascii_lowercase, ascii_uppercase

END = " "
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words((text or "").translate(_LOWER))


def sliding_windows(items, size):
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def shingles(tokens, size=5):
    return set(sliding_windows(tokens, size)) or ({tuple(tokens)} if tokens else set())


def measurements(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for the text."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(sliding_windows(tokens, 5))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(sliding_windows(tokens, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def remove_repeated_spans(docs, window):
    """Map each document id to (removed spans, remaining bytes). Ids must be distinct integers."""
    seen, result = set(), {}
    for doc_id, text in sorted(docs):
        encoded = (text or "").encode()
        removal_mask = bytearray(len(encoded))
        for start in range(len(encoded) - window + 1):
            if encoded[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(encoded[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        result[doc_id] = (
            spans,
            bytes(
                byte
                for byte, is_removed in zip(encoded, removal_mask)
                if not is_removed
            ),
        )
    return result


def find_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def near_duplicates(docs, threshold_percent=75):
    """Cluster documents by Jaccard similarity into (id, n_shingles, component_id, kept) rows. Ids must be distinct."""
    shingle_sets = {doc_id: shingles(lower_words(text)) for doc_id, text in docs}

    def is_similar(a, b):
        passes_size_filter = 100 * min(len(a), len(b)) >= threshold_percent * max(
            len(a), len(b), 1
        )
        return passes_size_filter and 100 * len(a & b) >= threshold_percent * len(a | b)

    roots = find_connected_components(
        shingle_sets,
        [
            pair
            for pair in combinations(shingle_sets, 2)
            if is_similar(*map(shingle_sets.get, pair))
        ],
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


class BackoffModel:
    """An n-gram backoff language model, evaluated recursively from its definition."""

    def __init__(self, texts, order=3, min_count=1, discount=0.75):
        self.order, self.discount = order, discount
        self.counts = Counter()
        self.followers = defaultdict(dict)
        self.backoffs = {}
        for text in texts:
            tokens = [END, *lower_words(text), END]
            self.counts.update(
                ngram
                for n in range(2, order + 1)
                for ngram in sliding_windows(tokens, n)
            )
            self.counts.update(sliding_windows(tokens[1:], 1))
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.tokens = sum(self.counts[word,] for word in self.vocabulary)
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= min_count:
                self.followers[ngram[:-1]][ngram[-1]] = (
                    count - discount
                ) / self.counts[ngram[:-1]]

    def probability(self, history, word):
        if not history:
            return (self.counts[word,] + 0.5) / (
                self.tokens + 0.5 * (len(self.vocabulary) + 1)
            )
        next_word_probs = self.followers.get(history, {})
        if history not in self.backoffs:
            lower_order_mass = sum(
                self.probability(history[1:], next_word)
                for next_word in next_word_probs
            )
            self.backoffs[history] = (1 - sum(next_word_probs.values())) / (
                1 - lower_order_mass
            )
        return next_word_probs.get(word) or self.backoffs[history] * self.probability(
            history[1:], word
        )

    def score(self, text):
        """Return (n_tokens, n_known, base_score, score) for the text."""
        tokens = [END, *lower_words(text), END]
        ngrams = [
            (tuple(tokens[max(0, i - self.order + 1) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]
        return (
            len(ngrams),
            sum(self.counts[word,] > 0 for _, word in ngrams),
            sum(math.log10(self.probability((), word)) for _, word in ngrams),
            sum(
                math.log10(self.probability(history, word)) for history, word in ngrams
            ),
        )


def alphanumeric_words(text):
    spaced = re.sub("([\u3040-\u30ff\u4e00-\u9fff])", r" \1 ", (text or "").lower())
    return [
        "".join(chars) for is_word, chars in groupby(spaced, str.isalnum) if is_word
    ]


def compute_containment(item, shingle_counts, doc, offset, window):
    """Return the weighted fraction of item words that align with ``doc`` at ``offset`` or match a ``window`` shingle."""
    item_shingles = sliding_windows(item, 5) or [item]
    matched_weight = 0
    total_weight = 0
    for position, word in enumerate(item):
        covering_shingles = item_shingles[max(0, position - 4) : position + 1]
        weight = 1 / max(shingle_counts[shingle] for shingle in covering_shingles)
        is_aligned = (
            0 <= offset + position < len(doc) and doc[offset + position] == word
        )
        matched_weight += weight * (
            is_aligned or not window.isdisjoint(covering_shingles)
        )
        total_weight += weight
    return matched_weight / total_weight


def contamination(docs, items, min_similarity=0.75, min_containment=0.7):
    """Map (doc_id, item_id) to the highest similarity among item-sized windows that meet either threshold."""
    items = [
        (item_id, tuple(alphanumeric_words(text)))
        for item_id, text in items
        if alphanumeric_words(text)
    ]
    shingle_counts = Counter(
        shingle for item in {item for _, item in items} for shingle in shingles(item)
    )
    best_scores = {}
    for doc_id, text in docs:
        doc = alphanumeric_words(text)
        doc_shingles = shingles(doc)
        for item_id, item in items:
            item_shingles = shingles(item)
            if len(item) >= 5 and item_shingles.isdisjoint(doc_shingles):
                continue
            total_weight = sum(1 / shingle_counts[shingle] for shingle in item_shingles)
            cumulative_weights = {
                shingle: sum(
                    1 / shingle_counts[s]
                    for s in item_shingles
                    if shingle_counts[s] >= shingle_counts[shingle]
                )
                for shingle in item_shingles
            }
            distinctive_shingles = {
                shingle
                for shingle in item_shingles
                if round(cumulative_weights[shingle] / total_weight, 9)
                >= min_similarity
            }
            for offset in range(-len(item), len(doc)):
                start = max(0, min(offset, len(doc) - len(item)))
                window = shingles(doc[start : start + len(item)])
                score = sum(
                    1 / shingle_counts[shingle] for shingle in item_shingles & window
                ) / (total_weight + len(window - item_shingles))
                containment = (
                    compute_containment(item, shingle_counts, doc, offset, window)
                    if distinctive_shingles & window
                    else 0
                )
                if (
                    round(score, 9) >= min_similarity
                    or round(containment, 9) >= min_containment
                ):
                    best_scores[doc_id, item_id] = max(
                        score, best_scores.get((doc_id, item_id), 0)
                    )
    return best_scores


def announced_secrets(text):
    """Return (kind, start, end) for each secret matched by a regex, in reporting order."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            match
            for match in re.finditer(
                assignment_pattern, text or "", re.ASCII | re.IGNORECASE
            )
            if len(match[2]) >= 6
        ],
        "access": [
            match
            for match in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(match[0]) >= 20
        ],
        "hex": [
            match
            for match in re.finditer("[0-9a-f]+", text or "")
            if len(match[0]) >= 24
        ],
    }
    return sorted(
        ((kind, *match.span()) for kind in matches for match in matches[kind]),
        key=lambda span: span[1],
    )


def single_edits(word, alphabet):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edits = {
        prefix + char + suffix[n_deleted:]
        for prefix, suffix in splits
        for char in ("", *alphabet)
        for n_deleted in (0, 1)
    }
    return edits - {word}


def group_spelling_variants(occurrences, min_length=6, min_count=5):
    """Return (word, form, root, n, n_near, form_n) rows by enumerating every single-character edit of each word."""
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word or "") >= min_length and n >= min_count
    }
    alphabet = set("".join(counts))
    neighbours = {word: single_edits(word, alphabet) & counts.keys() for word in counts}
    top_neighbour = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbours.items()
        if candidates
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        (
            w,
            preferred_forms.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(preferred_forms.get(w)),
        )
        for w, n in counts.items()
    ]


def jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard
