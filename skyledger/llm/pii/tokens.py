"""Tokenize texts and build the graph for a skip-chain CRF.

Nodes are PII candidates: words with an initial capital, a digit or internal punctuation. All other words are fixed as
non-PII and serve as context. Chain edges connect adjacent nodes. Skip edges connect a node to the first and previous
nodes with the same or a similar spelling in its text, so any two mentions are at most two edges apart while the edge
count stays linear in the text length.
"""

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import splitmix64_hash
from skyledger.llm.pii.field import FEATURE_SPACE, Graph
from skyledger.llm.pii.patterns import KINDS, Span, extract_digits
from skyledger.llm.rows import WORD_PATTERN
from skyledger.llm.texts import Words

EDGE_KINDS = ADJACENT, REPEATED, SIMILAR = range(3)

# Coarse word shapes. Only names and numbers can span multiple words.
_CAPITALIZED, _NUMBER, _PUNCTUATED, _MIXED = range(1, 5)

_LINE_END = "\N{PILCROW SIGN}"
_TOKEN = re.compile(f"{WORD_PATTERN}|\n")
_OUTER_PUNCTUATION = "!\"#$%&'()*,.:;<>?[]`{|}«»“”‘’"
_PII_CANDIDATE_PATTERN = r"^\p{Lu}|[0-9@]|\pL[._\[(]\pL"
_LENGTH_BIN_EDGES = (2, 3, 4, 5, 7, 8, 9, 10, 11, 12, 13, 16, 20, 28)


def _extract_word_features(word: str) -> tuple[int, int, str]:
    """Return a word's coarse shape, fine shape and normalized key for matching similar words."""
    if word.isalpha():
        return _CAPITALIZED, int(word.isupper()), word.lower()
    digits = extract_digits(word)
    punctuation = "".join(sorted(set(re.findall(r"[\W_]", word))))
    if not any(map(str.isalpha, word)):
        return (
            _NUMBER,
            zlib.crc32(re.sub("[0-9]", "9", word).encode()),
            digits[-4:] if len(digits) >= 4 else word,
        )
    key = re.sub(
        r"[\W_]", "", word.lstrip("@").partition("@")[0].lower().removesuffix("'s")
    )
    if not digits and word[0].isupper() and not punctuation.strip("'-"):
        return _CAPITALIZED, 2, key
    return _MIXED if digits else _PUNCTUATED, zlib.crc32(punctuation.encode()), key


def _build_skip_edges(group_ids: np.ndarray) -> np.ndarray:
    order = np.argsort(group_ids, kind="stable")
    positions = np.arange(len(order))
    group_starts = np.maximum.accumulate(
        np.where(np.diff(group_ids[order], prepend=-1) != 0, positions, 0)
    )
    after_first = positions[positions > group_starts]
    after_second = positions[positions > group_starts + 1]
    return order[
        np.hstack(
            [[after_first - 1, after_first], [group_starts[after_second], after_second]]
        )
    ]


@dataclass(frozen=True)
class Tokens:
    """Word and newline tokens for a batch of texts. ``cores`` is the vocabulary with outer punctuation trimmed."""

    texts: pa.Array
    words: Words
    cores: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize the texts."""
        words = Words.of(pc.replace_substring(texts, "\n", f" {_LINE_END} "))
        return cls(texts, words, pc.utf8_trim(words.vocabulary, _OUTER_PUNCTUATION))

    def extents(self, row: int) -> np.ndarray:
        """Return the start and end offsets of each token in one text, in code points."""
        return (
            np.array(
                [match.span() for match in _TOKEN.finditer(self.texts[row].as_py())]
            )
            .reshape(-1, 2)
            .T
        )

    def labels(self, spans_by_row: dict[int, list[Span]]) -> np.ndarray:
        """Label each token with the 1-based kind index of an overlapping span, or 0 if there is none."""
        labels = np.zeros(len(self.words.numbers.values), np.int64)
        for row, spans in spans_by_row.items():
            (starts, ends), row_offset = (
                self.extents(row),
                self.words.numbers.offsets[row],
            )
            for span in spans:
                low = np.searchsorted(ends, span.start, "right")
                high = np.searchsorted(starts, span.end)
                labels[row_offset + low : row_offset + high] = (
                    KINDS.index(span.kind) + 1
                )
        return labels

    def spans(self, row: int, labels: np.ndarray) -> list[Span]:
        """Convert one text's token labels to spans, excluding outer punctuation.

        Spans of the same kind are merged if only spaces or parentheses separate them.
        """
        text, (starts, ends), spans = (
            self.texts[row].as_py(),
            self.extents(row).tolist(),
            [],
        )
        row_labels = labels[
            self.words.numbers.offsets[row] : self.words.numbers.offsets[row + 1]
        ]
        for index in np.flatnonzero(row_labels):
            word = text[starts[index] : ends[index]]
            kind = KINDS[row_labels[index] - 1]
            start = ends[index] - len(word.lstrip(_OUTER_PUNCTUATION))
            end = starts[index] + len(word.rstrip(_OUTER_PUNCTUATION))
            if (
                spans
                and spans[-1].kind == kind
                and not text[spans[-1].end : start].strip("() ")
            ):
                start = spans.pop().start
            spans.append(Span(kind, start, end))
        return spans

    def graph(
        self, cue_words: pa.Array, regex_labels: np.ndarray
    ) -> tuple[np.ndarray, Graph]:
        """Return the nodes' token indices and the CRF graph. ``regex_labels`` holds each token's regex match label."""
        token_ids = self.words.numbers
        vocabulary = self.words.vocabulary
        lowercased = pc.utf8_lower(self.cores)
        cue_lookup = pc.index_in(lowercased, cue_words).fill_null(-1).to_numpy() + 1
        is_node = _matches_regex(self.cores, _PII_CANDIDATE_PATTERN) & (cue_lookup == 0)
        shapes = pd.DataFrame(
            map(_extract_word_features, self.cores.filter(is_node).to_pylist()),
            columns=range(3),
        )
        coarse_lookup, fine_lookup, key_lookup = np.zeros(
            (3, len(vocabulary)), np.int64
        )
        coarse_lookup[is_node], fine_lookup[is_node], key_lookup[is_node] = (
            shapes[0],
            shapes[1],
            shapes[2].factorize()[0],
        )
        boundary_lookup = _matches_regex(vocabulary, "[,;:]$") + 2 * _matches_regex(
            vocabulary, f"[.!?{_LINE_END}]$"
        )

        nodes = np.flatnonzero(is_node[token_ids.values])
        token_rows = token_ids.owners()
        word_ids = token_ids.values[nodes]
        node_rows = token_rows[nodes]

        def get_context(
            offset: int, lookup: np.ndarray, default: int = 0
        ) -> np.ndarray:
            positions = nodes + offset
            in_bounds = (positions >= token_ids.offsets[node_rows]) & (
                positions < token_ids.offsets[node_rows + 1]
            )
            return np.where(
                in_bounds,
                lookup[token_ids.values.take(positions, mode="clip")],
                default,
            )

        spellings = (
            token_rows * len(vocabulary)
            + lowercased.dictionary_encode().indices.to_numpy()[token_ids.values]
        )
        also_in_lower_case = (
            pd.Series(spellings[nodes]).isin(np.delete(spellings, nodes)).to_numpy()
        )
        group_ids, _ = pd.factorize(node_rows * len(vocabulary) + key_lookup[word_ids])
        coarse = coarse_lookup[word_ids]
        fine = fine_lookup[word_ids]
        boundary = get_context(-1, boundary_lookup, 2)
        prev_coarse = get_context(-1, coarse_lookup)
        length_bin = np.searchsorted(
            _LENGTH_BIN_EDGES, pc.utf8_length(self.cores).to_numpy()[word_ids], "right"
        )
        cues = [get_context(-distance, cue_lookup) for distance in (1, 2, 3)]

        # Shape features count once per text, split across a word's mentions; cues and regex matches get full weight.
        mention_weight = 1 / np.bincount(group_ids)[group_ids]
        slots = [
            (mention_weight, []),
            (mention_weight, [fine]),
            (mention_weight, [fine, length_bin]),
            (mention_weight, [boundary, prev_coarse]),
            (
                mention_weight,
                [boundary_lookup[word_ids], get_context(1, coarse_lookup)],
            ),
            (also_in_lower_case, []),
            (regex_labels[nodes] > 0, [regex_labels[nodes]]),
            (cues[0] > 0, [cues[0], boundary]),
            (cues[1] > 0, [cues[1], cues[0], boundary, prev_coarse]),
            (cues[2] > 0, [cues[2], cues[1], cues[0], boundary, prev_coarse]),
        ]
        features = np.array(
            [
                _hash_features(slot, coarse, *parts)
                for slot, (_, parts) in enumerate(slots)
            ]
        )
        values = np.array([value for value, _ in slots], np.float32)

        chain_ends = np.flatnonzero(
            (prev_coarse == coarse) & (coarse <= _NUMBER) & (boundary == 0)
        )
        skip_edges = _build_skip_edges(group_ids)
        skip_kinds = np.where(
            np.equal(*spellings[nodes[skip_edges]]), REPEATED, SIMILAR
        )
        kinds = np.append(np.full(len(chain_ends), ADJACENT), skip_kinds)
        return nodes, Graph(
            features,
            values,
            np.hstack([[chain_ends - 1, chain_ends], skip_edges]),
            kinds,
        )


def _matches_regex(words: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)


def _hash_features(slot: int, *parts: np.ndarray) -> np.ndarray:
    hashes = np.uint64(slot << 40)
    for part in parts:
        hashes = splitmix64_hash(hashes + part.astype(np.uint64))
    return (hashes % FEATURE_SPACE).astype(np.int64)
