"""Finding and masking personal data.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers, and their spans always stay. A skip-chain
field adds names, secrets and forms that the patterns miss. Its skip edges carry evidence through a whole document: once
"Dr. Okafor" is a name, so is a bare "Okafor" pages later, and so are the last digits of a card that was given in full.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, substring

from skyledger.llm.pii.examples import Example, planted_examples
from skyledger.llm.pii.field import RandomField
from skyledger.llm.pii.patterns import KINDS, Span, in_order, pattern_spans
from skyledger.llm.pii.tokens import EDGE_KINDS, Tokens
from skyledger.llm.rows import bounded_sample, whole_text
from skyledger.llm.texts import chunked_udf

_SPANS = "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
_SPANS_TYPE = pa.list_(
    pa.struct(
        zip(
            Span._fields, (pa.string(), pa.int64(), pa.int64(), pa.bool_()), strict=True
        )
    )
)

_MIN_CUE_TEXTS = 8
_MIN_CUE_SHARE = 0.75


def _matches(texts: pa.Array) -> dict[int, list[Span]]:
    """The pattern spans of the texts that have any. Every pattern needs a digit or an at sign."""
    rows = np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]")).tolist()
    return {row: spans for row in rows if (spans := pattern_spans(texts[row].as_py()))}


def _cue_words(tokens: Tokens, labels: np.ndarray) -> pa.Array:
    """The words that mostly stand just before personal data, and do so in several texts."""
    folded = pc.utf8_lower(tokens.cores).dictionary_encode()
    words = folded.indices.to_numpy()[tokens.words.numbers.values]
    announces = (labels == 0) & (
        sum(np.roll(labels, -distance) for distance in (1, 2, 3)) > 0
    )
    once_per_text, _ = np.unique(
        [words[announces], tokens.words.numbers.owners()[announces]], axis=1
    )
    is_widespread = (
        np.bincount(once_per_text, minlength=len(folded.dictionary)) >= _MIN_CUE_TEXTS
    )
    is_telling = np.bincount(words, announces) >= _MIN_CUE_SHARE * np.bincount(words)
    return folded.dictionary.filter(is_widespread & is_telling)


def _masked(text: str, spans: list[Span]) -> str:
    pieces, done = [], 0
    for span in spans:
        if span.start >= done:
            pieces += [text[done : span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join([*pieces, text[done:]])


@dataclass(frozen=True)
class Tagger:
    """A trained field, under 2 MB whatever it was trained on, and the words that it knows as cues."""

    field: RandomField
    cue_words: pa.Array

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> "Tagger":
        """Train on texts with their true spans. What the patterns match counts as labelled too."""
        tokens = Tokens.of(pa.array([text for text, _ in examples], pa.string()))
        matched = tokens.labels(_matches(tokens.texts))
        labels = np.where(
            matched,
            matched,
            tokens.labels({row: spans for row, (_, spans) in enumerate(examples)}),
        )
        cue_words = _cue_words(tokens, labels)
        nodes, graph = tokens.graph(cue_words, matched)
        return cls(
            RandomField.fit(graph, labels[nodes], len(KINDS) + 1, len(EDGE_KINDS)),
            cue_words,
        )

    @classmethod
    def for_corpus(
        cls,
        documents: DataFrame,
        sample_size: int = 600,
        excerpt: int = 600,
        seed: int = 0,
    ) -> "Tagger":
        """Train without labels, on mentions planted in ``excerpt`` characters of at most ``sample_size`` documents."""
        excerpts = documents.select(
            substring(whole_text(), 1, excerpt).alias("text"), "doc_id"
        )
        sample = bounded_sample(excerpts, col("doc_id"), sample_size).collect()
        return cls.fit(
            planted_examples(sorted(row.text for row in sample), sample_size, seed)
        )

    def tag(self, texts: pa.Array) -> dict[int, list[Span]]:
        """The ordered spans of the texts that have any, by row. A word is tagged if one kind is likelier than not."""
        found, tokens = _matches(texts), Tokens.of(texts)
        matched = tokens.labels(found)
        nodes, graph = tokens.graph(self.cue_words, matched)
        beliefs, _ = self.field.beliefs(graph)
        added = np.zeros_like(matched)
        added[nodes] = (
            beliefs.argmax(axis=0) * (beliefs.max(axis=0) > 0.5) * (matched[nodes] == 0)
        )
        for row in np.flatnonzero(tokens.words.numbers.sums(added)).tolist():
            found[row] = in_order(found.get(row, []) + tokens.spans(row, added))
        return found


def with_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``by_pattern`` of all personal data in each whole ``text``.

    There is no shuffle. A null or empty text has no spans; spans that start together are ordered by kind. Repeated
    rows stay repeated, an empty table stays empty, and an existing ``spans`` column is replaced.
    """

    def list_spans(texts: pa.Array) -> pa.Array:
        found = tagger.tag(texts)
        return pa.array(
            [list(map(tuple, found.get(row, ()))) for row in range(len(texts))],
            _SPANS_TYPE,
        )

    return documents.withColumn("spans", chunked_udf(list_spans, _SPANS)(whole_text()))


def mask_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span of :func:`with_personal_data` in ``text`` by its kind, as in ``[EMAIL]``.

    Overlapping spans become one mask, named after the first. A null text stays null, and nothing else changes.
    """

    def mask(texts: pa.Array) -> pa.Array:
        masked = {
            row: _masked(texts[row].as_py(), spans)
            for row, spans in tagger.tag(texts).items()
        }
        return pa.array(map(masked.get, range(len(texts))), pa.string())

    return documents.withColumn(
        "text", coalesce(chunked_udf(mask, "string")(whole_text()), "text")
    )
