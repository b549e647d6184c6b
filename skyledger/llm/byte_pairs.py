"""Encode text as token IDs using a ``tokenizers`` JSON definition, without adding special tokens."""

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from skyledger.llm.arrays import Ragged, lengths_to_offsets
from skyledger.llm.word_cache import WordCache

# Possible lead bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
_PUNCTUATION = b"\n!,.:;?"
_WORDS_PER_PHRASE = 64


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Check whether a space before a word, or punctuation after a letter, starts a token regardless of context."""
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(splitter, ByteLevel)
        and isinstance(model, BPE)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and tokenizer.normalizer is None
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and not any(
            token.lstrip or token.rstrip or " " in token.content for token in added
        )
    )


class BytePairEncoder:
    """Encoder that caches token IDs per word where possible, with the same output as tokenizing the full text."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core, and each tokenizer thread would allocate its own heap.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = (
            WordCache(self._encode_words)
            if _is_plain_byte_level(self._tokenizer)
            else None
        )

        # In a byte-level vocabulary, each character of a token represents one byte of text.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._opens_word = ~np.isin(np.arange(256), _WHITESPACE_LEAD_BYTES)
        self._closes_word = np.isin(np.arange(256), list(_PUNCTUATION))
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            content_bytes = list(added_token.content.encode())
            self._token_bytes[token_id] = len(content_bytes)
            self._opens_word[content_bytes[0]] = self._closes_word[content_bytes] = (
                False
            )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token IDs of each text."""
        if self._cache is None:
            return self._ask(texts)
        data = Ragged.of_bytes(texts)
        follows_letter = np.roll((data.values | 0x20) - ord("a") < 26, 1)
        return self._cache.encode(
            data,
            self._leading_spaces(data)
            | (follows_letter & self._closes_word[data.values]),
        )

    def _leading_spaces(self, data: Ragged) -> np.ndarray:
        """Return a mask of the spaces that immediately precede a word in the same row."""
        mask = np.append(
            (data.values[:-1] == ord(" ")) & self._opens_word[data.values[1:]], False
        )
        mask[data.offsets - 1] = False
        return mask[: len(data.values)]

    def _ask(self, texts: pa.Array) -> Ragged:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, np.int32) for (encoding,) in encodings]
        return Ragged(np.concatenate(ids), lengths_to_offsets(list(map(len, ids))))

    def _encode_words(self, word_array: pa.Array) -> Ragged:
        """Batch words into phrases to cut tokenizer overhead. A word with a leading space can safely follow any other."""
        words = Ragged.of_bytes(word_array)
        starts_phrase = np.append(
            ~self._leading_spaces(words)[words.offsets[:-1]], True
        )
        starts_phrase[::_WORDS_PER_PHRASE] = True
        ids = self._ask(
            words.joined(np.flatnonzero(starts_phrase))
            .to_binary()
            .cast(pa.large_string())
        ).values
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), words.offsets),
        )
