"""Exact token counts for texts of any length, computed by splicing overlapping chunks.

A tokenizer needs hundreds of bytes per character, so very long texts are encoded in chunks. Tokens
near a chunk boundary may be wrong, so adjacent chunks overlap and are spliced within the overlap.

The splice is exact because a tokenizer finds pre-tokens from left to right, without lookbehind,
and encodes each one independently. The left chunk is correct except near its end. If both chunks
start a pre-token at the same offset before that region, the right chunk has resynchronised and is
correct from there on. If the overlap contains no such offset, it is doubled.
"""

import unicodedata
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import batched, groupby, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Encoding, Tokenizer

from starwright.llm.tasks import annotate_documents
from starwright.llm.tokenizer_files import read_tokenizer_definition

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

MAX_CACHED_CHARS = 2**22
_WORDS_PER_CALL = 256

# One character from each class that pre-tokenizers distinguish.
_PROBE_CHARS = ("a", "A", "1", ".", "'", "é", "\u0301", "語")


class _PreToken(NamedTuple):
    start: int
    end: int
    ids: tuple[int, ...]


class _Chunk(NamedTuple):
    """The encoding of `text[start:stop]`."""

    start: int
    stop: int
    encoding: Encoding

    def pre_tokens(self, low: int, high: int) -> dict[_PreToken, int]:
        """Map each pre-token fully between `low` and `high` to the index of its first token."""
        encoding = self.encoding
        ids = self.encoding.ids
        token_index_by_pre_token = {}
        first_index = max(
            bisect_left(range(len(ids)), low, key=self._token_start) - 1, 0
        )
        max_end = low
        for _, group in groupby(range(first_index, len(ids)), encoding.token_to_word):
            indices = list(group)
            start = self._token_start(indices[0])
            end = self.start + encoding.token_to_chars(indices[-1])[1]
            if end > high:
                break
            # One character can normalise to two pre-tokens; never splice between them.
            if max_end <= start < end:
                token_index_by_pre_token[
                    _PreToken(start, end, tuple(ids[indices[0] : indices[-1] + 1]))
                ] = indices[0]
            max_end = max(max_end, end)
        return token_index_by_pre_token

    def _token_start(self, token_index: int) -> int:
        return self.start + self.encoding.token_to_chars(token_index)[0]


class TokenCounter:
    """Count tokens for a `tokenizers` definition, with no special tokens added, truncation or padding."""

    def __init__(
        self,
        definition: str,
        chunk_chars: int = CHUNK_CHARS,
        overlap_chars: int = OVERLAP_CHARS,
    ) -> None:
        if not 0 < 2 * overlap_chars < chunk_chars:
            raise ValueError("the overlap must be positive and less than half a chunk")
        self._definition = definition
        self._chunk_chars = chunk_chars
        self._overlap_chars = overlap_chars
        self._word_tokens: dict[str, int] = {}
        self._remembered_chars = 0

    def count(self, text: str) -> int:
        """Return the number of tokens in the full text."""
        if len(text) <= self._chunk_chars and self._ignores_spaces:
            return self._count_words(text.replace("\n", " ").split(" "))
        return sum(map(len, self.spliced_ids(text)))

    def spliced_ids(self, text: str) -> Iterator[list[int]]:
        """Yield the token ids of the full text, one list per chunk."""
        left = self._encode(text, 0, self._chunk_chars)
        start_index = 0
        overlap_start = left.stop - self._overlap_chars
        while left.stop < len(text):
            right = self._encode(
                text, overlap_start, left.stop + self._chunk_chars - self._overlap_chars
            )
            if splice := self._common_boundary(text, left, right):
                yield left.encoding.ids[start_index : splice[0]]
                left = right
                start_index = splice[1]
                overlap_start = right.stop - self._overlap_chars
            else:
                left = self._encode(
                    text, left.start, overlap_start + 2 * (left.stop - overlap_start)
                )
        yield left.encoding.ids[start_index:]

    def _common_boundary(
        self, text: str, left: _Chunk, right: _Chunk
    ) -> tuple[int, int] | None:
        """Return each chunk's token index for a shared pre-token that is safe to splice at, if any.

        The pre-token must end a margin before the chunk boundary, which may have split an added
        token or a contraction. It must not start with a combining mark, which normalisation can
        reorder across any number of other marks, or be whitespace, which an added token can strip
        from any distance.
        """
        stable_range = (right.start, left.stop - self._clearance)
        right_pre_tokens = right.pre_tokens(*stable_range)
        for pre_token, token_index in left.pre_tokens(*stable_range).items():
            content = unicodedata.normalize(
                "NFKD", text[pre_token.start : pre_token.end]
            )
            if (
                pre_token in right_pre_tokens
                and content.strip()
                and not unicodedata.combining(content[0])
            ):
                return token_index, right_pre_tokens[pre_token]
        return None

    def _encode(self, text: str, start: int, stop: int) -> _Chunk:
        encoding = self._tokenizer.encode(text[start:stop], add_special_tokens=False)
        return _Chunk(start, min(stop, len(text)), encoding)

    def _count_words(self, words: list[str]) -> int:
        """Sum cached per-word token counts, which is possible as a single chunk needs no offsets."""
        if self._remembered_chars > MAX_CACHED_CHARS:
            self._word_tokens, self._remembered_chars = {}, 0
        cache = self._word_tokens
        for new_words in batched(set(words).difference(cache), _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                new_words, is_pretokenized=True, add_special_tokens=False
            )
            word_ids = np.array(encoding.word_ids, np.intp)
            cache.update(
                zip(new_words, np.bincount(word_ids, minlength=len(new_words)).tolist())
            )
            self._remembered_chars += sum(map(len, new_words))
        return sum(map(cache.__getitem__, words))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _added_tokens(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _clearance(self) -> int:
        return max(map(len, ["'re", *self._added_tokens]))

    @cached_property
    def _ignores_spaces(self) -> bool:
        """Whether spaces and newlines only delimit pre-tokens and do not affect their content."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None or any(
            {" ", "\n"} & set(token) for token in self._added_tokens
        ):
            return False

        def pre_tokenize(text: str) -> list[str]:
            normalizer = self._tokenizer.normalizer
            text = normalizer.normalize_str(text) if normalizer is not None else text
            return [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)]

        return all(
            pre_tokenize(first + separator + second)
            == pre_tokenize(first) + pre_tokenize(second)
            for first, separator, second in product(_PROBE_CHARS, " \n", _PROBE_CHARS)
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `n_bytes` (UTF-8) and `n_tokens` for each document, including duplicates.

    Null texts are treated as empty. Special token strings count as one token each. The chunk size
    and initial overlap affect only run time and memory, never the counts. Counting needs no shuffle.
    """
    definition = read_tokenizer_definition(docs.sparkSession, tokenizer_file)
    counter = TokenCounter(definition, chunk_chars, overlap_chars)

    def count_bytes_and_tokens(texts: list[str]) -> tuple:
        return [len(text.encode()) for text in texts], [
            counter.count(text) for text in texts
        ]

    return annotate_documents(
        docs, count_bytes_and_tokens, "n_bytes long, n_tokens long", keep
    )
