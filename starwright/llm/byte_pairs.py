"""Byte-level BPE tokenization rules (Sennrich et al., 2016; Radford et al., 2019)."""

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from starwright.llm.text import JoinedTexts
from starwright.llm.transducer import TransducerOutput, Words

# Bytes that map to their own code point in the vocabulary. The rest are remapped from U+0100 up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

CONTRACTION_PATTERN = re.compile("'(?:s|t|re|ve|m|ll|d)")
LETTER, NUMBER, OTHER, WHITE, BARRIER = range(5)

# Words up to this many bytes are merged in vectorised batches; longer ones use a per-word heap.
SHORT_WORD_BYTES = 64

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class BytePairRules:
    """Pre-tokenization, BPE merging and decoding for one tokenizer definition."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        _validate_byte_level_config(config)
        vocab = config["model"]["vocab"]
        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        byte_to_char = {byte: chr(byte) for byte in PRINTABLE_BYTES}
        byte_to_char |= {byte: chr(0x100 + i) for i, byte in enumerate(non_printable)}
        self._byte_ids = np.array([vocab[byte_to_char[byte]] for byte in range(256)])

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        pairs = [vocab[left] << 32 | vocab[right] for left, right in merges]
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._rank_index = pd.Index(pairs, dtype=np.int64)
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.added_ids = {
            content.encode(): token_id for content, token_id in added_tokens.items()
        }
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

        char_to_byte = {ord(char): byte for byte, char in byte_to_char.items()}
        id_to_bytes = {
            i: text.translate(char_to_byte).encode("latin-1")
            for text, i in vocab.items()
        }
        id_to_bytes |= {
            token_id: content for content, token_id in self.added_ids.items()
        }
        # The extra empty entry at the end is the sentinel for out-of-vocabulary ids.
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._classes: dict[str, int] = {}

    def split(self, texts: list[str]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Pre-tokenize texts into a flat word array and `len(texts) + 1` offsets into it.

        A word is an added token, a contraction, a run of whitespace, or a run of letters, numbers
        or other characters with an optional leading space.
        """
        joined = JoinedTexts(texts)
        is_word_start = self._word_starts(joined)
        in_text = np.ones(len(is_word_start), bool)
        in_text[joined.starts[1:] - 1] = False
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        offsets = np.append(char_starts[is_word_start[in_text]], len(data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return words, np.searchsorted(
            np.flatnonzero(is_word_start & in_text), joined.starts
        )

    def merge(self, words: Words, indices: np.ndarray) -> Iterator[TransducerOutput]:
        """Yield token ids for the words at `indices`, merging lowest rank first, leftmost on ties."""
        lengths = words.lengths[indices]
        for word_idx in indices[lengths > SHORT_WORD_BYTES]:
            word_bytes = words.data[words.starts[word_idx] :][: words.lengths[word_idx]]
            ids = self._merge_long(self._byte_ids[word_bytes].tolist())
            yield TransducerOutput(np.full(len(ids), word_idx), np.array(ids))

        # Each merge shortens a word by one symbol, moving it into the batch for the next width.
        max_width = min(lengths.max(initial=0), SHORT_WORD_BYTES)
        active = indices[:0]
        rows = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_indices = indices[lengths == width]
            word_bytes = words.data[words.starts[new_indices, None] + np.arange(width)]
            active = np.append(active, new_indices)
            rows = np.vstack([rows, self._byte_ids[word_bytes]])
            has_merge, merged_rows = self._merge_once(rows)
            yield TransducerOutput(
                np.repeat(active[~has_merge], width), rows[~has_merge].ravel()
            )
            active, rows = active[has_merge], merged_rows

    def spell(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each id list to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        tokens = Words.of(self._spellings.take(lookup_ids))
        token_counts = id_lists.value_lengths().fill_null(0).to_numpy()
        token_offsets = np.cumulative_sum(tokens.lengths, include_initial=True)
        chunks = np.split(tokens.data, token_offsets[np.cumsum(token_counts)])[:-1]
        return [chunk.tobytes().decode(errors="replace") for chunk in chunks]

    def _word_starts(self, joined: JoinedTexts) -> np.ndarray:
        classes = joined.per_char(self._class_of, np.uint8)
        classes[joined.starts[1:] - 1] = BARRIER
        added_spans = [match.span() for match in self._added.finditer(joined.string)]
        for start, end in added_spans:
            classes[start:end] = BARRIER
        is_start = classes != np.roll(classes, 1)
        is_start[[start for start, _ in added_spans]] = True
        # Split off the last whitespace character before a word; a space becomes the word's prefix.
        precedes_word = (classes == WHITE) & (np.roll(classes, -1) < WHITE)
        is_start |= precedes_word
        is_start &= ~np.roll(precedes_word & (joined.codes == ord(" ")), 1)
        for match in CONTRACTION_PATTERN.finditer(joined.string):
            start, end = match.span()
            if is_start[start] and BARRIER not in classes[start:end].tolist():
                is_start[start + 1], is_start[end] = False, True
        return is_start

    def _class_of(self, char: str) -> int:
        """Classify a character by probing `tokenizers`, as classes vary across Unicode versions."""
        if char not in self._classes:
            pre_tokenizer = ByteLevel(add_prefix_space=False)
            same_class = [
                len(pre_tokenizer.pre_tokenize_str(probe + char)) == 1
                for probe in "a1!\t"
            ]
            self._classes[char] = same_class.index(True)
        return self._classes[char]

    def _merge_once(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of rows with a mergeable pair, and those rows after their best merge."""
        num_rows, width = rows.shape
        ranks = np.full(rows.shape, -1)
        pairs = (rows[:, :-1] << 32 | rows[:, 1:]).ravel()
        ranks[:, :-1] = self._rank_index.get_indexer(pairs).reshape(num_rows, width - 1)
        # Viewed as unsigned, the -1 of an unmergeable pair becomes the largest rank.
        positions = ranks.view(np.uint64).argmin(axis=1)
        best_ranks = ranks[np.arange(num_rows), positions]
        has_merge = best_ranks >= 0
        rows = rows[has_merge]
        positions = positions[has_merge]
        rows[np.arange(len(rows)), positions] = self._merged_ids[best_ranks[has_merge]]
        return has_merge, rows[np.arange(width) != positions[:, None] + 1].reshape(
            len(rows), width - 1
        )

    def _merge_long(self, ids: list[int]) -> list[int]:
        end = len(ids)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_pair_rank(pos: int) -> int | None:
            if pos < 0 or ids[pos] is None or next_pos[pos] == end:
                return None
            return self._ranks.get(ids[pos] << 32 | ids[next_pos[pos]])

        heap = [
            (rank, pos)
            for pos in range(end)
            if (rank := get_pair_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = int(self._merged_ids[rank]), None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for affected_pos in (prev_pos[pos], pos):
                if (rank := get_pair_rank(affected_pos)) is not None:
                    heapq.heappush(heap, (rank, affected_pos))
        return [token_id for token_id in ids if token_id is not None]


def _validate_byte_level_config(config: dict) -> None:
    """Reject tokenizer configs with options that this implementation would silently ignore."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or "\n" in token["content"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalisation or other options is supported"
        )
