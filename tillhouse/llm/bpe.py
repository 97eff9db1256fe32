"""Byte-level BPE encoding and decoding, without a shuffle.

A regex pre-tokenizes each text into pieces. Within a piece, a segment tree over the ranks of
adjacent pairs keeps the leftmost lowest-rank pair at its root, and a merge updates three leaves.
Encoding a piece of n bytes is therefore O(n log n). Each task encodes each distinct word once.
"""

import json
from array import array
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from tillhouse.llm.frames import unpack_struct
from tillhouse.llm.tasks import (
    BATCH_BYTES,
    CHUNK_BYTES,
    chunks,
    split_buffer,
    per_text,
    ship_library,
    texts_to_buffer,
)

# Letters and digits added after Unicode 16, the version the tokenizers library pre-tokenizes with.
_RECENT_UNICODE_CHARS = (
    r"[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd"
    r"\ua7e2\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    r"\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1"
    r"\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    r"\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    r"\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    r"\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    r"\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    r"\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    r"\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    r"\U0003d000-\U0003fc3f]"
)
_LETTER = rf"[\p{{L}}--{_RECENT_UNICODE_CHARS}]"
_DIGIT = rf"[\p{{N}}--{_RECENT_UNICODE_CHARS}]"
# The pre-tokenization pattern used by byte-level BPE tokenizers.
PRETOKENIZE_PATTERN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?{_LETTER}+| ?{_DIGIT}+| ?[^\s{_LETTER}{_DIGIT}]+|\s+(?!\S)|\s+",
    regex.VERSION1,
)

MAX_REMEMBERED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 48

# Each segment tree leaf packs a pair's rank into the high bits and its position into the low bits.
_POSITION_BITS = 32
_NO_PAIR = 1 << 62

_BYTES = [bytes([byte]) for byte in range(256)]
_IS_SPACE = np.array([byte.isspace() for byte in _BYTES])
_IS_ALPHANUMERIC = np.array([byte.isalnum() for byte in _BYTES])
_IS_SENTENCE_PUNCTUATION = np.array([byte in b".,;:!?" for byte in _BYTES])
# The second-to-last UTF-8 bytes of non-ASCII whitespace characters.
_MAY_PRECEDE_WIDE_SPACE = np.array([byte in b"\xc2\x9a\x80\x81" for byte in _BYTES])


@dataclass(frozen=True)
class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer."""

    tokens: list[bytes]
    byte_ids: list[int]
    pair_ranks: dict[tuple[int, int], int]
    merged_ids: list[int]
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a ``tokenizer.json``, raising ``ValueError`` unless it is plain byte-level BPE."""
        document = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(document)
        vocab = document["model"]["vocab"]
        merges = document["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        special_ids = {
            token["content"]: token["id"] for token in document["added_tokens"]
        }

        alphabet = _bytes_to_unicode()
        unicode_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.translate(unicode_to_byte).encode("latin-1")
            for token, token_id in vocab.items()
            if token not in special_ids
        }
        id_to_bytes.update(
            {token_id: token.encode() for token, token_id in special_ids.items()}
        )
        return cls(
            tokens=[
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            byte_ids=[vocab[char] for char in alphabet],
            pair_ranks={
                (vocab[left], vocab[right]): rank
                for rank, (left, right) in enumerate(pairs)
            },
            merged_ids=[vocab[left + right] for left, right in pairs],
            special_ids=special_ids,
        )

    def merge(self, piece: bytes) -> list[int]:
        """Encode one piece by merging its lowest-rank pair until no merge applies."""
        ids: list[int | None] = [self.byte_ids[byte] for byte in piece]
        size = len(ids)
        # A trailing sentinel marks a missing neighbour at either end of the linked list.
        ids.append(None)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        get_rank = self.pair_ranks.get

        def leaf_value(pos: int) -> int:
            rank = get_rank((ids[pos], ids[next_pos[pos]]))
            return _NO_PAIR if rank is None else rank << _POSITION_BITS | pos

        tree = MinSegmentTree([leaf_value(pos) for pos in range(size)])
        while (best := tree.nodes[1]) != _NO_PAIR:
            rank, pos = divmod(best, 1 << _POSITION_BITS)
            right_pos = next_pos[pos]
            ids[pos], ids[right_pos] = self.merged_ids[rank], None
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            tree.update(right_pos, _NO_PAIR)
            if pos:
                tree.update(prev_pos[pos], leaf_value(prev_pos[pos]))
            tree.update(pos, leaf_value(pos))
        return [token_id for token_id in ids if token_id is not None]


class MinSegmentTree:
    """A segment tree over one or more leaves. The root, ``nodes[1]``, holds their minimum."""

    __slots__ = ("nodes", "size")

    def __init__(self, leaves: list[int]) -> None:
        self.size = len(leaves)
        self.nodes = nodes = leaves + leaves
        for node in range(self.size - 1, 0, -1):
            left, right = nodes[2 * node], nodes[2 * node + 1]
            nodes[node] = left if left < right else right

    def update(self, position: int, value: int) -> None:
        """Set one leaf and update its ancestors, stopping at the first unchanged node."""
        nodes, node = self.nodes, self.size + position
        while node and nodes[node] != value:
            nodes[node] = value
            if nodes[node ^ 1] < value:
                value = nodes[node ^ 1]
            node >>= 1


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each ``text`` in full into ``token_ids``. Null or empty text yields no tokens.

    No special tokens are inserted, but any that appear literally in the text map to their ids.
    Rank ties are broken by merging the leftmost pair first. Letters and digits follow Unicode 16.
    Each row is encoded from its text alone, duplicates included. Empty input gives empty output.
    """
    codec = _broadcast_codec(docs, vocabulary)
    token_ids = per_text(
        docs.sparkSession,
        lambda texts: codec.value.encode(texts),
        "array<int>",
        chunk_bytes=BATCH_BYTES,
    )
    return docs.withColumn("token_ids", token_ids)


def decode(rows: DataFrame, vocabulary: Vocabulary, name: str = "text") -> DataFrame:
    """Decode ``token_ids``, including special tokens, into the text column ``name``.

    Null lists and null or unknown ids decode to the empty string. Invalid UTF-8 becomes U+FFFD.
    """
    codec = _broadcast_codec(rows, vocabulary)

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        slices = chunks(id_lists.value_lengths(), CHUNK_BYTES)
        return pa.concat_arrays(
            [codec.value.decode(id_lists[chunk]) for chunk in slices]
        )

    return rows.withColumn(name, decode_udf(coalesce("token_ids", F.array())))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``decoded``, fusing :func:`encode` and :func:`decode` in one worker.

    If ``packed``, the ids are returned as one binary value of little-endian 32-bit integers.
    """
    codec = _broadcast_codec(docs, vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        decoded = codec.value.decode(ids)
        if packed:
            data = ids.values.to_numpy().astype("<u4", copy=False)
            ids = split_buffer(data, 4 * ids.offsets.to_numpy()).cast(pa.binary())
        return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    return_type = f"token_ids {'binary' if packed else 'array<int>'}, decoded string"
    result = per_text(
        docs.sparkSession, encode_and_decode, return_type, chunk_bytes=BATCH_BYTES
    )
    return unpack_struct(docs, result)


def _broadcast_codec(rows: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    """Broadcast a codec so that it and its word cache are reused across tasks."""
    ship_library(rows.sparkSession)
    return rows.sparkSession.sparkContext.broadcast(Codec(vocabulary))


class Codec:
    """Encodes and decodes a task's texts, using a bounded cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.remembered: dict[bytes, bytes] = {}
        self._spellings = pa.array([*vocabulary.tokens, b""], pa.large_binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids into text."""
        unk_id = len(self.vocabulary.tokens)
        ids = pc.fill_null(id_lists.flatten(), unk_id).to_numpy()
        token_bytes = self._spellings.take(
            np.where((ids >= 0) & (ids < unk_id), ids, unk_id)
        )
        data, token_offsets = texts_to_buffer(token_bytes)
        list_offsets = id_lists.offsets.to_numpy()
        texts = split_buffer(
            data, token_offsets[list_offsets - list_offsets[0]]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text into a list of token ids."""
        data, text_offsets = texts_to_buffer(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = pc.dictionary_encode(split_buffer(data, word_offsets))
        lookup = self.remembered.get
        packed = [
            lookup(word) or self._packed_ids(word)
            for word in words.dictionary.to_pylist()
        ]
        ids, id_offsets = texts_to_buffer(
            pa.array(packed, pa.large_binary()).take(words.indices)
        )
        list_offsets = id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4
        return pa.ListArray.from_arrays(list_offsets, ids.view(np.int32))

    def _packed_ids(self, word: bytes) -> bytes:
        packed = array("i", self._ids(word.decode())).tobytes()
        if len(word) <= MAX_CACHED_WORD_BYTES:
            # Frequent words tend to be cached early, so evict the most recently added entry.
            if len(self.remembered) >= MAX_REMEMBERED_WORDS:
                self.remembered.popitem()
            self.remembered[word] = packed
        return packed

    def _ids(self, text: str) -> list[int]:
        special_ids = self.vocabulary.special_ids
        specials = [token for token in special_ids if token in text]
        parts = (
            regex.split(r"(\L<tokens>)", text, tokens=specials) if specials else [text]
        )
        ids = []
        for part in parts:
            if part in special_ids:
                ids.append(special_ids[part])
            else:
                for piece in PRETOKENIZE_PATTERN.findall(part):
                    ids += self.vocabulary.merge(piece.encode())
        return ids


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that no piece crosses, so the spans between them encode independently.

    Boundaries fall where whitespace begins and where sentence punctuation follows a letter or digit.
    """
    is_space = _IS_SPACE[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[2:-1] &= (data[1:-1] < 0x80) | ~_MAY_PRECEDE_WIDE_SPACE[data[:-2]]
    is_boundary[1:-1] |= (
        _IS_SENTENCE_PUNCTUATION[data[1:]] & _IS_ALPHANUMERIC[data[:-1]]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else from U+0100 upwards."""
    substitutes = map(chr, range(0x100, 0x200))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


def _check_supported(document: dict) -> None:
    model = document["model"]
    pre_tokenizer = document["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = (
        model.get("type", "BPE") == "BPE"
        and not any(map(model.get, unsupported))
        and not document["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
    )
    if not is_plain_bpe:
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    for token in document["added_tokens"]:
        is_one_word = (
            len(
                _find_word_boundaries(
                    *texts_to_buffer(pa.array([f"a{token['content']}"]))
                )
            )
            == 2
        )
        if not is_one_word or any(map(token.get, ("single_word", "lstrip", "rstrip"))):
            raise ValueError(f"the added token {token['content']!r} is not supported")
