"""A backtracking byte-level BPE encoder that produces the same ids as standard BPE merging in linear time.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that their
concatenated text encodes to those two tokens. The encoder therefore takes the longest match at each position, and
falls back to shorter ones when it is incompatible with the previous token. Each prefix has a unique encoding, so a
position that led to a dead end is never retried.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from tokenizers.pre_tokenizers import ByteLevel

from featurekiln.llm.batches import (
    as_objects,
    unflatten_bytes,
    flatten_bytes,
    per_text,
    share,
    to_struct_array,
)
from featurekiln.llm.corpus import with_struct_fields
from featurekiln.llm.pieces import TOKEN_ID, PieceEncoder, pack_ids, pretokenize
from featurekiln.sources.files import read_text

NO_TOKEN = -1
UNMERGED = -1
NO_MERGE_RANK = 2**31
MAX_REMEMBERED_PAIRS = 150_000
MAX_REMEMBERED_PIECES = 300_000
# Tokenizer files map these bytes to the same code points, and all other bytes, in order, to U+0100 onwards.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def _bytes_to_unicode() -> dict[int, int]:
    non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    return {byte: byte for byte in PRINTABLE_BYTES} | {
        0x100 + index: byte for index, byte in enumerate(non_printable)
    }


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens", [])
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_pieces, _ = pretokenize(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    is_supported = (
        model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and all(chr(code_point) in model["vocab"] for code_point in _bytes_to_unicode())
        and not spec.get("normalizer")
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        and len(added_pieces) == len(added_tokens)
    )
    if not is_supported:
        raise ValueError(
            "Only plain byte-level BPE, without a normalizer or word marks, is supported."
        )


class MergeTable:
    """A vocabulary's BPE merge table, with a backtracking encoder."""

    def __init__(self, vocabulary: dict[str, int], merges: Sequence[Sequence[str]]):
        vocab_size = max(vocabulary.values()) + 1
        self._rank = [UNMERGED] * vocab_size
        self._parts = [(NO_TOKEN, NO_TOKEN)] * vocab_size
        self._pair_rank: dict[tuple[int, int], int] = {}
        self._compatible: dict[int, bool] = {}
        reachable = {
            text: token for text, token in vocabulary.items() if len(text) == 1
        }
        seen = set(reachable)
        for rank, (left, right) in enumerate(merges):
            if left + right in seen or not {left, right} <= seen:
                raise ValueError(
                    f"Each merge must make a new token from earlier ones, unlike {left!r} + {right!r}."
                )
            seen.add(left + right)
            token, pair = vocabulary[left + right], (
                vocabulary[left],
                vocabulary[right],
            )
            if left in reachable and right in reachable and self._stay_apart(*pair):
                reachable[left + right] = token
                self._rank[token], self._parts[token], self._pair_rank[pair] = (
                    rank,
                    pair,
                    rank,
                )

        self._length = [0] * vocab_size
        self._shorter = [NO_TOKEN] * vocab_size
        # Aho-Corasick reports matches by end position, so search in reverse to find the tokens by start position.
        self._backwards = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, token in reachable.items():
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._length[token] = len(text)
            self._shorter[token] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable),
                NO_TOKEN,
            )
            self._backwards.add_word(text[::-1], token)
        self._backwards.make_automaton()

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing both tokens' merges in reverse."""
        rank_limit = NO_MERGE_RANK
        while self._pair_rank.get((left, right), NO_MERGE_RANK) >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._parts[left][1]
            elif self._rank[right] == UNMERGED:
                return True
            else:
                # Merges of equal rank apply left to right, so the merge across the boundary wins a tie.
                rank_limit = self._rank[right] + 1
                right = self._parts[right][0]
        return False

    def _are_compatible(self, left: int, right: int) -> bool:
        """Check whether two adjacent tokens are compatible, caching the result."""
        cache_key = left << 32 | right
        is_compatible = self._compatible.get(cache_key)
        if is_compatible is None:
            if len(self._compatible) >= MAX_REMEMBERED_PAIRS:
                self._compatible.clear()
            is_compatible = self._compatible[cache_key] = self._stay_apart(left, right)
        return is_compatible

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a word that is already mapped to the vocabulary's alphabet."""
        longest_match: dict[int, int] = {}
        for reverse_index, token in self._backwards.iter(word[::-1]):
            longest_match.setdefault(reverse_index + 1, token)
        tokens = []
        dead_ends = set()
        remaining = len(word)
        token = longest_match.get(remaining)
        while remaining:
            next_remaining = remaining - self._length[token]
            if next_remaining not in dead_ends and (
                not tokens or self._are_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                remaining = next_remaining
                token = longest_match.get(next_remaining)
                continue
            while self._shorter[token] == NO_TOKEN:
                dead_ends.add(remaining)
                token = tokens.pop()
                remaining += self._length[token]
            token = self._shorter[token]
        return tokens


class ByteBpe:
    """A byte-level BPE tokenizer, loaded from a file in the format of the ``tokenizers`` library.

    That library is only used for pre-tokenization, so that both implementations classify characters the same way.
    """

    def __init__(self, spec: dict):
        _check_supported(spec)
        vocabulary = spec["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._merges = MergeTable(vocabulary, merges)
        self._added = {
            token["content"]: token["id"] for token in spec.get("added_tokens", [])
        }
        longest_first = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first or '(?!)'})")
        self._splitter = ByteLevel(add_prefix_space=False)
        self._pieces = PieceEncoder(self._encode_pieces, MAX_REMEMBERED_PIECES)

        byte_decoder = _bytes_to_unicode()
        id_to_bytes = {token: text.encode() for text, token in self._added.items()}
        for text, token in vocabulary.items():
            if token not in id_to_bytes:
                id_to_bytes[token] = text.translate(byte_decoder).encode("latin-1")
        # An Arrow array serves as an offset table: the concatenated token bytes plus each token's start offset.
        self._contents = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ByteBpe:
        return cls(json.loads(read_text(spark, path)))

    def _encode_piece(self, piece: str) -> list[int]:
        ids = []
        for part in self._added_pattern.split(piece):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for word, _ in self._splitter.pre_tokenize_str(part):
                    ids += self._merges.encode(word)
        return ids

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        return [pack_ids(self._encode_piece(piece)) for piece in pieces]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        return self._pieces.encode(texts).cast(pa.binary())

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to text."""
        ids, id_offsets = flatten_bytes(packed)
        if (id_offsets % TOKEN_ID.itemsize).any():
            raise ValueError(f"Packed ids take {TOKEN_ID.itemsize} bytes each.")
        data, offsets = flatten_bytes(self._contents.take(ids.view(TOKEN_ID)))
        texts = as_objects(
            unflatten_bytes(data, offsets[id_offsets // TOKEN_ID.itemsize])
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def encode_texts(
    docs: DataFrame, tokenizer: ByteBpe, text: str = "text", decode_again: bool = False
) -> DataFrame:
    """Add ``token_ids``, packed as little-endian uint32, and their ``decoded`` text if ``decode_again`` is set.

    Texts are encoded in full, without truncation, padding or inserted special tokens, and no shuffle is needed. A
    special token's literal string in a text is encoded as that token. Null text is treated as empty and has no ids.
    Duplicate rows are preserved, and empty input returns no rows.
    """
    broadcast = share(docs.sparkSession, tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        ids = broadcast.value.encode(texts)
        return to_struct_array(
            {"token_ids": ids}
            | ({"decoded": broadcast.value.decode(ids)} if decode_again else {})
        )

    return with_struct_fields(
        docs,
        per_text(
            encode,
            text,
            "token_ids binary" + (", decoded string" if decode_again else ""),
        ),
    )


def decode_ids(
    docs: DataFrame, tokenizer: ByteBpe, token_ids: str = "token_ids"
) -> DataFrame:
    """Add the ``decoded`` text of packed token ids, including special tokens.

    Null ids decode to an empty string and invalid UTF-8 to U+FFFD. An id beyond the vocabulary fails the job.
    """
    broadcast = share(docs.sparkSession, tokenizer)

    @arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        return broadcast.value.decode(packed)

    return docs.withColumn("decoded", decode(coalesce(token_ids, lit(b""))))
