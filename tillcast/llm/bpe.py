"""Text encoding and token id decoding with a byte-level BPE tokenizer."""

import json
import os
import re
from array import array
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from tillcast.errors import InvalidInputError, MissingInputError
from tillcast.llm.tasks import map_texts
from tillcast.llm.texts import binary_column, counts_to_offsets
from tillcast.llm.token_automaton import TokenAutomaton
from tillcast.sources import files

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Limits on entry count and segment length for each Python worker's token id cache.
MAX_CACHED_SEGMENTS = 400_000
MAX_CACHED_SEGMENT_LENGTH = 48

# Byte-level pre-tokenization pattern for Latin-1. Other text is split by the tokenizers library,
# because letter classification outside Latin-1 depends on the library's Unicode version.
_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
_DIGITS = "0-9²³¹¼-¾"
_SPACES = r"\t-\r \x85\xa0"
_LATIN_WORD = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_DIGITS}]+| ?[^{_SPACES}{_LETTERS}{_DIGITS}]+"
    f"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
)
# A space followed by non-whitespace always starts a word, regardless of the preceding text.
_SEGMENT_START = re.compile(r" (?=\S)")
# Bytes that map to themselves in a tokenizer file. The rest map to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Tokenizer:
    """Column functions backed by a compiled, broadcast tokenizer."""

    name: str
    codec: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Tokenizer":
        """Load a JSON file in the `tokenizers` format, by default from `$TOKENIZER_DIR`.

        Plain paths are local to the driver; URIs can point to any filesystem Spark supports.
        """
        path = str(
            path or os.path.join(os.environ.get("TOKENIZER_DIR", ""), DEFAULT_TOKENIZER)
        )
        uri = path if "://" in path else f"file://{Path(path).absolute()}"
        if not files.exists(spark, uri) or files.is_folder(spark, uri):
            raise MissingInputError(
                f"There is no tokenizer at {path}; is TOKENIZER_DIR set?"
            )
        codec = Codec.parse(files.read_bytes(spark, uri).decode())
        return cls(Path(path).stem, spark.sparkContext.broadcast(codec))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null returns an empty array.

        Special tokens are not added, but any that appear literally in the text map to their ids.
        """
        codec = self.codec

        def encode_texts(texts: pa.Array) -> pa.Array:
            return codec.value.encode(texts)

        return map_texts(encode_texts, "array<int>", text)

    def count(self, text: Column | str) -> Column:
        """Count the tokens that `encode` produces."""
        codec = self.codec

        def count_tokens(texts: pa.Array) -> pa.Array:
            return codec.value.encode(texts).value_lengths().cast(pa.int64())

        return map_texts(count_tokens, "long", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens.

        A null array decodes to an empty string, null and unknown ids are skipped, and invalid
        UTF-8 bytes become replacement characters.
        """
        codec = self.codec

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return codec.value.decode(id_lists)

        return map_texts(decode_ids, "string", ids)

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Encode and decode in one Python worker, returning a struct of `ids` and `decoded`.

        With `packed`, the ids are little-endian unsigned 32-bit integers in one binary value.
        """
        codec = self.codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts)
            decoded = codec.value.decode(ids)
            if packed:
                values = ids.values.to_numpy().astype("<u4")
                ids = binary_column(values, values.itemsize * ids.offsets.to_numpy())
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        ids_type = "binary" if packed else "array<int>"
        return map_texts(encode_and_decode, f"ids {ids_type}, decoded string", text)


@dataclass(frozen=True)
class Codec:
    """Executor-side codec holding the automaton, the id-to-bytes table and the special tokens."""

    automaton: TokenAutomaton
    labels: pa.Array
    specials: dict[str, int]

    @staticmethod
    @cache
    def parse(tokenizer_json: str) -> "Codec":
        """Compile a codec from the contents of a tokenizer file."""
        config = json.loads(tokenizer_json)
        _check_supported(config)
        non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = dict(enumerate(non_printable_bytes, start=256))

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        model = config["model"]
        vocabulary = {
            to_bytes(token): token_id for token, token_id in model["vocab"].items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [(to_bytes(left), to_bytes(right)) for left, right in pairs]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {token_id: label for label, token_id in vocabulary.items()}
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in special_tokens.items()
        }
        # Append an empty label as the fallback for unknown ids.
        labels = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )
        return Codec(TokenAutomaton.compile(vocabulary, merges), labels, special_tokens)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        encoded = [self._encode_text(text or "") for text in texts.to_pylist()]
        offsets = counts_to_offsets(
            np.array([len(ids) // 4 for ids in encoded])
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), np.int32)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text by concatenating the tokens' bytes."""
        unknown_id = len(self.labels) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        labels = self.labels.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = counts_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        byte_strings = pc.binary_join(
            pa.ListArray.from_arrays(offsets, labels), b""
        ).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    def __reduce__(self) -> tuple:
        return Codec, (self.automaton, self.labels, self.specials)

    @cached_property
    def _stretches(self) -> "_Stretches":
        return _Stretches(self.automaton)

    @cached_property
    def _special(self) -> re.Pattern:
        special_tokens = sorted(self.specials, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})")

    def _encode_text(self, text: str) -> bytes:
        encoded_parts = []
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                encoded_parts.append(array("i", [self.specials[part]]).tobytes())
            else:
                first, *rest = _SEGMENT_START.split(part)
                encoded_parts.append(self._stretches.encode(first))
                encoded_parts.extend(map(self._stretches.__getitem__, rest))
        return b"".join(encoded_parts)


class _Stretches(dict):
    """Lazy cache of packed token ids per text segment, encoded with a leading space."""

    def __init__(self, automaton: TokenAutomaton) -> None:
        super().__init__()
        self._automaton = automaton
        self._splitter = ByteLevel(add_prefix_space=False)

    def __missing__(self, segment: str) -> bytes:
        words = self._split(f" {segment}")
        # The first word is often already cached without its trailing punctuation.
        cached_ids = self.get(words[0][1:])
        ids = (
            self._packed(words)
            if cached_ids is None
            else cached_ids + self._packed(words[1:])
        )
        if len(self) >= MAX_CACHED_SEGMENTS:
            # Frequent words tend to be cached early, so evict the newest entries.
            for _ in range(MAX_CACHED_SEGMENTS // 4):
                self.popitem()
        if len(segment) <= MAX_CACHED_SEGMENT_LENGTH:
            self[segment] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Return the packed token ids of text that contains no special tokens."""
        return self._packed(self._split(text))

    def _split(self, text: str) -> list[str]:
        if text.isascii() or max(text) <= "ÿ":
            return _LATIN_WORD.findall(text)
        return [
            text[start:end] for _, (start, end) in self._splitter.pre_tokenize_str(text)
        ]

    def _packed(self, words: list[str]) -> bytes:
        ids: list[int] = []
        for word in words:
            ids += self._automaton.encode(word.encode())
        return array("i", ids).tobytes()


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise InvalidInputError("Only plain byte-level BPE tokenizers can be compiled")
