"""Byte-level BPE encoding and decoding of text columns with a compiled automaton."""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.llm import word_splitter
from indexloom.llm.arrays import Ragged, chunked_udf, make_struct_array
from indexloom.llm.frames import broadcast_model, with_struct_fields
from indexloom.llm.token_automaton import TokenAutomaton

# Bytes that map to themselves in a tokenizer file; the rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_SPECIAL_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer with an automaton for regular words and an id lookup for special tokens."""

    automaton: TokenAutomaton
    specials: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        """Load and compile a byte-level BPE file in the Hugging Face ``tokenizers`` format.

        Truncation and padding are ignored. Any other option that changes ids raises a ValueError.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_bpe(config)
        non_printable_bytes = [
            byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES
        ]
        byte_decoder = dict(enumerate(non_printable_bytes, 0x100))
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        labels = {
            token_id: text.translate(byte_decoder).encode("latin-1")
            for text, token_id in vocab.items()
        }
        labels |= {token_id: label for label, token_id in special_tokens.items()}
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in merges)
        automaton = TokenAutomaton.compile(
            [labels.get(token_id, b"") for token_id in range(max(labels) + 1)],
            [(vocab[left], vocab[right]) for left, right in pairs],
        )
        return cls(automaton, special_tokens)

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids, running the automaton once per distinct word."""
        words, words_per_text = word_splitter.split(
            Ragged.of(texts), list(self.specials)
        )
        dict_encoded = words.to_binary().dictionary_encode()
        word_tokens = self.automaton.encode(Ragged.of(dict_encoded.dictionary))
        word_indices = dict_encoded.indices.to_numpy()
        for special_token, token_id in self.specials.items():
            special_index = pc.index(dict_encoded.dictionary, special_token).as_py()
            if special_index >= 0:
                word_indices = np.where(
                    word_indices == special_index,
                    len(word_tokens.lengths),
                    word_indices,
                )
                word_tokens = Ragged(
                    np.append(word_tokens.values, np.int32(token_id)),
                    np.append(word_tokens.lengths, 1),
                )
        return word_tokens.take(word_indices).joined(words_per_text)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        byte_strings = self.automaton.decode(ids).to_binary().to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )


def encode(df: DataFrame, tokenizer: Tokenizer, text_col: str = "text") -> DataFrame:
    """Add an ``ids`` column with each text's untruncated token ids, matching ``tokenizers`` output.

    Special tokens are not inserted, but any that appear in the text map to their ids. Null or empty
    text yields an empty array. This is a row-wise transformation with no shuffle, so duplicates are
    preserved and empty input stays empty. Other columns are kept; an existing ``ids`` is replaced.
    """
    tokenizer_bc = broadcast_model(df.sparkSession, tokenizer)
    encode_udf = chunked_udf(
        lambda texts: tokenizer_bc.value.encode(texts).to_lists(), "array<int>"
    )
    return df.withColumn("ids", encode_udf(F.make_valid_utf8(text_col)))


def decode(df: DataFrame, tokenizer: Tokenizer, ids_col: str = "ids") -> DataFrame:
    """Decode token ids, including special tokens, into a ``decoded`` text column.

    Null and unknown ids are skipped, and a null array yields an empty string. Rows and other columns
    are preserved as in ``encode``.
    """
    tokenizer_bc = broadcast_model(df.sparkSession, tokenizer)
    decode_udf = chunked_udf(
        lambda id_lists: tokenizer_bc.value.decode(Ragged.of(id_lists)), "string"
    )
    return df.withColumn("decoded", decode_udf(F.col(ids_col)))


def round_trip(
    df: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Apply ``encode`` followed by ``decode``, using one Python worker instead of two."""
    tokenizer_bc = broadcast_model(df.sparkSession, tokenizer)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer_bc.value.encode(texts)
        return make_struct_array(
            ids=ids.to_lists(), decoded=tokenizer_bc.value.decode(ids)
        )

    round_trip_udf = chunked_udf(encode_and_decode, "ids array<int>, decoded string")
    return with_struct_fields(df, round_trip_udf(F.make_valid_utf8(text_col)))


def _require_plain_byte_bpe(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_supported = (
        config["model"].get("type") == "BPE"
        and not any(map(config["model"].get, _MODEL_OPTIONS))
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            any(map(token.get, _SPECIAL_TOKEN_OPTIONS))
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "Only plain byte-level BPE without a normalizer can be compiled."
        )
