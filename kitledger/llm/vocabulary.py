"""Parser for byte-level BPE vocabularies in the JSON format of the tokenizers library."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

DEFAULT_FILE = "byte_bpe_50k.json"
# Unsupported tokenizer options: they make a word's tokens depend on more than its bytes and the merge rules.
MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def read_tokenizer_file(path: str | None = None) -> str:
    """The checked content of a tokenizer file, by default `byte_bpe_50k.json` in the folder TOKENIZER_DIR."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds the default one."
        )
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    ).read_text(encoding="utf-8")
    if not _is_plain_byte_level(json.loads(tokenizer_json)):
        raise ValueError(
            f"{path or DEFAULT_FILE} is not a plain byte-level BPE tokenizer."
        )
    return tokenizer_json


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in MODEL_OPTIONS)
        and not any(
            token[option] for token in added_tokens for option in ADDED_TOKEN_OPTIONS
        )
        and not any(
            character.isspace()
            for token in added_tokens
            for character in token["content"]
        )
        and _byte_alphabet().keys() <= model["vocab"].keys()
    )


def _byte_alphabet() -> dict[str, int]:
    """Map alphabet characters to bytes. Visible Latin-1 bytes keep their code point; the rest use 256 and up."""
    invisible = [
        byte
        for byte in range(256)
        if not chr(byte).isprintable() or chr(byte).isspace()
    ]
    return {
        chr(256 + invisible.index(byte) if byte in invisible else byte): byte
        for byte in range(256)
    }


@dataclass(frozen=True)
class Vocabulary:
    """Mappings from token bytes to ids for regular and added tokens, plus the merge rules in priority order."""

    ids: dict[bytes, int]
    added: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]

    @classmethod
    def parse(cls, tokenizer_json: str) -> "Vocabulary":
        config = json.loads(tokenizer_json)
        to_latin1 = str.maketrans(_byte_alphabet())

        def to_bytes(token: str) -> bytes:
            return token.translate(to_latin1).encode("latin-1")

        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        return cls(
            {
                to_bytes(token): token_id
                for token, token_id in config["model"]["vocab"].items()
                if token not in added
            },
            {token.encode(): token_id for token, token_id in added.items()},
            [(to_bytes(left), to_bytes(right)) for left, right in merge_pairs],
        )

    def spellings(self) -> list[bytes]:
        """Return the token bytes for every id from 0 to the maximum. Unused ids map to empty bytes."""
        id_to_token = {
            token_id: token
            for vocab in (self.ids, self.added)
            for token, token_id in vocab.items()
        }
        return [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]
