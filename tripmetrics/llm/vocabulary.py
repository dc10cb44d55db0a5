"""Byte-pair encoding (BPE) vocabularies, loaded from the JSON format of the ``tokenizers`` library."""

import json
import math
import os
import re
from pathlib import Path

NO_TOKEN = -1

# In a vocabulary file these bytes map to their own code points. The rest map to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_CODE_POINT_TO_BYTE = dict(enumerate(_UNPRINTABLE, start=0x100))

_NEVER_MATCH_PATTERN = r"[^\s\S]"

# End-of-word marker in a token's bytes. This byte never occurs in UTF-8.
WORD_END = b"\xff"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def token_to_bytes(token: str) -> bytes:
    """Convert a byte-level token string to the raw bytes it represents."""
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer.

    A token sequence is the encoding of its text if and only if every adjacent pair satisfies ``stay_apart``. This
    lets the encoder and the token counter work from left to right without replaying the merges.

    ``tokens`` maps each token's bytes to its id, with ``WORD_END`` appended for end-of-word tokens.
    ``beginnings`` holds the proper prefixes of all those byte strings.
    """

    def __init__(self, path: str):
        self.settings = json.loads(Path(path).read_text(encoding="utf-8"))
        model = self.settings.pop("model")
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(map(model.get, unsupported)):
            raise ValueError(f"{path} is not a plain byte-pair tokenizer")
        added_tokens = self.settings["added_tokens"]
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(f"{path} has added tokens that are not matched literally")

        vocab = model["vocab"]
        self.word_end = model.get("end_of_word_suffix") or ""
        self.specials = {token["content"]: token["id"] for token in added_tokens}
        self.special_pattern = (
            "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True)))
            or _NEVER_MATCH_PATTERN
        )
        self.names = {
            token_id: name for name, token_id in (vocab | self.specials).items()
        }

        base_tokens = {
            chr(code) + end
            for code in (*_PRINTABLE, *_CODE_POINT_TO_BYTE)
            for end in ("", self.word_end)
        }
        if not base_tokens <= vocab.keys():
            raise ValueError(f"{path} lacks a token for some byte")
        id_to_bytes = {
            vocab[name]: token_to_bytes(name[0]) + (WORD_END if name[1:] else b"")
            for name in base_tokens
        }
        self._origins = dict.fromkeys(id_to_bytes, (-1, NO_TOKEN, NO_TOKEN))
        self._ranks: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left = vocab[pair[0]]
            right = vocab[pair[1]]
            merged = vocab["".join(pair)]
            if (
                merged in self._origins
                or left not in self._origins
                or right not in self._origins
            ):
                raise ValueError(
                    f"the merges of {path} do not each make a new token from earlier ones"
                )
            # A token is unreachable if an earlier merge applies across the boundary between its two parts.
            if (
                left in id_to_bytes
                and right in id_to_bytes
                and self.stay_apart(left, right)
            ):
                id_to_bytes[merged] = id_to_bytes[left] + id_to_bytes[right]
            self._ranks[left, right] = rank
            self._origins[merged] = (rank, left, right)
        self.tokens = {
            raw: token_id
            for token_id, raw in id_to_bytes.items()
            if not raw.startswith(WORD_END)
        }
        self.beginnings = {raw[:end] for raw in self.tokens for end in range(len(raw))}
        self.longest = max(map(len, self.tokens))

    @property
    def splits_bytewise(self) -> bool:
        """Whether text reaches the standard byte-level split regex unmodified, so a space prefixes the next word."""
        pre_tokenizer = self.settings["pre_tokenizer"] or {}
        is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        return is_standard and not (
            pre_tokenizer["add_prefix_space"]
            or self.settings["normalizer"]
            or self.word_end
        )

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens' concatenated text encodes to the same pair. Any token may follow ``NO_TOKEN``.

        The merges that produced them are undone in reverse rank order. The pair is invalid if, at any step, the two
        tokens at the boundary have a merge that would have been applied earlier.
        """
        if left == NO_TOKEN:
            return True
        ranks = self._ranks
        origins = self._origins
        rank_limit = math.inf
        while ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, inner_left = origins[left]
            right_rank, inner_right, _ = origins[right]
            if left_rank > right_rank:
                left, rank_limit = inner_left, left_rank
            elif right_rank >= 0:
                # On equal ranks, the leftmost merge is applied first.
                right, rank_limit = inner_right, right_rank + 1
            else:
                return True
        return False
