"""Batch byte-pair encoding of words by depth-first traversal of their trie.

The encoding of a prefix is the encoding of a shorter prefix plus one token, so the traversal stores only the last
token at each depth of the current path. Shared prefixes are encoded once, and a word's token ids are recovered by
backtracking.
"""

from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmetrics.llm.vocabulary import NO_TOKEN, WORD_END, Vocabulary

# The length of the prefix shared with the previous path, and the full path to the leaf.
Branch = tuple[int, bytes]


def encode_words(
    words: pa.BinaryArray, vocabulary: Vocabulary, overrides: dict[bytes, list[int]]
) -> pa.ListArray:
    """Encode distinct words as token ids. ``overrides`` fixes the ids of words sharing no prefix with regular words."""
    order = pc.sort_indices(words)
    trie = _insert(words.take(order).to_numpy(zero_copy_only=False))
    return _traverse_trie(trie, vocabulary, overrides).take(pc.sort_indices(order))


def _insert(sorted_words: Iterable[bytes]) -> Iterator[Branch]:
    """Yield the trie's branches in depth-first order. Each sorted word adds one branch to the previous path."""
    previous_bits = -1
    for word in sorted_words:
        path = word + WORD_END
        path_bits = int.from_bytes(path, "little")
        diff_bits = path_bits ^ previous_bits
        yield (
            0 if previous_bits < 0 else ((diff_bits & -diff_bits).bit_length() - 1) // 8
        ), path
        previous_bits = path_bits


def _traverse_trie(
    trie: Iterable[Branch], vocabulary: Vocabulary, overrides: dict[bytes, list[int]]
) -> pa.ListArray:
    """Return the token ids for each leaf.

    The state at each depth holds the last token, its start depth, and the minimum start depth of any later token.
    Of the tokens ending at a given depth, exactly one does not merge with the token before it.
    """
    tokens = vocabulary.tokens
    token_prefixes = vocabulary.beginnings
    is_valid_pair = cache(vocabulary.stay_apart)
    ignored_suffix_len = 0 if vocabulary.word_end else len(WORD_END)
    states = [(NO_TOKEN, 0, 0)]
    ids, offsets = array("i"), array("i", [0])
    for branch_depth, path in trie:
        if path[:-1] in overrides:
            ids.fromlist(overrides[path[:-1]])
            offsets.append(len(ids))
            continue
        del states[branch_depth + 1 :]
        min_start = states[branch_depth][2]
        for end in range(branch_depth + 1, len(path) - ignored_suffix_len + 1):
            for start in range(min_start, end):
                token = tokens.get(path[start:end])
                if token is not None and is_valid_pair(states[start][0], token):
                    break
            while path[min_start:end] not in token_prefixes:
                min_start += 1
            states.append((token, start, min_start))

        reversed_ids, depth = [], len(states) - 1
        while depth:
            token, depth, _ = states[depth]
            reversed_ids.append(token)
        ids.fromlist(reversed_ids[::-1])
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))
