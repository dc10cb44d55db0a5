"""Test helpers for generating synthetic text and small document DataFrames."""

import random
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi ren tor sul ve na dri pol fen gu".split()
_FUNCTION_WORDS = (
    "the the the a of and to in is was that for with on as by at from it".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    "It's they're we'VE I'd you'll 'rx 'lx ''s  's !'t 'r",
    "e\u0301 \u00c9 \u0130stanbul \u039f\u0394\u039f\u03a3 Stra\u00dfe \u00bd\u00b2 \u017f",
    "\u65e5\u672c\u8a9e \U0001f600\U0001f468\u200d\U0001f469 \ufeff\x00\x1c\x1f \U0001e5d0\U00010d4a",
    "a\u00a0b\u2003c\u0085d\u2028e   f\n\n\ng \n",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> <|endoftext| \n<|endoftext|><|endoftext|>",
    "12345 3.14 x86_64 --- === ...",
]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words mixed with about one-third English function words."""
    sentences = []
    while num_words > 0:
        sentence = [
            (
                rng.choice(_FUNCTION_WORDS)
                if rng.random() < 0.35
                else "".join(rng.choices(_SYLLABLES, k=3))
            )
            for _ in range(min(num_words, rng.randint(4, 14)))
        ]
        sentences.append(" ".join(sentence).capitalize() + ".")
        num_words -= len(sentence)
    return " ".join(sentences)


def add_typos(rng: random.Random, text: str, num_typos: int) -> str:
    """Replace ``num_typos`` randomly chosen words with placeholder typos."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_typos):
        words[index] = f"typo{rng.randrange(10**6)}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of documents. IDs default to a sequence starting at 0."""
    texts = list(texts)
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns plus one whose name needs quoting, each set to its own name."""
    return df.withColumns({name: F.lit(name) for name in (*column_names, "odd.name")})


def brute_force_components(
    nodes: Mapping[int, object], has_edge: Callable[..., bool]
) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component by comparing all pairs."""
    components = {node_id: node_id for node_id in nodes}
    for left, right in combinations(nodes, 2):
        if components[left] != components[right] and has_edge(
            nodes[left], nodes[right]
        ):
            min_label, max_label = sorted((components[left], components[right]))
            components = {
                node_id: min_label if label == max_label else label
                for node_id, label in components.items()
            }
    return components
