"""Small corpora and brute-force answers. All texts here are made up for the tests."""

import os
import random
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support.frames import create_df

# Names that the operators use for internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = "row key node other start length ids count label lines dropped owner digest size tile segment a.b".split()
SYLLABLES = "an ble co de en fa gi ho in ju ka lo mi ne or pa qui re st tu".split()
STOP_WORDS = "the of and to in is".split()


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns to test for name collisions."""
    return add_conflicting_columns(create_df(spark, "doc_id long, text string", rows))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    tokens = [
        (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
        )
        for _ in range(words)
    ]
    return " ".join(token + "." * (i % 9 == 8) for i, token in enumerate(tokens))


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def encode_text(text: str | None, eos_token_id: int) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, eos_token_id]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
