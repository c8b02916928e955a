"""Small synthetic corpora and helpers for the tests."""

import random
import zlib
from collections.abc import Iterable

import numpy as np
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkmail.llm.tokenizer import resolve_tokenizer_path
from tests.support import table

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\v\f ",
    "one",
    "One two",
    "  leading and trailing  \n",
    "it's  they'LL \u00a0 wide\u2003 spaces\u3000\nend\u0085 x",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße e\u0301 \u0301x ﬁ 𝒳 🙂🙂 日本語のテキスト",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <s> </s> ▁marked▁ ▁",
    "nul\x00 byte \x1c separator\r\nwindows;\r\n",
    "x" * 3000,
    " " * 70 + "indented" + "=" * 90,
]

# Output and temporary column names used by the operators, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "size",
    "shard",
    "slot",
    "part",
    "_part",
    "_key",
    "_bytes",
    "_rows",
    "digest",
    "holder",
    "fingerprint",
    "component_id",
    "_text_hash",
    "_copy",
    "_salt",
    "n_words",
    "kept",
    "_counted",
    "_assessment",
    "prediction",
    "_prediction",
    "score",
    "ids",
    "n_tokens",
    "start",
    "count",
    "rank",
    "_rank",
    "_run",
    "block",
    "cell",
    "host",
    "rule",
    "held",
    "tie",
    "_tie",
    "dotted.name",
)


def prose(seed: int, num_words: int, syllables: str = "ka lo mi nu re sa ti vo") -> str:
    """Generate random text with ten words per sentence and five sentences per line."""
    rng = random.Random(seed)
    parts = []
    for i in range(1, num_words + 1):
        word = "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        separator = "." if i == num_words else ".\n" if i % 50 == 0 else " "
        parts.append(word + (". " if i % 10 == 0 and separator == " " else separator))
    return "".join(parts)


def edge_case_rows() -> list[tuple]:
    """Return rows with unusual and very long texts, duplicate texts/rows/ids and boundary ids."""
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 60_000),
        *(prose(seed % 9, 40 * seed) for seed in range(1, 20)),
    ]
    docs = [(7 * i - 30, text) for i, text in enumerate(texts)]
    boundary_docs = [
        (2**63 - 1, "last"),
        (2**63 - 2, "last"),
        (-(2**63), "first"),
        (None, "no id"),
    ]
    return [*reversed(docs), docs[20], (docs[21][0], "same id"), *boundary_docs]


def rows_with_skewed_ids() -> list[tuple]:
    """Return rows where 40% have a null id and another 40% share a single id."""
    return [
        ((None, None, 502, 502, n)[n % 5], prose(n, 3 + n % 7)) for n in range(1000)
    ]


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    return table(spark, schema, rows)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def sort_by_id(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        text = (row[1] or "").encode()
        return row[0] is not None, row[0], zlib.crc32(text), text

    return sorted(rows, key=sort_key)


def reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    tokenizer = tokenizers.Tokenizer.from_file(
        str(resolve_tokenizer_path(tokenizer_name))
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
