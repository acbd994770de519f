"""Small test corpora and shared helpers. All texts, including the malformed ones, are synthetic."""

import os
import random
import zlib
from functools import cache

import numpy as np
import pyarrow.parquet as pq
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import make_df, sample_dir

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """row rank key digest serial ids n_tokens start length fingerprint kept stratum signals cutoffs draw
    spans score position queue host path decoded text_sha256 text_hash count""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t ",
    "a",
    "it's  two\n\n lines \r\n",
    " \x0b\x0c\x1c\x85\xa0x\u2003 \u3000y\x00",
    "ÉCOLE école İ ß 語文 😀😀 <|endoftext|>",
    "12345 ?!",
    "x" * 30_000,
    " ".join(f"w{i % 9000}" for i in range(40_000)),
]
tricky_texts = strategies.text(
    " \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'stlaZé語の😀09.!_", max_size=30
)


def edge_case_rows() -> list[tuple]:
    """Return a row per edge-case text, plus a null ID, a duplicate row and an ID with two different texts."""
    rows = [
        (doc_id, text, None, ["a", None, "b"][doc_id % 3])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *rows,
        (None, "no id", "en", "a"),
        *[(50, "twice over", "en", "a")] * 2,
        (50, "same id", "en", None),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra conflicting columns. Omitted trailing fields default to null."""
    return with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [(*row, None, None)[:4] for row in rows])
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def read_sample_table(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_dir(scale)}/{name}.parquet").to_pylist()


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices("aeinorstlm", k=rng.randint(2, 8))) for _ in range(n_words)
    )


@cache
def _tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(text: str | None, eos_id: int) -> list[int]:
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, eos_id]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def token_ids_crc32(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""
    df.collect()
    n_shuffled = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            n_shuffled += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return n_shuffled
