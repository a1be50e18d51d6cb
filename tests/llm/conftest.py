import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tokenizers

from chaintally.llm.tokens import DEFAULT_TOKENIZER_FILE, Tokenizer


@pytest.fixture(scope="session")
def scattered(spark):
    """Return a session that splits even small tables across several partitions and many Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 23)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    rows = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.fixture(scope="session")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that encodes text to token ids directly with the `tokenizers` library."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
