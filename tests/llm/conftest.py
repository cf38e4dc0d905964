from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="boxroll-tests-", dir="/tmp"))
    return session


@pytest.fixture(scope="session")
def tokenizers() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up texts: nulls, empty and repeated rows, copies, a long text, an extra column."""
    words = " ".join(f"w{i * i % 997}" for i in range(3000))
    texts = [None, "", " ", "a", "same text here now", "same text here now", words, words[:4000] + " end", words, "Ünï cödé, 日本", "x y z " * 200]
    rows = [(i, t, "en", [None, "b", "a"][i % 3], None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], DOCUMENT + ", size long")
