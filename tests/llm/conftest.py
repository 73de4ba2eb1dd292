from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from starloom.llm.queries import TRAINING_TOKENIZER
from starloom.llm.vocabulary import resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def library_ids():
    """A reference encoder that returns a full text's token IDs using the tokenizers library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TRAINING_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def odd_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, [])
