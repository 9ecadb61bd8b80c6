from itertools import count

import pytest

from tests.llm.corpus import texts_as_rows, write_corpus
from tillflow.llm.tables import read_table


@pytest.fixture
def make_corpus(tmp_path):
    corpus_ids = count()
    return lambda **tables: write_corpus(
        tmp_path / f"corpus-{next(corpus_ids)}", **tables
    )


@pytest.fixture
def make_documents(spark, make_corpus):
    return lambda texts: read_table(
        spark, make_corpus(documents=texts_as_rows(texts)), "documents"
    )
