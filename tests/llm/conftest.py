from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from assaylake.llm import personal_data
from assaylake.llm.personal_examples import generate_labelled_examples
from assaylake.sources.frames import create_local_df


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from rows, with ``doc_id`` and ``text`` columns by default."""
    return lambda rows, columns="doc_id bigint, text string": create_local_df(
        spark, rows, StructType.fromDDL(columns)
    )


@pytest.fixture(scope="session")
def corpus_tables(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def tagger(spark) -> personal_data.Tagger:
    return personal_data.train_tagger(generate_labelled_examples(spark))
