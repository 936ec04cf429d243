import os
import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import explain_plan


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture
def assert_scalable(monkeypatch) -> Callable[..., None]:
    """Check the query plans of a result and of every intermediate Parquet write for operators that scale poorly."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(explain_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def check_plans(result_df: DataFrame, jvm_only: bool = False) -> None:
        all_plans = "".join([*plans, explain_plan(result_df)])
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", all_plans
        )
        assert not (
            jvm_only and re.search("Python|Pandas|Arrow|ExistingRDD", all_plans)
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return check_plans
