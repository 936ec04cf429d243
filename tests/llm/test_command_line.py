import pytest

from tests.llm.support import as_multiset, frame
from tickloom.llm.__main__ import JOBS, main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_job_writes_result_as_parquet(spark, tmp_path, tokenizer_file):
    frame(spark, [(1, "Hello world")]).write.parquet(f"{tmp_path}/documents.parquet")
    main(
        [
            "token_round_trip",
            "--data",
            str(tmp_path),
            "--tokenizer",
            tokenizer_file,
            "--result",
            f"{tmp_path}/out",
        ]
    )
    assert as_multiset(
        spark.read.parquet(f"{tmp_path}/out"), "doc_id", "n_tokens"
    ) == as_multiset([(1, 2)])
