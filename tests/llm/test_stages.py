import pytest

import corpus_pipeline
from tests.llm.support import create_documents_df
from tests.support import assert_rows, stopping_before
from tillroll.llm.stages import run_stages


@pytest.fixture
def job(spark, tmp_path):
    """Provide a callable that runs three filters on six documents and returns the executed stage names and final table."""
    create_documents_df(spark, [(doc_id, "text") for doc_id in range(6)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def run(last_condition="doc_id <> 3"):
        executed_stages = []

        def make_filter_stage(name, condition):
            def stage(spark, docs, data_dir):
                executed_stages.append(name)
                return docs.filter(condition)

            return name, stage

        stages = [
            make_filter_stage("first", "doc_id > 0"),
            make_filter_stage("second", "doc_id <> 5"),
            make_filter_stage("third", last_condition),
        ]
        paths = run_stages(spark, stages, str(tmp_path), f"{tmp_path}/out")
        return executed_stages, spark.read.parquet(paths["third"]).select("doc_id")

    return run


def test_interrupted_run_resumes_from_first_incomplete_stage(job):
    with stopping_before("/out/second/"):
        job()
    for expected in (["second", "third"], []):
        executed_stages, result = job()
        assert executed_stages == expected
        assert_rows(result, [(1,), (2,), (4,)])


@pytest.mark.parametrize("table, added", [("documents", [(9,)]), ("labels", [])])
def test_changed_input_reruns_all_stages(spark, tmp_path, job, table, added):
    _, previous_result = job()
    create_documents_df(spark, [(9, "text")]).write.mode("append").parquet(
        f"{tmp_path}/{table}.parquet"
    )
    executed_stages, result = job()
    assert executed_stages == ["first", "second", "third"]
    assert_rows(result, [(1,), (2,), (4,), *added])
    assert_rows(previous_result, [(1,), (2,), (4,)])


def test_stage_output_can_be_empty(job):
    assert_rows(job("false")[1], [])


def test_cli_prints_table_name_row_count_and_path(spark, tmp_path, monkeypatch, capsys):
    create_documents_df(spark, [(1, "a text"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/out"])
    name, row_count, path = capsys.readouterr().out.strip().split("\t")
    assert (name, row_count) == ("packing", "2 rows")
    assert_rows(
        spark.read.parquet(path).select("doc_id", "doc_tokens"), [(1, 3), (2, 1)]
    )
