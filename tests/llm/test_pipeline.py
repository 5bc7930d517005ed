import re
from collections import Counter

import pytest

import corpus_pipeline
from tallyway.llm import __main__ as command_line
from tallyway.llm import queries
from tests.llm.corpora import make_documents, make_toxic_text, make_text, write_tables
from tests.support import get_executed_plan

NATIVE_JOBS = [queries.shard_assignments, queries.source_mix, queries.exact_copies]
OTHER_JOBS = [
    queries.languages,
    queries.license_findings,
    queries.page_texts,
    corpus_pipeline.run,
]


def test_each_stage_removes_exactly_the_expected_documents(
    spark, tmp_path, monkeypatch
):
    item = make_text("item", 30)
    toxic_ids = set(range(0, 300, 5))
    duplicate_ids = {301, 302}
    contaminated_ids = {303}
    texts = {
        doc_id: (
            make_toxic_text(doc_id, 80)
            if doc_id in toxic_ids
            else make_text(doc_id, 80)
        )
        for doc_id in range(300)
    }
    texts |= {
        301: texts[1],
        302: f"{texts[2]} ka",
        303: f"{make_text(303, 80)} {item[:150]}",
        304: None,
        305: "",
    }
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(250)] + [
        (251, None)
    ]
    data_dir = write_tables(tmp_path, labels=labels, benchmark=[(1, item)])
    rows = [
        (doc_id, text, ["a", "b", "c", None][doc_id % 4])
        for doc_id, text in texts.items()
    ]
    docs_df = make_documents(
        spark, [*rows, rows[3]], "doc_id long, text string, source string"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet", mode="overwrite")

    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(
            (docs.dtypes, docs.collect())
        ) or stage(spark, docs, sf_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    sharded_rows = corpus_pipeline.run(spark, data_dir).collect()

    assert all(dtypes == docs_df.dtypes for dtypes, _ in stage_inputs)
    _, non_toxic, deduped, decontaminated, mixed = (
        Counter(row.doc_id for row in input_rows) for _, input_rows in stage_inputs
    )
    assert non_toxic.keys() == texts.keys() - toxic_ids
    assert deduped == Counter(
        non_toxic.keys() - duplicate_ids
    ) and decontaminated == Counter(deduped.keys() - contaminated_ids)
    assert mixed.keys() < decontaminated.keys() and set(mixed.values()) == {1, 2}
    assert mixed.total() == pytest.approx(1.5 * decontaminated.total(), rel=0.02)
    assert Counter(row.doc_id for row in sharded_rows) == mixed
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(sharded_rows)


@pytest.mark.parametrize("job", NATIVE_JOBS + OTHER_JOBS, ids=lambda job: job.__name__)
def test_empty_tables_produce_empty_results(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=lambda job: job.__name__)
def test_native_jobs_avoid_python_udfs_and_cross_joins(spark, small_dir, job):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        get_executed_plan(job(spark, small_dir)),
    )


def test_cli_saves_result(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "start_session", lambda master: spark)
    command_line.main(["formatted_chats", small_dir, "--save", str(tmp_path / "chats")])
    assert (
        spark.read.parquet(str(tmp_path / "chats"))
        .first()
        .text.startswith("<|im_start|>")
    )
