from __future__ import annotations

from collections import Counter
from random import Random

from corpus_pipeline import STAGES, run
from spokehouse.llm.corpus import SCHEMAS
from spokehouse.session import create_small_dataframe
from spokehouse.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(9)
    # The benchmark item and the low-quality documents are synthetic.
    benchmark_item = prose(rng, 30)
    create_small_dataframe(
        spark, [(1, benchmark_item), (2, None)], SCHEMAS["benchmark"]
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [
        (i, prose(rng, rng.randint(150, 250)), "en", ["a", "b", None][i % 3])
        for i in range(90)
    ]
    clean += [(None, prose(rng, 200), None, "a"), (90, prose(rng, 3000), "en", "a")]
    low_quality = [
        *enumerate([*EDGE_CASE_TEXTS, prose(rng, 99).replace(" ", "### ")], 100)
    ]
    duplicates = [
        (200, clean[0][1].replace(" ", "\t")),
        (201, f"{clean[-1][1]} end"),
        clean[1],
    ]
    contaminated = [(300, f"{prose(rng, 99)} {benchmark_item}")]

    docs_df = documents(spark, clean + low_quality + duplicates + contaminated)
    input_dtypes, ids_by_stage = docs_df.dtypes, []
    for _, stage in STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        ids_by_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    assert ids_by_stage[:3] == [
        Counter(row[0] for row in rows)
        for rows in (clean + duplicates + contaminated, clean + contaminated, clean)
    ]
    assert (
        set(ids_by_stage[3].values()) == {1, 2}
        and ids_by_stage[3].keys() < ids_by_stage[2].keys()
    )
    assert ids_by_stage[4] == ids_by_stage[3]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for name in ("documents", "benchmark"):
        create_small_dataframe(spark, [], SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result_df = run(spark, str(tmp_path))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
