"""Every query has a defined result on nulls, repeated rows and empty tables."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tallyline.llm import queries

# How many rows each query gives for the seven unruly ones, of which four are distinct.
EXPECTED_ROW_COUNTS = {
    queries.near_duplicate_components: 7,
    queries.url_verdicts: 7,
    queries.toxicity_scores: 7,
    queries.mixture_draws: 7,
    queries.quality_verdicts: 7,
    queries.personal_data_spans: 7,
    queries.exact_duplicate_groups: 7,
    queries.texts_without_repeated_lines: 7,
    queries.license_findings: 7,
}
JVM_ONLY_QUERIES = (
    queries.mixture_draws,
    queries.quality_verdicts,
    queries.personal_data_spans,
    queries.exact_duplicate_groups,
    queries.license_findings,
    queries.url_verdicts,
)


@pytest.mark.parametrize("query", EXPECTED_ROW_COUNTS, ids=lambda query: query.__name__)
def test_nulls_and_repeated_rows_with_sound_plans(
    spark, unruly_dir, query, monkeypatch
):
    plans, write = [], DataFrame.write.fget

    def noting_the_plan(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(rows)

    monkeypatch.setattr(DataFrame, "write", property(noting_the_plan))
    result = query(spark, unruly_dir)
    noting_the_plan(result)
    assert len(result.collect()) == EXPECTED_ROW_COUNTS[query]
    unwanted = ["Cartesian", "NestedLoop"]
    unwanted += (
        ["Python", "Arrow", "Pandas", "ExistingRDD"]
        if query in JVM_ONLY_QUERIES
        else []
    )
    assert not [word for word in unwanted if word in "".join(plans)]


@pytest.mark.parametrize(
    "query", [*EXPECTED_ROW_COUNTS, queries.packed_sequences], ids=lambda q: q.__name__
)
def test_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
