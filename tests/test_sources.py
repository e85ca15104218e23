"""Tests for reading input tables, running user-supplied SQL and resolving scratch paths."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from offerlink import Sources, Streams
from offerlink.sources.folders import scratch_path
from offerlink.sources.frames import MissingColumnsError
from tests.support import to_multiset, day, create_df, values

DUE_DATE = day("2024-03-10")


@pytest.fixture
def sources(make_sources) -> Sources:
    return make_sources(
        audience_raw=[
            (DUE_DATE, "001", "7"),
            (DUE_DATE, "{x}", "8"),
            (None, "002", "7"),
        ]
    )


def test_parameter_binding_prevents_sql_injection(sources):
    sql = "SELECT account_id FROM audience_raw WHERE campaign_id_raw = :campaign"
    # Simulate a SQL injection attempt.
    result_df = sources.query(sql, ["audience_raw"], {"campaign": "7' OR '1' = '1"})

    assert (result_df.columns, values(result_df)) == (["account_id"], [])


def test_query_supports_ctes_ordering_braces_and_comments(spark, sources):
    sql = """
        WITH due AS (SELECT * FROM audience_raw WHERE due_date = :due)
        SELECT account_id = '{x}' FROM due ORDER BY campaign_id_raw DESC -- highest first
    """

    assert values(sources.query(sql, ["audience_raw"], {"due": DUE_DATE})) == [
        (True,),
        (False,),
    ]
    assert not spark.catalog.tableExists("audience_raw")


@pytest.mark.parametrize(
    "text",
    [
        "SELECT * FROM nothing",
        "SELECT nothing FROM audience_raw",
        "DROP TABLE audience_raw",
    ],
)
def test_query_rejects_unknown_identifiers_and_ddl(sources, text):
    with pytest.raises(AnalysisException):
        sources.query(text, ["audience_raw"])


@pytest.mark.parametrize("open_table", [Sources.read, Sources.stream])
def test_missing_column_raises(spark, sources, tmp_path, open_table):
    incomplete_df = sources.read("audience_raw").drop("campaign_id_raw")
    incomplete_df.write.parquet(str(tmp_path / "audience_raw.parquet"))

    with pytest.raises(MissingColumnsError, match="campaign_id_raw"):
        open_table(Sources(spark, str(tmp_path)), "audience_raw")


def test_reads_and_streams_table_partitioned_by_due_date(
    spark, sources, workspace, tmp_path
):
    audience_df = sources.read("audience_raw")
    audience_df.write.partitionBy("due_date").parquet(
        str(tmp_path / "audience_raw.parquet")
    )
    partitioned_sources = Sources(spark, str(tmp_path))

    Streams(workspace).campaign_volumes(
        partitioned_sources.stream("audience_raw", 1)
    ).awaitTermination()

    assert to_multiset(partitioned_sources.read("audience_raw")) == to_multiset(
        audience_df
    )
    volumes = to_multiset(workspace.volumes.read(), "due_date", "campaign_id")
    assert set(volumes) == {(DUE_DATE, 7), (DUE_DATE, 8), (None, 7)}


def test_numeric_ids_are_cast_to_strings_without_a_decimal_point(spark):
    schema = "DUE_DATE date, account_id long, campaign_id_raw int, loaded_at timestamp"
    input_df = create_df(spark, schema, [(DUE_DATE, 2**53 + 1, 7), (DUE_DATE, None, 7)])

    audience_df = Sources(spark, "/nowhere", {"audience_raw": input_df}).read(
        "audience_raw"
    )

    assert values(audience_df, "account_id") == [("9007199254740993",), (None,)]


def test_scratch_paths_are_unique_and_under_the_checkpoint_dir(spark):
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    first_path = scratch_path(spark, "a")
    second_path = scratch_path(spark, "a")

    assert first_path != second_path
    assert first_path.startswith(
        configured_dir or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "a")
