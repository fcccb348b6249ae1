"""Tests for SQL parsing, typed filters, join validation and label encoding."""

import math
from decimal import Decimal

import pytest

from coppice.errors import JobError
from coppice.operators.entities import encode_labels, deduplicate_entities
from coppice.operators.joins import Relation, validate_relations
from coppice.operators.selection import Filter, apply_filters
from coppice.plans.query_text import parse_read_specs
from coppice.plans.reading import DeclaredColumn, ReadSpec, SourceTable
from coppice.queries.preparation import filter_limit_extract, prepare_training_set
from coppice.sources.catalog import FolderCatalog, SessionCatalog
from tests.helpers import physical_plan

FULL_TABLE_READ = ReadSpec((SourceTable("t0", "mart", "rows"),))
COLUMNS = [DeclaredColumn("id", "t0__id"), DeclaredColumn("x", "t0__a")]
PARAMETERS = {("p", "Int8"): 1, ("q", "Decimal(18, 4)"): 2.5}


@pytest.mark.parametrize(
    ("sql", "filters", "limit"),
    [
        ("SELECT t0.a AS x, t0.id AS id FROM mart.rows t0", (), None),
        (
            "select `a` x, id from rows where (a<>{p:Int8}) limit 5;",
            (Filter("t0__a", "<>", (1,)),),
            5,
        ),
        (
            "SELECT * FROM (SELECT a AS x, id FROM mart.rows AS t0 LIMIT 7) AS capped",
            (),
            7,
        ),
        (
            "SELECT a AS x, id FROM rows\nWHERE t0.b IN ({p:Int8}, {q:Decimal(18, 4)}) and c is not null",
            (Filter("t0__b", "IN", (1, 2.5)), Filter("t0__c", "IS NOT NULL")),
            None,
        ),
    ],
)
def test_parses_filters_and_limit_from_supported_sql(sql, filters, limit):
    assert parse_read_specs(sql, FULL_TABLE_READ, COLUMNS, PARAMETERS) == [
        ReadSpec(FULL_TABLE_READ.tables, (), filters, limit)
    ]


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT a AS x, id FROM rows WHERE a = {p:Int8} OR b = {p:Int8}",
        "SELECT a AS x, id FROM rows WHERE a = 1",
        "SELECT a AS x, id FROM rows WHERE NOT a = {p:Int8}",
        "SELECT a AS x, id FROM rows WHERE a + 1 = {p:Int8}",
        "SELECT a AS x, id FROM rows WHERE a = {p:Int8} ORDER BY id LIMIT 3",
        "SELECT a AS x, id FROM rows GROUP BY id",
        "SELECT a AS x, id FROM rows t0 JOIN others t1 ON t0.id = t1.id",
        "SELECT a AS x, id FROM rows LIMIT 3 OFFSET 2",
        "SELECT a AS x, id FROM others",
        "SELECT a AS x, id FROM elsewhere.rows",
        "SELECT a AS x, id FROM rows; DROP TABLE rows",
        "SELECT DISTINCT a AS x, id FROM rows",
        "SELECT b AS x, id FROM rows",
        "SELECT a AS x, a AS x, id FROM rows",
        "SELECT * FROM rows",
        "WITH r AS (SELECT 1) SELECT a AS x, id FROM rows",
    ],
)
def test_rejects_unsupported_sql(sql):
    with pytest.raises(JobError):
        parse_read_specs(sql, FULL_TABLE_READ, COLUMNS, PARAMETERS)


def test_sql_joins_must_match_declared_relations():
    join_spec = ReadSpec(
        (*FULL_TABLE_READ.tables, SourceTable("t1", "mart", "more")),
        (Relation("t0", "t1", "LEFT", (("id", "key"),)),),
    )
    sql = "SELECT a AS x, id FROM rows t0 LEFT JOIN mart.more AS t1 ON t1.key = t0.id"
    assert parse_read_specs(sql, join_spec, COLUMNS, {}) == [join_spec]
    for mismatched_sql in (
        sql.replace("LEFT ", ""),
        sql.replace("t0.id", "t0.a"),
        f"{sql} AND t0.a = t1.a",
    ):
        with pytest.raises(JobError, match="joins differ"):
            parse_read_specs(mismatched_sql, join_spec, COLUMNS, {})


def test_comparison_filters_exclude_null_and_nan(spark):
    df = spark.createDataFrame([(None,), (math.nan,), (math.inf,), (1.0,)], "x float")
    matches_by_operator = {
        op: [x for (x,) in apply_filters(df, [Filter("x", op, (1,))]).collect()]
        for op in ("!=", ">", "<=")
    }
    assert matches_by_operator == {"!=": [math.inf], ">": [math.inf], "<=": [1.0]}


@pytest.mark.parametrize(
    "test",
    [Filter("x", "=", ("1",)), Filter("name", "<", (1,)), Filter("X", "=", (1,))],
)
def test_rejects_filters_with_type_mismatch_or_unknown_column(spark, test):
    with pytest.raises(JobError):
        apply_filters(spark.createDataFrame([], "x int, name string"), [test])


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    plan = physical_plan(filter_limit_extract(spark, data_dir))
    assert "EqualTo(stat_month,202503)" in plan and "LessThanOrEqual(f9,500.0)" in plan
    assert "f116" not in plan


def test_folder_and_session_catalogs_resolve_tables(spark, tmp_path):
    spark.range(3).write.orc(str(tmp_path / "numbers.orc"))
    spark.range(4).createOrReplaceGlobalTempView("numbers")
    assert (
        FolderCatalog(spark, str(tmp_path), file_format="orc")
        .table("any", "numbers")
        .count()
        == 3
    )
    assert SessionCatalog(spark).table("global_temp", "numbers").count() == 4
    for table_name in ("absent", "../numbers"):
        with pytest.raises(JobError):
            FolderCatalog(spark, str(tmp_path)).table("any", table_name)


@pytest.mark.parametrize(
    "edges", [["ab"], ["bc", "ab"], ["ab", "bc", "ac"], ["ab", "ba"], ["ab", "bd"]]
)
def test_relations_must_join_each_table_exactly_once(edges):
    with pytest.raises(JobError):
        validate_relations(
            "abc",
            "a",
            [Relation(left, right, "INNER", (("id", "id"),)) for left, right in edges],
        )


def test_deduplication_keeps_first_row_per_entity_across_partitions(spark):
    rows = [
        (1, 5, "later"),
        (2, 4, "only"),
        (1, 3, None),
        (None, 1, "no entity"),
        (1, 3, None),
    ]
    deduplicated_df = deduplicate_entities(
        spark.createDataFrame(rows, "id int, no int, text string").repartition(5),
        "id",
        "no",
    )
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        (1, 3, None, 3),
        (2, 4, "only", 1),
    ]


def test_treats_numeric_labels_as_codes_and_flags_invalid_values(spark):
    df = spark.createDataFrame(
        [(Decimal(text),) for text in ("1.0", "0.5", "2")] + [(None,)], "y decimal(3,1)"
    )
    encoded = encode_labels(df, "y", {"no": 0, "yes": 1}).collect()
    assert list(map(tuple, encoded)) == [
        (1, None),
        (None, "UNKNOWN_LABEL"),
        (None, "UNKNOWN_LABEL"),
        (None, "NULL_LABEL"),
    ]


@pytest.mark.parametrize(
    "mapping", [{"a": 0, "b": 2}, {"a": 0, "b": 0}, {"a": False, "b": True}]
)
def test_label_codes_must_be_consecutive_integers_from_zero(spark, mapping):
    with pytest.raises(JobError):
        encode_labels(spark.createDataFrame([], "y string"), "y", mapping)


def test_invalid_labels_are_quarantined_without_values_or_raise_in_strict_mode(
    spark, data_dir, tmp_path
):
    exported_df = prepare_training_set(spark, data_dir, str(tmp_path))
    valid_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("training_set", "quarantine")
    )
    assert quarantine_df.columns == ["entity_id", "problem"]
    assert (
        quarantine_df.count() > 0
        and valid_df.count() + quarantine_df.count() == exported_df.count()
    )
    with pytest.raises(JobError, match="labels"):
        prepare_training_set(spark, data_dir, strict=True)
