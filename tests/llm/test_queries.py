import duckdb
import pyarrow.parquet as pq
import pytest

from tablewright.llm import queries
from tests.sql import assert_same_result, sql_file

EXPECTED_SCHEMAS = {
    queries.host_quality_rules: "n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean,host_rate:double",
    queries.substring_dedup: "n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.simhash_groups: "fingerprint:string,component_id:bigint",
    queries.benchmark_contamination: "contaminated:boolean,n_items:bigint,edit_distance:int,items:string",
    queries.suffix_array_dedup: "n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.curriculum_mix: "size:bigint,source_size:bigint,target:double,taken:bigint,positions:array<double>",
    queries.secret_findings: "n_assign:bigint,n_access:bigint,n_hex:bigint,"
    "base_sha256:string,spans:string,n_spans:bigint",
    queries.personal_data_findings: "n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
    "base_sha256:string,spans:string,n_spans:bigint",
    queries.ring_shards: "size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int",
    queries.line_quality_scores: "held_out:boolean,score:double,predicted:int",
    queries.benchmark_decontamination: "item_id:bigint,edit_distance:int",
    queries.tokenizer_alignment: "n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,n_best:bigint,"
    "count_sum:bigint,groups_sha256:string",
    queries.packed_pieces: "start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,sequence_id:bigint,"
    "offset:bigint",
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_expected_schema_and_no_rows(
    spark, sample_tables, tmp_path, query
):
    for filename in ("documents.parquet", "benchmark.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_tables}/{filename}").empty_table(),
            tmp_path / filename,
        )
    result_df = query(spark, str(tmp_path))
    assert (
        result_df.schema.simpleString()
        == f"struct<doc_id:bigint,{EXPECTED_SCHEMAS[query]}>"
    )
    assert result_df.collect() == []


@pytest.mark.parametrize(
    "query", [query for query in EXPECTED_SCHEMAS if sql_file(query).exists()]
)
def test_query_matches_reference_sql(spark, sample_tables, query):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_tables}/documents.parquet").create_view(
        "documents"
    )
    assert_same_result(
        query(spark, sample_tables), connection.sql(sql_file(query).read_text())
    )
