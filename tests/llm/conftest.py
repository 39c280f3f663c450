import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.llm.corpora import (
    CLASHING_NAMES,
    DOCUMENT_SCHEMA,
    generate_edge_case_corpus,
    make_document_rows,
)


@pytest.fixture(scope="session")
def write_table(spark, tmp_path_factory):
    """Return a factory that writes a three-file Parquet table and returns its new data directory."""

    def write(rows, schema=DOCUMENT_SCHEMA, name="documents"):
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        table_dir = tmp_path_factory.mktemp("corpus") / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            records = [dict(zip(arrow_schema.names, row)) for row in rows[part::3]]
            pq.write_table(
                pa.Table.from_pylist(records, arrow_schema),
                table_dir / f"{part}.parquet",
            )
        return str(table_dir.parent)

    return write


@pytest.fixture(scope="session")
def documents(spark, write_table):
    """Return a DataFrame factory that adds columns colliding with the operators' internal names."""

    def create_df(rows, schema=DOCUMENT_SCHEMA):
        df = spark.read.parquet(f"{write_table(list(rows), schema)}/documents.parquet")
        extra_columns = [name for name in CLASHING_NAMES if name not in df.columns]
        return df.select("*", *(lit("mine").alias(name) for name in extra_columns))

    return create_df


@pytest.fixture(scope="session", params=["awkward", "sample"])
def corpus(request, write_table, sample_dir):
    """Return a data directory and its document rows as dicts, sorted by `doc_id`."""
    data_dir = (
        sample_dir
        if request.param == "sample"
        else write_table(make_document_rows(generate_edge_case_corpus()))
    )
    return (
        data_dir,
        pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist(),
    )
