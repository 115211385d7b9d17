"""Test that reading CSV files from disk matches parsing their lines. All malformed input is synthetic."""

import bz2

import pytest

from arrivalcast.errors import MissingInputError, SchemaError
from arrivalcast.jobs import ingest
from arrivalcast.operators.joins import fits_broadcast
from arrivalcast.queries import deliveries, deliveries_sql
from arrivalcast.schema import FLIGHT_COLUMNS, FLIGHT_TYPES, INTEGER_COLUMNS
from arrivalcast.sources.csv_checks import audit_integers, with_inferred_types
from arrivalcast.sources.csv_files import CsvFiles, read_by_position
from arrivalcast.sources.inputs import read_airports, read_planes
from tests import awkward
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    delivery_dir = tmp_path_factory.mktemp("delivered")
    awkward.write_files(delivery_dir, awkward.make_delivery_files())
    return CsvFiles.read(spark, [str(delivery_dir)])


@pytest.mark.parametrize(
    "job, statement",
    [
        (ingest.read_deliveries, deliveries_sql.TYPED_DELIVERIES),
        (ingest.rescue_deliveries, deliveries_sql.RESCUED_DELIVERIES),
        (ingest.check_deliveries, deliveries_sql.SCHEMA_CHECK),
        (
            lambda files: audit_integers(files, INTEGER_COLUMNS),
            deliveries_sql.INVALID_INTEGERS,
        ),
    ],
    ids=["typed", "rescued", "checked", "audited"],
)
def test_file_ingestion_matches_reference_sql(delivered, awkward_dir, job, statement):
    assert_matches_sql(job(delivered), statement, awkward_dir)


def test_logs_all_missing_columns_for_rejected_file(delivered, caplog):
    ingest.read_deliveries(delivered)
    (message,) = caplog.messages
    assert "lacking.csv" in message and message.endswith("Origin, Dest, TaxiOut")


def test_logs_one_message_per_invalid_file(delivered, caplog):
    ingest.check_deliveries(delivered)
    messages = {message.split()[0]: message for message in caplog.messages}
    assert len(caplog.messages) == len(messages)
    assert "missing: Dest, Origin, TaxiOut" in messages["lacking.csv"]
    assert "not integers: DepDelay" in messages["numbers.csv"]
    assert "wide.csv" not in messages


def test_loads_compressed_history_into_one_table(spark, tmp_path, reports):
    rows = [
        awkward.make_flight(FlightNum=number, TailNum=" None ") for number in range(6)
    ]
    for year, year_rows in (("2006", rows[:2]), ("2007", rows[2:])):
        lines = [awkward.CSV_HEADER, *map(awkward.csv_line, year_rows), ""]
        (tmp_path / f"{year}.csv.bz2").write_bytes(
            bz2.compress("\r\n".join(lines).encode())
        )
    history_df = ingest.load_history(
        spark, [str(tmp_path / "*.bz2")], str(tmp_path / "table")
    )
    assert history_df.dtypes == list(FLIGHT_TYPES.items())
    assert_same_rows(history_df, [row.values() for row in rows])
    assert "loaded 6 flights" in reports.text


def test_read_by_position_matches_read_by_name(spark, tmp_path):
    files = {
        name: lines
        for name, lines in awkward.make_delivery_files().items()
        if lines[0] == awkward.CSV_HEADER
    }
    awkward.write_files(tmp_path, files)
    by_name_df = CsvFiles.read(spark, [str(tmp_path)]).typed(FLIGHT_TYPES, keep=())
    assert_same_rows(read_by_position(spark, [str(tmp_path)], FLIGHT_TYPES), by_name_df)


def test_preserves_unicode_text_and_parses_only_ascii_digits(spark, tmp_path):
    (tmp_path / "odd.csv").write_bytes(
        "\ufeffn,s\n١٢,É…\U0001f600\n１２,\n12,".encode() + b"N\xe4"
    )
    df = read_by_position(spark, [str(tmp_path)], {"n": "int", "s": "string"})
    assert_same_rows(df, [(None, "É…\U0001f600"), (None, None), (12, "N\ufffd")])


def test_infers_types_compatible_with_all_files(spark, tmp_path):
    awkward.write_files(
        tmp_path,
        {
            "1.csv": ["a,b,c,d", "1,2,3,NA"],
            "2.csv": ["a,b,c,d,e", "3000000000,.5,x,4,"],
        },
    )
    df = with_inferred_types(CsvFiles.read(spark, [str(tmp_path)]))
    assert df.dtypes == list(
        zip("abcde", ["bigint", "double", "string", "int", "string"])
    )
    assert_same_rows(df, [(1, 2.0, "3", None, None), (3000000000, 0.5, "x", 4, None)])


def test_inferred_history_schema_matches_declared_schema(spark, data_dir):
    columns_sql = deliveries_sql.typed_columns_sql("fields[list_position(header, '@')]")
    statement = f"WITH {deliveries_sql.parse_csv_ctes('history_csv')} SELECT {columns_sql} FROM records"
    assert_matches_sql(
        deliveries.history_csv_inferred_load(spark, data_dir), statement, data_dir
    )


def test_header_applies_to_all_partitions_of_large_file(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 4096)
    awkward.write_files(
        tmp_path, {"large.csv": ["b,a", *(f"{n},{-n}" for n in range(5000))]}
    )
    df = CsvFiles.read(spark, [str(tmp_path)]).typed({"a": "int", "b": "int"}, keep=())
    assert df.rdd.getNumPartitions() > 5
    assert_same_rows(df, [(-n, n) for n in range(5000)])


def test_malformed_quotes_do_not_drop_records(spark, tmp_path):
    files = {"broken.csv": ["a,b", '1,"open', '2,"x"y"', '"', "4,fine"]}
    awkward.write_files(tmp_path, files)
    lines_df = spark.createDataFrame(
        awkward.make_arrow_table(awkward.make_line_rows(files), awkward.LINE_TYPES)
    )
    assert CsvFiles.from_lines(lines_df).typed({"a": "int"}).count() == 4
    assert CsvFiles.read(spark, [str(tmp_path)]).typed({"a": "int"}).count() == 4
    assert (
        read_by_position(spark, [str(tmp_path)], {"a": "int", "b": "string"}).count()
        == 4
    )


def test_empty_file_reports_all_columns_missing(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    (row,) = (
        CsvFiles.read(spark, [str(tmp_path)]).with_missing(FLIGHT_COLUMNS).collect()
    )
    assert (row.file_name, row.missing) == ("empty.csv", list(FLIGHT_COLUMNS))


def test_part_files_use_directory_name_only_with_parts_as_one(spark, tmp_path):
    spark.range(10, numPartitions=3).write.csv(
        str(tmp_path / "export.csv"), header=True
    )
    combined_files = CsvFiles.read(spark, [str(tmp_path)], parts_as_one=True)
    assert_same_rows(
        combined_files.typed({"id": "int"}), [("export.csv", n) for n in range(10)]
    )
    assert (
        CsvFiles.read(spark, [str(tmp_path)])
        .headers.select("file_name")
        .distinct()
        .count()
        == 3
    )


def test_readers_handle_tabs_and_thousands_of_extra_fields_consistently(
    spark, tmp_path
):
    files = {
        "odd.csv": [
            "a,b",
            "\t",
            "  ",
            "x,y" + ",z" * 21_000,
            '"p,q",r' + ',"z"' * 21_000,
        ]
    }
    awkward.write_files(tmp_path, files)
    lines_df = spark.createDataFrame(
        awkward.make_arrow_table(awkward.make_line_rows(files), awkward.LINE_TYPES)
    )
    schema = {"a": "string", "b": "string"}
    expected = [("\t", None), ("x", "y"), ("p,q", "r")]
    assert_same_rows(CsvFiles.from_lines(lines_df).typed(schema, keep=()), expected)
    assert_same_rows(
        CsvFiles.read(spark, [str(tmp_path)]).typed(schema, keep=()), expected
    )
    assert_same_rows(read_by_position(spark, [str(tmp_path)], schema), expected)


def test_wide_header_does_not_add_fields_to_other_files(spark, tmp_path):
    awkward.write_files(
        tmp_path,
        {
            "wide.csv": [",".join(map(str, range(21_000)))],
            "narrow.csv": ["a,b", '1,"2"'],
        },
    )
    assert_same_rows(
        CsvFiles.read(spark, [str(tmp_path)]).records.select("fields"), [(["1", "2"],)]
    )


def test_cells_use_column_names_from_their_source_file(spark, tmp_path):
    files = {
        "a.csv": ['"key",name', 'K1,"x, ""y"""', "K2", "K2", "NA, z ,surplus"],
        "b.csv": ["code", "007"],
    }
    awkward.write_files(tmp_path, files)
    records = [("K1", 'x, "y"'), ("K2", None), ("K2", None), (None, " z ")]
    expected_cells = [
        ("a.csv", record[0], *cell)
        for record in records
        for cell in zip(("key", "name"), record)
    ]
    assert_same_rows(
        CsvFiles.read(spark, [str(tmp_path)]).cells(),
        [*expected_cells, ("b.csv", "007", "code", "007")],
    )


def test_errors_identify_missing_and_unreadable_files(spark, tmp_path):
    with pytest.raises(MissingInputError, match="one.csv.*two.csv"):
        CsvFiles.read(spark, [str(tmp_path / "one.csv"), str(tmp_path / "two.csv")])
    (tmp_path / "damaged.csv.gz").write_bytes(b"not compressed at all")
    with pytest.raises(MissingInputError, match="damaged.csv.gz"):
        CsvFiles.read(spark, [str(tmp_path)])
    with pytest.raises(MissingInputError, match="damaged.csv.gz"):
        ingest.load_history(
            spark, [str(tmp_path / "damaged.csv.gz")], str(tmp_path / "table")
        )


def test_lookup_files_are_read_by_column_name(spark, tmp_path):
    lines = [
        '"long","lat","iata","name","city","state"',
        '-80.5,NA,"A1","The ""Big"" One","Here, There",S1',
        "1,2,A2",
    ]
    awkward.write_files(tmp_path, {"airports.csv": lines})
    path = str(tmp_path / "airports.csv")
    expected = [("A1", "Here, There", "S1", None, -80.5), ("A2", None, None, 2.0, 1.0)]
    airports_df = read_airports(spark, path)
    assert_same_rows(airports_df, expected)
    assert fits_broadcast(airports_df)
    with pytest.raises(SchemaError, match="tailnum, manufacturer, year"):
        read_planes(spark, path)
