"""Test ingestion of manually saved and edited CSV files. All data, including malformed lines, is synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from panelhouse import jobs
from panelhouse.errors import InputError, MissingInputError
from panelhouse.operators.cleaning import CleaningRules
from panelhouse.sources.saved_csv import CsvSource
from panelhouse.sources.warehouse import Warehouse
from tests.comparison import assert_rows_equal
from tests.sources import make_sample_tables

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def save(directory, **files):
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        Path(directory, f"{name}.csv").write_bytes(text.encode())
    return str(directory)


def format_csv_line(fields, separator, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


@pytest.mark.parametrize(
    ("line_ends", "quoted_break"),
    [
        (["\n"], "\r"),
        (["\r\n"], "\r"),
        (["\r"], "\r"),
        (["\n", "\r\n"], "\r\n"),
        (["\r\n", "\n"], "\r\n"),
    ],
)
def test_externally_written_csv_round_trips_exactly(
    spark, tmp_path, line_ends, quoted_break
):
    rng, tokens = random.Random(0), [*' \t\n";,\\#é', quoted_break]
    header = ['a;"b"\r\nc', "é\n", " padded "]
    records = [
        ["".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in header]
        for _ in range(3000)
    ]
    lines = [
        format_csv_line(fields, ";", rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        for fields in [header, *records]
    ]
    text = (
        "".join(
            line + rng.choice(line_ends) * rng.choice([1, 1, 2]) for line in lines[:-1]
        )
        + lines[-1]
    )
    csv_source = CsvSource(
        spark, f"{save(tmp_path, file=BYTE_ORDER_MARK + text)}/file.csv", ";"
    )
    assert csv_source.header == header
    assert [list(row) for row in csv_source.fields().collect()] == [
        [field or None for field in row] for row in records
    ]


def test_large_file_without_multiline_fields_is_partitioned_and_preserves_row_order(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    rng = random.Random(1)
    records = [
        ["".join(rng.choices(' \t",\\#é', k=rng.randint(0, 5))) for _ in "ab"]
        for _ in range(3000)
    ]
    lines = (
        format_csv_line(fields, ",", rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        for fields in records
    )
    text = "".join(line + rng.choice(["\n", "\r\n", "\r\n\r\n"]) for line in lines)
    source_dir = save(
        tmp_path,
        countries=f"{BYTE_ORDER_MARK}CodPais,Descripcion\n{text}",
        indicators="CodIndicador\n \n",
    )
    assert (
        CsvSource(spark, f"{source_dir}/countries.csv").fields().rdd.getNumPartitions()
        > 5
    )
    expected = [
        ("countries", n, entry or None, detail or None)
        for n, (entry, detail) in enumerate(records, 1)
    ]
    assert_rows_equal(
        jobs.import_parameter_files(spark, source_dir),
        [*expected, ("indicators", 1, " ", None)],
    )


def test_short_records_are_padded_but_extra_fields_and_mismatched_headers_fail(
    spark, tmp_path
):
    source_dir = save(
        tmp_path, short="\r\na,b\r\n1\r\n2,\r\n", long="a,b\n1,2\n1,Land, Rep. of\n"
    )
    assert_rows_equal(
        CsvSource(spark, f"{source_dir}/short.csv").fields(), [("1", None), ("2", None)]
    )
    with pytest.raises(SPARK_EXCEPTIONS):
        CsvSource(spark, f"{source_dir}/long.csv").fields().collect()
    with pytest.raises(InputError, match="two.csv has another header"):
        CsvSource(
            spark, save(tmp_path / "parts", one="a,b\n1,2\n", two="b,a\n1,2\n")
        ).fields().collect()


def test_schema_is_inferred_from_all_rows_of_all_part_files(
    spark, tmp_path, warehouse_dir
):
    columns = {
        "whole": (" +7 ", "-9223372036854775808", "integer"),
        "too_big": ("1", "9223372036854775808", "float"),
        "late_point": ("1", " 2. ", "float"),
        "exponent": (".5", "-1E2", "float"),
        "not_a_number": ("1", "NaN", "text"),
        "infinite": ("1", "1e999", "text"),
        "suffixed": ("1", "7.5f", "text"),
        "comma": ("1", "1,5", "text"),
        "tabbed": ("1", "\t1", "text"),
        "arabic": ("1", "٣", "text"),
        "spaces": ("007", " ", "text"),
        "unfilled": ("", '""', "text"),
    }
    header, repeated_line, last_line = (
        ";".join(fields) + "\n"
        for fields in [columns, *list(zip(*columns.values()))[:2]]
    )
    csv_dir = save(
        tmp_path / "figures.csv",
        first=header + repeated_line * 5000,
        second=header + last_line,
    )
    profile_df = jobs.import_saved_csv(spark, csv_dir, warehouse_dir, separator=";")
    assert_rows_equal(
        profile_df.select("header", "column_type"),
        [(name, dtype) for name, (*_, dtype) in columns.items()],
    )
    imported_df = spark.read.parquet(f"{warehouse_dir}/imports/figures/*").select(
        "whole", "late_point", "spaces"
    )
    assert_rows_equal(imported_df, [(7, 1.0, "007")] * 5000 + [(-(2**63), 2.0, " ")])


def test_import_preserves_unusual_headers_and_fields_and_reports_column_stats(
    spark, tmp_path
):
    long_text = 'é,"' * 100_000
    headers = [long_text, "a.`b`", "A.`B`", "", "_corrupt_record"]
    rows = [
        headers,
        [long_text, "1", "0.5", "🌍 ", "x"],
        ["", "2", "", "", "x"],
        ["", "2", "", "", "x"],
    ]
    source_dir = save(
        tmp_path,
        odd="\r\n".join(format_csv_line(row, ",", csv.QUOTE_MINIMAL) for row in rows),
    )
    column_stats = [
        ("text", 1, 2, None, len(long_text)),
        ("integer", 3, 0, 5 / 3, None),
        ("float", 1, 2, 0.5, None),
        ("text", 1, 2, None, 2),
        ("text", 3, 0, None, 3),
    ]
    expected = [
        (position, header, *stats)
        for position, (header, stats) in enumerate(zip(headers, column_stats), 1)
    ]
    assert_rows_equal(jobs.import_saved_csv(spark, f"{source_dir}/odd.csv"), expected)


def test_import_accepts_header_only_file_but_rejects_blank_or_missing_file(
    spark, tmp_path, warehouse_dir
):
    source_dir = save(tmp_path, bare="a,b", blank="\r\n")
    profile_df = jobs.import_saved_csv(spark, f"{source_dir}/bare.csv")
    assert_rows_equal(
        profile_df, [(1, "a", "text", 0, 0, None, 0), (2, "b", "text", 0, 0, None, 0)]
    )
    for name in ("blank", "nowhere"):
        with pytest.raises(MissingInputError, match=name):
            jobs.import_saved_csv(spark, f"{source_dir}/{name}.csv", warehouse_dir)
    assert not Path(warehouse_dir).exists()


def test_parameter_files_are_imported_as_strings_in_file_order_and_overwrite_previous_import(
    spark, tmp_path, warehouse_dir, caplog, as_if_large
):
    source_dir = save(
        tmp_path / "lists",
        countries=f'{BYTE_ORDER_MARK}CodPais\r\nNA\r\n\r\n zz \r\nNA\n""\n',
        indicators='Note,CodIndicador,Descripcion\nx,007,"a,\n""b"""\n,,\n\n',
        classes="Descripcion,IndicadorRentabilidad\r\nRentable,2",
    )
    expected = [
        ("countries", line_no, entry, None)
        for line_no, entry in enumerate(["NA", " zz ", "NA", None], 1)
    ]
    expected += [
        ("indicators", 1, "007", 'a,\n"b"'),
        ("indicators", 2, None, None),
        ("classes", 1, "2", "Rentable"),
    ]
    assert_rows_equal(
        jobs.import_parameter_files(spark, source_dir, warehouse_dir), expected
    )
    assert "selected.csv is absent" in caplog.text

    jobs.import_parameter_files(
        spark, save(source_dir, countries="CodPais\n"), warehouse_dir
    )
    stored_df = Warehouse(spark, str(tmp_path), warehouse_dir).read("run_parameters")
    assert_rows_equal(
        stored_df,
        [
            (line_id, name, *values)
            for line_id, (name, _, *values) in enumerate(expected[4:], 1)
        ],
    )


@pytest.mark.parametrize("job", [jobs.import_parameter_files, jobs.warehouse_load_run])
def test_all_parameter_file_errors_are_reported_before_any_write(
    spark, tmp_path, warehouse_dir, job
):
    source_dir = save(
        tmp_path / "lists",
        indicators="Codigo\n",
        classes="IndicadorRentabilidad\n",
        selected="Pais\n",
    )
    error_pattern = "countries.csv is missing.*indicators.csv lacks the columns CodIndicador.*classes.csv .* Descripcion.$"
    with pytest.raises(MissingInputError, match=error_pattern):
        job(spark, source_dir, warehouse_dir)
    assert not Path(warehouse_dir).exists()


def test_load_reads_csv_parameter_files_and_detects_changes(spark, source):
    source_dir = source()
    Path(source_dir, "run_parameters.parquet").unlink()
    save(
        source_dir,
        countries="CodPais\nAAAAA\nBBBBB\n",
        indicators="CodIndicador\nGDP.PC\n",
    )
    report_df = jobs.warehouse_load_run(
        spark, source_dir, rules=CleaningRules(thin_limit=0)
    )
    assert_rows_equal(
        report_df.filter("target_table = 'indicator_facts'"),
        [("indicator_facts", 3, 8, 1, 0, 11)],
    )
    old_fingerprint = Warehouse(spark, source_dir).input_identity(["run_parameters"])
    assert (
        Warehouse(spark, save(source_dir, countries="CodPais\nAAAAA\n")).input_identity(
            ["run_parameters"]
        )
        != old_fingerprint
    )


@pytest.fixture
def published(spark, frame, source, warehouse_dir):
    """Return a warehouse with four unassigned countries, the first two of which are in the selection file."""
    names = {1: "Aland", 2: "Béland", 3: "Cland, South", 4: "Dland"}
    countries = [
        (country_id, 3, 1, f"C{country_id}", name, "", "", 0.0, 0.0)
        for country_id, name in names.items()
    ]
    warehouse = Warehouse(spark, source(dim_country=countries), warehouse_dir)
    warehouse.file("selected").write(
        frame("country_id bigint, country_name string", list(names.items())[:2])
    )
    return warehouse


def get_labelled_country_ids(warehouse):
    labelled_df = jobs.label_from_selection(
        warehouse.spark, warehouse.source_dir, warehouse.folder, reset=True
    )
    return sorted(row.country_id for row in labelled_df.collect() if row.class_id == 3)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_manual_edits_to_selection_file_update_labels(published, line_end):
    [part_file] = Path(published.file("selected").path).glob("part-*")
    Path(f"{part_file}~").write_bytes(part_file.read_bytes())
    with open(part_file, "a", encoding="utf-8", newline=line_end) as f:
        f.write(',"Cland, South"\n\nDland\n')
    assert get_labelled_country_ids(published) == [1, 2, 3, 4]

    remaining_lines = [
        line
        for line in part_file.read_text("utf-8").splitlines()
        if "Aland" not in line and "Dland" not in line
    ]
    with open(part_file, "w", encoding="utf-8-sig", newline=line_end) as f:
        f.write("\n".join(remaining_lines))
    edited_bytes = part_file.read_bytes()
    assert get_labelled_country_ids(published) == [2, 3]
    assert part_file.read_bytes() == edited_bytes
    audit_df = published.read("audit_log").filter("step_name = 'label_countries'")
    assert_rows_equal(audit_df.select("rows_read", "rows_updated"), [(4, 4), (2, 2)])


def test_stale_checksum_is_ignored_and_malformed_line_leaves_labels_unchanged(
    spark, source, warehouse_dir
):
    warehouse = Warehouse(
        spark,
        source(dim_country=[(7, 3, 1, *make_sample_tables()["dim_country"][0][3:])]),
        warehouse_dir,
    )
    spark.range(1, numPartitions=1).write.csv(warehouse.file("selected").path)
    [part_file] = Path(warehouse.file("selected").path).glob("part-*")
    assert part_file.with_name(f".{part_file.name}.crc").exists()
    part_file.write_text("country_id,country_name\nAland, Rep. of\n7,Aland\n")
    with pytest.raises(InputError, match="'Aland' as a country_id"):
        get_labelled_country_ids(warehouse)
    assert not warehouse.table("dim_country").live_writes()
    part_file.write_text("note,country_name,country_id\nresaved,Renamed,7.0\n")
    assert get_labelled_country_ids(warehouse) == [7]
