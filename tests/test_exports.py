"""Tests for reading CSV exports from binary columns and plain files. Malformed inputs are synthetic."""

import csv
import io
import random
from datetime import datetime

import pandas as pd
import pyarrow as pa
import pytest

from tests.support import (
    HEADER_LINE,
    assert_same_rows,
    create_files_df,
    physical_plan,
    read_report,
)
from tillwise.functions import parsing
from tillwise.operators import cleaning, file_checks
from tillwise.plans import ingest
from tillwise.queries import exports
from tillwise.runtime import create_local_dataframe
from tillwise.sinks.folder import OutputFolder
from tillwise.sources import csv_files, csv_lines, csv_text
from tillwise.sources.exports import HEADER, parse_exports
from tillwise.sources.tables import LINE_COLUMNS

RECORD = "1,K1,Mug,2,6/1/2024 9:05,2.5,7,Home\n"
PARSED_RECORD = ("1", "K1", "Mug", 2, "6/1/2024 9:05", 2.5, 7, "Home")


def build_csv_export(*records: str) -> bytes:
    return "".join([HEADER_LINE, *records]).encode()


MALFORMED = {
    b"": "empty",
    b"\n\n": "empty",
    RECORD.encode(): "header",
    build_csv_export().replace(b",", b";"): "header",
    build_csv_export(RECORD).replace(b"Country", b"Land"): "header",
    build_csv_export(RECORD) + b"\xe9": "decode",
    build_csv_export(RECORD * 50, RECORD.replace("Home", "Réunion"))
    .decode()
    .encode("latin1"): "decode",
    build_csv_export(RECORD, '1,K1,"never closed\n'): "inside a quoted field",
    build_csv_export(
        RECORD, RECORD.replace("Mug", '"Mug'), RECORD * 50
    ): "inside a quoted field",
    build_csv_export(RECORD, RECORD.replace("\n", ",\n")): "more than 8 fields",
    build_csv_export(
        RECORD * 50, RECORD.replace("\n", ",extra\n")
    ): "more than 8 fields",
    build_csv_export("2,A,m,1,12/1/2010 8:26,2.5,2,,,x\n"): "more than 8 fields",
}


@pytest.fixture(params=[2**27, 700], ids=["whole", "split"])
def block_bytes(request, spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield request.param
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_validate_files_reports_status_for_every_file(spark):
    malformed = list(MALFORMED)
    readable = {
        build_csv_export().strip(): (0, 0, 0),
        build_csv_export("\n", RECORD, "\r\n", RECORD.strip()): (2, 0, 0),
        build_csv_export("1,K1\n", " \n", '""\n'): (3, 3, 3),
        build_csv_export(
            RECORD.replace("6/1", "2/30"), RECORD.replace("Mug", '"two\nlines"')
        ): (2, 0, 1),
    }
    expected = [
        ("missing", None, None, None),
        *[("malformed", None, None, None)] * len(malformed),
        *(("readable", *counts) for counts in readable.values()),
    ]
    results = sorted(
        file_checks.validate_files(
            parse_exports(create_files_df(spark, [None, *malformed, *readable]))
        ).collect()
    )
    assert [
        (row.status, row.n_records, row.n_short, row.n_bad_dates) for row in results
    ] == expected
    assert all((row.reason is None) == (row.status == "readable") for row in results)


def test_unknown_encoding_rejects_file_without_failing_job(spark):
    assert (
        parse_exports(
            create_files_df(spark, [build_csv_export(RECORD)], encoding="no-such")
        )
        .first()
        .status
        == "malformed"
    )


@pytest.mark.parametrize(
    ("encoding", "delimiter"), [("latin1", ","), ("utf-8", ";"), ("latin1", "\t")]
)
def test_arbitrary_text_round_trips(spark, encoding, delimiter):
    rng = random.Random(0)
    tokens = [*'ab ,;\t"\\\n\r\x00\x85é£', "NA", "nan", "\r\n"]
    records = [
        ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in HEADER]
        for _ in range(300)
    ]
    records[0][2] = "long " * 40_000
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows([HEADER, *records])
    parsed_df = parse_exports(
        create_files_df(
            spark, [buffer.getvalue().encode(encoding)], encoding, delimiter
        )
    )
    expected = [
        [None if field in parsing.NULL_TOKENS else field for field in record]
        for record in records
    ]
    assert [
        list(row)
        for row in parsed_df.orderBy("record_no").select(*LINE_COLUMNS).collect()
    ] == expected


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            parsing.whole_number,
            {"12": 12, "12.0": 12, "-3": -3, " +4 ": 4, "9007199254740993": 2**53 + 1},
            ["12.5", "3 pcs", "1,000", "9" * 20, "1\n"],
        ),
        (
            parsing.decimal_number,
            {"2.49": 2.49, "14": 14.0, "-.5": -0.5, "1e-3": 0.001},
            ["2,49", "1d", "Infinity", "."],
        ),
        (
            parsing.sale_time,
            {
                "2/29/2024 0:08": datetime(2024, 2, 29, 0, 8),
                "03/10/2024 02:30": datetime(2024, 3, 10, 2, 30),
            },
            [
                "2/29/2023 1:00",
                "13/1/2024 1:00",
                "1/1/2024 24:00",
                "1/1/24 1:00",
                "2024-01-01 10:00",
                "1/1/2024 1:00 ",
            ],
        ),
    ],
    ids=["whole numbers", "decimals", "times"],
)
def test_unparseable_text_returns_null(spark, reader, readable, unreadable):
    text_df = create_local_dataframe(
        spark, zip([*readable, *unreadable]), "text string"
    )
    assert dict(
        text_df.select("text", reader("text")).collect()
    ) == readable | dict.fromkeys(unreadable)


def test_infers_column_types_per_file(spark):
    files = [
        build_csv_export(RECORD),
        build_csv_export(RECORD, 'C2,K1,NA," 3 ",x,1e3,,Home\n', f"3,K1,Mug,{2**63}\n"),
        build_csv_export(),
    ]
    rows = file_checks.infer_column_types(
        parse_exports(create_files_df(spark, files))
    ).collect()
    types = {
        (row.file_id, row.column_name): (row.inferred_type, row.n_nulls) for row in rows
    }
    assert len(types) == 2 * len(HEADER)
    assert [types[0, name][0] for name in ("InvoiceNo", "UnitPrice", "Country")] == [
        "bigint",
        "double",
        "string",
    ]
    drifted_types = [
        types[1, name]
        for name in ("InvoiceNo", "Description", "Quantity", "CustomerID")
    ]
    assert drifted_types == [("string", 0), ("string", 1), ("double", 0), ("double", 2)]


def test_head_and_tail_does_not_duplicate_overlapping_records(spark):
    sizes = [7, 12, 0]
    preview_df = file_checks.head_and_tail(
        parse_exports(
            create_files_df(spark, [build_csv_export(RECORD * n) for n in sizes])
        )
    )
    rows = [
        (file_id, record_no, record_no <= 5, record_no > n - 5, *PARSED_RECORD)
        for file_id, n in enumerate(sizes)
        for record_no in range(1, n + 1)
    ]
    assert_same_rows(preview_df, [row for row in rows if row[2] or row[3]])


def test_cleaning_accounts_for_every_file_and_record(spark, tmp_path):
    invalid_date_record = RECORD.replace("6/1", "6/31")
    files_df = create_files_df(
        spark,
        [
            build_csv_export(
                invalid_date_record, f"C{invalid_date_record}", RECORD, "1,K1\n"
            ),
            None,
            b"junk",
        ],
    )
    out = OutputFolder.at(spark, tmp_path)
    lines_df = ingest.store_clean_lines(ingest.load(files_df, out), out)
    assert_same_rows(
        lines_df,
        [(0, 3, "1", "K1", "Mug", 2, datetime(2024, 6, 1, 9, 5), 2.5, 7, "Home", 5.0)],
    )
    assert sorted(read_report(tmp_path / "refused_files").status) == [
        "malformed",
        "missing",
    ]
    assert read_report(tmp_path / "cleaning_audit").iloc[0].tolist() == [
        4,
        1,
        1,
        0,
        1,
        1,
        1,
    ]
    assert_same_rows(
        out.read_table("invalid_dates").select("record_no", "date_text"),
        [(1, "6/31/2024 9:05")],
    )


@pytest.fixture(scope="module")
def delivered(spark, tables):
    """Return the sample export files joined with their validation results."""
    validation_pdf = exports.validate_exports(spark, tables).toPandas()
    return list(
        pd.read_parquet(f"{tables}/export_files.parquet")
        .merge(validation_pdf, how="left")
        .itertuples()
    )


@pytest.fixture
def readable(delivered):
    return [file for file in delivered if file.status == "readable"]


def read_with_pandas(file, **options):
    dialect = {
        "sep": file.delimiter,
        "encoding": file.encoding,
        "keep_default_na": False,
    }
    return pd.read_csv(
        io.BytesIO(file.content), na_values=parsing.NULL_TOKENS, **dialect, **options
    )


def expected_file_status(file):
    if file.content is None:
        return "missing"
    try:
        first_row = read_with_pandas(file, header=None, dtype=str).iloc[0]
    except ValueError:
        return "malformed"
    return "readable" if tuple(first_row) == HEADER else "malformed"


def test_rejects_same_files_as_pandas(delivered):
    assert [file.status for file in delivered] == [
        expected_file_status(file) for file in delivered
    ]


def test_load_exports_matches_pandas(spark, tables, readable, tmp_path):
    expected = []
    for file in readable:
        pdf = read_with_pandas(file, dtype=str)
        is_invalid_date = pd.to_datetime(
            pdf.InvoiceDate, format="%m/%d/%Y %H:%M", errors="coerce"
        ).isna()
        assert (file.n_records, file.n_bad_dates) == (len(pdf), is_invalid_date.sum())
        for name, dtype in {
            "Quantity": "Int64",
            "UnitPrice": float,
            "CustomerID": "Int64",
        }.items():
            pdf[name] = pd.to_numeric(pdf[name], errors="coerce").astype(dtype)
        rows = pdf.astype(object).where(pdf.notna(), None).values
        expected += [
            (file.file_id, record_no, *row) for record_no, row in enumerate(rows, 1)
        ]
    assert_same_rows(exports.load_exports(spark, tables, tmp_path), expected)
    assert read_report(tmp_path / "shape").values.tolist() == [
        [len(expected), len(HEADER)]
    ]
    processed_file_ids = [
        *read_report(tmp_path / "refused_files").file_id,
        *(file.file_id for file in readable),
    ]
    assert sorted(processed_file_ids) == sorted(
        pd.read_parquet(f"{tables}/export_files.parquet").file_id
    )


def test_inferred_types_match_pandas(spark, tables, readable):
    spark_types = {"int64": "bigint", "float64": "double", "object": "string"}
    expected = [
        (file.file_id, name, spark_types[values.dtype.name], int(values.isna().sum()))
        for file in readable
        for name, values in read_with_pandas(file).items()
        if len(values)
    ]
    assert_same_rows(exports.infer_export_types(spark, tables), expected)


def test_read_csv_and_read_deliveries_load_same_rows(spark, tmp_path):
    text = (
        HEADER_LINE
        + RECORD
        + '2,K\\2,"Café ""bleu"",\nlarge",3.0,x,N/A,12346.0, Home \n'
        + "3,K3\n"
    )
    (tmp_path / "till.csv").write_bytes(text.replace(",", ";").encode("latin1"))
    read_options = {
        "path": tmp_path / "till.csv",
        "delimiter": ";",
        "encoding": "latin1",
    }
    expected = [
        PARSED_RECORD,
        ("2", "K\\2", 'Café "bleu";\nlarge', 3, "x", None, 12346, " Home "),
        ("3", "K3", *[None] * 6),
    ]
    assert_same_rows(
        csv_files.read_csv(spark, **read_options).select(*LINE_COLUMNS), expected
    )
    loaded_df = ingest.load(
        csv_files.read_deliveries(spark, **read_options), OutputFolder.at(spark)
    )
    assert_same_rows(loaded_df.select(*LINE_COLUMNS), expected)


@pytest.mark.parametrize("encoding", ["cp1252", "utf-8-sig", "utf-16"])
def test_read_csv_handles_quotes_and_newlines_across_partitions(
    spark, tmp_path, block_bytes, encoding
):
    rng = random.Random(0)
    tokens = [*'ab ,""\n\n\ré€', "\r\n", RECORD]
    texts = [
        "x" + "".join(rng.choices(tokens, k=rng.randrange(30))) for _ in range(150)
    ] + ["line\n" * 400]
    quoted_records = [
        RECORD.replace("Mug", '"' + text.replace('"', '""') + '"') for text in texts
    ]
    unescaped_quote_record = RECORD.replace("Mug", '7" plate').replace("\n", "\r\n\n")
    (tmp_path / "till 1.csv").write_bytes(
        unescaped_quote_record.join([HEADER_LINE, *quoted_records])
        .strip()
        .encode(encoding)
    )
    records_df = csv_files.read_csv(spark, tmp_path, encoding=encoding)
    assert (records_df.rdd.getNumPartitions() > 10) == (
        block_bytes < 1000 and encoding != "utf-16"
    )
    expected = enumerate(
        (description for text in texts for description in ('7" plate', text)), start=1
    )
    assert_same_rows(records_df.select("record_no", "description"), expected)


def test_csv_cleaning_plan_parses_each_field_once(spark, tmp_path):
    (tmp_path / "till.csv").write_bytes(
        build_csv_export(RECORD, RECORD.replace("6/1", "6/31"))
    )
    lines_df = cleaning.clean(
        ingest.to_invoice_lines(csv_files.read_csv(spark, tmp_path))
    )
    plan = physical_plan(lines_df).lower()
    assert (
        plan.count("rlike("),
        plan.count("regexp_extract("),
        plan.count("split("),
    ) == (2, 2, 0)
    assert_same_rows(
        lines_df.select("invoice_date", "total_price"),
        [(datetime(2024, 6, 1, 9, 5), 5.0)],
    )


@pytest.mark.parametrize("delimiter", [",", "\t", "|", "§"])
def test_arrow_batch_parser_matches_line_parser(delimiter):
    rng = random.Random(1)
    tokens = [
        *'aé ""\n\n\r\0\N{BYTE ORDER MARK}',
        *delimiter * 3,
        "\r\n",
        "a longer stretch",
    ]
    for _ in range(150):
        lines, batch_size = "".join(rng.choices(tokens, k=120)).split(
            "\n"
        ), rng.randrange(1, 20)
        expected = csv_text.iter_complete_records(
            (f"{line}\n" for line in lines), delimiter
        )
        batches = (
            pa.array(lines[start : start + batch_size])
            for start in range(0, len(lines), batch_size)
        )
        actual = []
        for records in csv_lines.iter_raw_records(batches, delimiter, ""):
            fields, n_fields = csv_lines.split_records(records, delimiter, 2, [0, 1])
            actual += zip(n_fields, *(values.to_pylist() for values in fields))
        assert actual == [(len(record), *record, None)[:3] for record in expected]


def test_read_csv_raises_with_name_of_malformed_file(spark, tmp_path, block_bytes):
    (tmp_path / "good.csv").write_bytes(build_csv_export(RECORD))
    for content, expected_error in MALFORMED.items():
        (tmp_path / "till.csv").write_bytes(content)
        with pytest.raises(Exception, match=f"till.csv is malformed.*{expected_error}"):
            csv_files.read_csv(spark, tmp_path).select("quantity").collect()


def test_read_csv_resolves_columns_by_name(spark, tmp_path, block_bytes):
    reordered_lines = [
        ",".join(["Note", *line.strip().split(",")[::-1]]) + "\n"
        for line in (HEADER_LINE, *[RECORD] * 40)
    ]
    (tmp_path / "a.csv").write_text("".join(reordered_lines))
    (tmp_path / "b.csv").write_bytes(build_csv_export(RECORD))
    assert_same_rows(
        csv_files.read_csv(spark, tmp_path).select(*LINE_COLUMNS), [PARSED_RECORD] * 41
    )


@pytest.mark.parametrize(
    ("text", "pattern"),
    [
        ("2024-03-10 02:30:00", None),
        ("2024-03-10T2:30", None),
        ("3/10/2024 2:30", None),
        ("10.3.24 2:30", "d.M.yy H:mm"),
    ],
)
def test_read_csv_supports_alternative_date_formats(spark, tmp_path, text, pattern):
    (tmp_path / "till.csv").write_bytes(
        build_csv_export(
            *(RECORD.replace("6/1/2024 9:05", date) for date in (text, "soon"))
        )
    )
    records_df = ingest.load_records(
        csv_files.read_csv(spark, tmp_path, date_format=pattern), OutputFolder.at(spark)
    )
    assert_same_rows(
        records_df.select("sold_at"), [(datetime(2024, 3, 10, 2, 30),), (None,)]
    )


def test_load_records_raises_when_file_has_no_parseable_dates(spark, tmp_path):
    (tmp_path / "good.csv").write_bytes(build_csv_export(RECORD))
    (tmp_path / "till.csv").write_bytes(build_csv_export(RECORD.replace("/", ".")))
    with pytest.raises(
        ValueError, match="No date in .*till.csv can be read, such as '6.1.2024 9:05'"
    ):
        ingest.load_records(csv_files.read_csv(spark, tmp_path), OutputFolder.at(spark))


def test_harmonize_merges_exports_with_different_schemas(spark, tmp_path):
    texts = [
        "Note,InvoiceDate,Country,Quantity,Country\n"
        "x,NA,€, 2 ,y\nx,13/2/2024\nx,1/2/2024T0:05:09\nx,2024-01-02 3:04\n",
        "InvoiceDate\n1/2/2024\n13/2/2024\n2024-1-2\n2024-01-02 1:00:60\n",
        "InvoiceDate\n31/2/2024\n13/2/2024\n",
        "Other\n",
        "InvoiceDate\n1/2/2024,x\n",
    ]
    contents = [b"\xef\xbb\xbf" + text.encode("cp1252") for text in texts] + [
        b"\x81",
        None,
    ]
    harmonized_df = ingest.harmonize(
        create_files_df(spark, contents, "cp1252"), OutputFolder.at(spark, tmp_path)
    )
    dates_by_file = {
        0: [
            None,
            datetime(2024, 2, 13),
            datetime(2024, 2, 1, 0, 5, 9),
            datetime(2024, 1, 2, 3, 4),
        ],
        1: [datetime(2024, 1, 2), None, None, None],
        2: [None, None],
    }
    expected = [
        (file_id, record_no, date)
        for file_id, dates in dates_by_file.items()
        for record_no, date in enumerate(dates, 1)
    ]
    assert_same_rows(
        harmonized_df.select("file_id", "record_no", "invoice_date"), expected
    )
    assert_same_rows(
        harmonized_df.where("country IS NOT NULL"),
        [(0, 1, None, None, None, 2, None, None, None, "€")],
    )
    assert sorted(read_report(tmp_path / "refused_files").file_id) == [4, 5, 6]
    assert read_report(tmp_path / "undated_files").file_id.tolist() == [2]
    layout = read_report(tmp_path / "file_layouts").set_index("file_id").loc[0]
    assert layout.extra_columns == "Note, Country" and layout.absent_columns.startswith(
        "InvoiceNo, StockCode"
    )
    assert len(pd.read_parquet(tmp_path / "unreadable_dates")) == 5


def test_harmonize_is_consistent_with_load_on_sample_data(spark, tables):
    loaded_df = ingest.to_invoice_lines(
        ingest.load(
            spark.read.parquet(f"{tables}/export_files.parquet"), OutputFolder.at(spark)
        )
    )
    harmonized_df = exports.harmonize_exports(spark, tables)
    assert (
        harmonized_df.dtypes == loaded_df.dtypes
        and loaded_df.dropna(subset="invoice_date").exceptAll(harmonized_df).isEmpty()
    )


@pytest.mark.parametrize("reader", [csv_files.read_csv, csv_files.read_deliveries])
def test_missing_file_error_includes_path(spark, tmp_path, reader):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        reader(spark, tmp_path / "absent.csv")
