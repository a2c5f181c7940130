"""Tests for readers and writers. The edge-case file contents used here are synthetic."""

import csv
import gzip
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stocklane.errors import (
    InputError,
    MissingColumnsError,
    MissingTableError,
    UnsafeOutputError,
)
from stocklane.functions.cells import NULL_STRINGS
from stocklane.functions.months import Period
from stocklane.operators.audit.profile import profile_text_tables
from stocklane.plans.marts.jobs import mart_bridge
from stocklane.plans.staging.jobs import load_warehouse, screen_exports
from stocklane.plans.staging.queries import (
    coercion_loss_profile,
    conform_purchase_orders,
)
from stocklane.plans.statements import load_statement
from stocklane.session import temporary_settings
from stocklane.sources.catalog import RAW_TABLES
from stocklane.sources.delimited import DELIMITERS, detect_delimiter, read_delimited
from stocklane.sources.outputs import FORMATS, OutputFolder
from stocklane.sources.scratch import new_scratch_folder
from stocklane.sources.storage import Location, RecordLog
from stocklane.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_rows
from tests.reads import count_input_rows
from tests.stops import SimulatedClusterFailure, list_data_files, stop_before_record
from tests.tables import CLEAN_DIMENSIONS, create_df, order, sale, write_tables

EDGE_CASE_ROWS = [
    ("007", 'a "q"; b, c|d\te'),
    (" padded ", "line one\nline two\n"),
    ("#first", "ends in a backslash\\"),
    ('"', 'back\\"slash and quote'),
    ("箱 📦", "x" * 20_000),
    (None, None),
    ("x\r\ny", "ends in a return\r"),
]


def write_delimited_file(
    path, header, rows, delimiter=",", encoding="utf-8", line_end="\n"
):
    path.parent.mkdir(exist_ok=True)
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, delimiter=delimiter, lineterminator=line_end).writerows(
            [header, *rows]
        )
    return path


def export_warehouse(tables, folder):
    """Export every table as a spreadsheet-style CSV with capitalised headers, a BOM and semicolon delimiters."""
    for name, columns in RAW_TABLES.items():
        rows = pq.read_table(
            tables / f"{name}.parquet", columns=list(columns)
        ).to_pylist()
        header = [column.removeprefix("calendar_").title() for column in columns]
        write_delimited_file(
            folder / f"{name}.csv",
            header,
            [row.values() for row in rows],
            ";",
            "utf-8-sig",
        )
    return folder


def test_detects_most_frequent_delimiter_outside_quotes():
    assert detect_delimiter('"a,b,c";d') == ";"
    assert detect_delimiter("price, net|name|id") == "|"
    assert detect_delimiter("only") == ","


@pytest.mark.parametrize("delimiter", DELIMITERS)
@pytest.mark.parametrize(
    ("encoding", "line_end"), [("utf-8", "\n"), ("utf-8-sig", "\r\n")]
)
def test_delimited_text_is_read_unchanged(
    spark, tmp_path, delimiter, encoding, line_end
):
    path = write_delimited_file(
        tmp_path / "feed.csv",
        ["id", "re.marks"],
        EDGE_CASE_ROWS,
        delimiter,
        encoding,
        line_end,
    )
    df = read_delimited(spark, path)
    assert df.columns == ["id", "re.marks"]
    assert_rows(df, EDGE_CASE_ROWS)


def test_reads_quoted_header_after_bom(spark, tmp_path):
    (tmp_path / "feed.csv").write_text('"id";"name"\n"01";"x"\n', encoding="utf-8-sig")
    assert read_delimited(spark, tmp_path / "feed.csv").first().asDict() == {
        "id": "01",
        "name": "x",
    }


def test_blank_and_duplicate_headers_get_positional_names(spark, tmp_path):
    df = read_delimited(
        spark,
        write_delimited_file(
            tmp_path / "feed.csv", ["", "id", "ID", ""], [("0", "a", "b", "")]
        ),
    )
    assert df.first().asDict() == {"_c0": "0", "id": "a", "_c2": "b", "_c3": None}


def test_default_null_strings_become_null_unless_overridden(spark, tmp_path):
    path = write_delimited_file(
        tmp_path / "feed.csv",
        ["id", "region"],
        [("1", value) for value in NULL_STRINGS],
    )
    assert_rows(read_delimited(spark, path, ["region"]), [(None,)] * 19)
    assert (
        read_delimited(spark, path, missing=["NULL"]).filter("region = 'NA'").count()
        == 1
    )


def test_invalid_feed_errors_include_file_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="absent.csv"):
        read_delimited(spark, tmp_path / "absent.csv")
    with pytest.raises(MissingColumnsError, match="feed.csv lacks columns: b, c"):
        read_delimited(
            spark,
            write_delimited_file(tmp_path / "feed.csv", ["a"], []),
            ["a", "b", "c"],
        )
    (tmp_path / "blank.csv").touch()
    with pytest.raises(InputError, match="blank.csv has no header"):
        read_delimited(spark, tmp_path / "blank.csv")


def test_header_mismatch_between_files_fails_job(spark, tmp_path):
    write_delimited_file(tmp_path / "1.csv", ["a", "b"], [("1", "2")])
    write_delimited_file(tmp_path / "2.csv", ["b", "a"], [("2", "1")])
    with pytest.raises(Exception, match="header does not conform"):
        read_delimited(spark, tmp_path).collect()


@pytest.mark.parametrize(
    ("single_line", "last_row"), [(True, ("a", 'b"c')), (False, ("a", "b\nc"))]
)
def test_file_is_split_only_if_declared_single_line(
    spark, tmp_path, single_line, last_row
):
    rows = [(str(i), "text") for i in range(2000)] + [(None, None), last_row]
    path = write_delimited_file(
        tmp_path / "feed.tsv", ["id", "remarks"], rows, "\t", "utf-8-sig"
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        df = read_delimited(spark, path, single_line=single_line)
        assert (df.rdd.getNumPartitions() > 1) == single_line
        assert_rows(df, rows)


def test_accepts_quotes_in_unquoted_fields_and_short_records(spark, tmp_path):
    (tmp_path / "feed.csv").write_bytes(
        b'a,b,c\n5" pipe,"one\ntwo",3" bolt\n\nshort\n1,2,"last"'
    )
    expected = [
        ('5" pipe', "one\ntwo", '3" bolt'),
        ("short", None, None),
        ("1", "2", "last"),
    ]
    assert_rows(read_delimited(spark, tmp_path / "feed.csv"), expected)


@pytest.mark.parametrize("single_line", [False, True])
@pytest.mark.parametrize(
    ("records", "fault"),
    [
        (b"1,1,5,20\n", "surplus fields"),
        (b'1,"2,3\n4,5,6\n', "unclosed quote"),
        (b"1,2,\xe9\n", "not UTF-8"),
    ],
)
def test_malformed_record_fails_job_and_reports_file_name(
    spark, tmp_path, records, fault, single_line
):
    (tmp_path / "bad feed.csv").write_bytes(b"id,qty,amount\n" + records)
    with pytest.raises(Exception, match=f"bad feed.csv: {fault}"):
        read_delimited(spark, tmp_path, ["id"], single_line=single_line).filter(
            "id = 'other'"
        ).count()


def test_screening_loads_valid_feeds_and_keeps_previous_load_of_rejected_feed(
    spark, tmp_path
):
    landing_dir = tmp_path / "arrivals"
    loaded = OutputFolder(spark, tmp_path / "loaded")
    for name in ("sales", "stores"):
        write_delimited_file(landing_dir / f"{name}.csv", ["a", "b"], [("old", "1")])
    screen_exports(spark, landing_dir, loaded.location)
    (landing_dir / "sales.csv").write_text('a,b\n1,2,\n1\n1,2,3,"4')
    (landing_dir / "stores.csv").write_text("a;b\nnew\n")
    report = screen_exports(spark, landing_dir, loaded.location)
    assert_rows(
        report,
        [
            ("sales", False, 1, 1, 1, None, None, None),
            ("stores", True, 0, 1, 0, 1, 1, 3),
        ],
    )
    assert_rows(
        loaded.read("sales").union(loaded.read("stores")), [("old", "1"), ("new", None)]
    )
    faults = loaded.read("malformed_files").selectExpr(
        "endswith(file, 'sales.csv')", "fault"
    )
    assert_rows(faults, [(True, "surplus fields"), (True, "unclosed quote")])


@pytest.mark.parametrize("output_format", FORMATS)
def test_write_round_trips_and_overwrites_previous_output(
    spark, tmp_path, output_format
):
    doubles = (0.1 + 0.2, 1e300, -1e-7, 0.0, 12345678.9, None, 1.0)
    rows = [(*row, value) for row, value in zip(EDGE_CASE_ROWS, doubles, strict=True)]
    outputs = OutputFolder(spark, tmp_path / "new" / "folder", output_format)
    outputs.write("report", create_df(spark, "old int", [(1,)]))
    assert_rows(
        outputs.write(
            "report", create_df(spark, "id string, remarks string, x double", rows)
        ),
        rows,
    )


def test_write_never_overwrites_unrelated_paths(spark, tmp_path):
    user_file = write_delimited_file(tmp_path / "report" / "by-hand.csv", ["a"], [])
    spark.range(1).write.parquet(str(tmp_path / "fact_sales"))
    for name in ("report", "fact_sales", "", ".", "..", "a/b", "report/by-hand.csv"):
        with pytest.raises(UnsafeOutputError):
            OutputFolder(spark, tmp_path).write(name, spark.range(1))
    with pytest.raises(UnsafeOutputError):
        OutputFolder(spark, user_file.parent).write(user_file.name, spark.range(1))
    assert user_file.exists()


def test_record_log_rejects_concurrent_writer(spark, tmp_path):
    first = RecordLog(Location(spark, tmp_path))
    second = RecordLog(Location(spark, tmp_path))
    first.add({"by": "first"})
    with pytest.raises(FileExistsError):
        second.add({"by": "second"})
    assert RecordLog(Location(spark, tmp_path)).latest() == {"by": "first"}


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=Mock()
    )
    session = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert str(new_scratch_folder(session, "work")).startswith("hdfs:///scratch/work-")
    sc.setCheckpointDir.assert_called_once_with("hdfs:///scratch")
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(sparkContext=sc, conf={}), "work")


def test_scratch_folder_falls_back_to_warehouse_dir_in_local_mode():
    sc = SimpleNamespace(
        master="local[2]", getCheckpointDir=lambda: None, setCheckpointDir=Mock()
    )
    new_scratch_folder(
        SimpleNamespace(
            sparkContext=sc, conf={"spark.sql.warehouse.dir": "file:/data"}
        ),
        "work",
    )
    sc.setCheckpointDir.assert_called_once_with("file:/data/_scratch")


def test_warehouse_reads_typed_parquet_and_compressed_text(spark, tmp_path):
    pq.write_table(
        pa.table({"Store_ID": [7], "Is_DC": [float("nan")]}),
        tmp_path / "dim_store.parquet",
    )
    (tmp_path / "dim_channel.csv.gz").write_bytes(
        gzip.compress(b"Channel_ID|Channel_Name\n01|Web\n")
    )
    warehouse = Warehouse(spark, tmp_path)
    assert warehouse.table("dim_store").first().asDict() == {
        "store_id": "7",
        "is_dc": None,
    }
    assert warehouse.table("dim_channel").first().asDict() == {
        "channel_id": "01",
        "channel_name": "Web",
    }


def test_overwritten_file_is_read_with_new_schema(spark, tmp_path):
    assert "region" in Warehouse(spark, write_tables(tmp_path)).raw("dim_store").columns
    write_tables(tmp_path, without=["dim_store.region"])
    assert "region" not in Warehouse(spark, tmp_path).raw("dim_store").columns


def test_period_filter_keeps_nonstandard_date_keys(spark, make_tables):
    nonstandard_key = "it's \\ ${spark.app.name}"
    dim_date = [
        *CLEAN_DIMENSIONS["dim_date"] * 6,
        {"date_id": nonstandard_key, "yearmonth": "202506"},
    ]
    sales = [sale(date_id=key) for key in ("20241231", "20250101", nonstandard_key)]
    warehouse = Warehouse(spark, make_tables(dim_date=dim_date, fact_sales=sales))
    filtered_df = warehouse.raw("fact_sales", around=Period.year(2025))
    assert_rows(filtered_df.select("date_id"), [("20250101",), (nonstandard_key,)])
    assert warehouse.raw("fact_sales", around=Period.year(1999)).isEmpty()


def test_exports_produce_same_mart_directly_and_after_loading(
    spark, datasets, tmp_path
):
    tables = datasets["rough"]
    loaded = tmp_path / "loaded"
    exports = export_warehouse(tables, tmp_path / "exports")
    stats = {
        row.table_name: row for row in load_warehouse(spark, exports, loaded).collect()
    }
    for name, columns in RAW_TABLES.items():
        rows = pq.read_table(
            tables / f"{name}.parquet", columns=list(columns)
        ).to_pylist()
        non_null = [
            value
            for row in rows
            for value in row.values()
            if value not in (None, *NULL_STRINGS)
        ]
        null_count = len(rows) * len(columns) - len(non_null)
        assert stats[name] == (
            name,
            len(rows),
            len(columns),
            null_count,
            sum(map(len, non_null)),
        )
    for folder in (exports, loaded):
        assert_matches_sql(
            mart_bridge(spark, folder), tables, load_statement("mart_bridge")
        )


def test_load_does_not_rescan_parsed_rows(spark, make_tables, tmp_path):
    num_rows = 3000
    stats = []
    loaded = tmp_path / "50% of a+b"
    sales = [sale(), sale(product_id="N/A"), {}] * (num_rows // 3)
    exports = export_warehouse(make_tables(fact_sales=sales), tmp_path / "exports")
    # Spark's input metrics count the files and headers passed to the parser, not the parsed records.
    assert (
        count_input_rows(
            spark,
            lambda: stats.extend(load_warehouse(spark, exports, loaded).collect()),
        )
        < num_rows
    )
    assert {
        ("fact_sales", num_rows, 8, 9000, 34_000),
        ("fact_returns", 0, 7, 0, 0),
    } <= set(stats)
    stored = {name: OutputFolder(spark, loaded).read(name) for name in RAW_TABLES}
    assert_rows(profile_text_tables(stored), stats)
    assert (
        Location(spark, loaded / "fact_sales" / "_finished.json").read_json()["rows"]
        == num_rows
    )


def test_load_overwrites_interrupted_load_but_writes_nothing_for_malformed_export(
    spark, make_tables, tmp_path
):
    loaded = tmp_path / "loaded"
    with stop_before_record("fact_sales"), pytest.raises(SimulatedClusterFailure):
        load_warehouse(spark, make_tables(fact_sales=[sale()] * 3), loaded)
    exports = export_warehouse(make_tables(fact_sales=[sale()]), tmp_path / "exports")
    assert ("fact_sales", 1, 8, 0, 18) in load_warehouse(
        spark, exports, loaded
    ).collect()
    assert OutputFolder(spark, loaded).read("fact_sales").count() == 1

    files_before = list_data_files(loaded)
    with next(exports.glob("fact_returns*")).open("a") as export:
        export.write('"never closed')
    for target in (loaded, tmp_path / "new"):
        with pytest.raises(Exception, match="malformed export"):
            load_warehouse(spark, exports, target)
    assert list_data_files(loaded) == files_before and not (tmp_path / "new").exists()


def test_staged_output_is_rewritten_when_move_fails(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Location, "move_to", lambda *_: False)
    rows = [("a",), ("a",), (None,)]
    written = OutputFolder(spark, tmp_path).write_all(
        {"keys": create_df(spark, "k string", rows)}, draft_first=True
    )
    assert_rows(written["keys"], rows)


def test_load_writes_nothing_for_incomplete_exports(spark, make_tables, tmp_path):
    exports = make_tables(
        without=["dim_store.region", "fact_sales.net_sales", "dim_product.abc_class"]
    )
    with pytest.raises(MissingColumnsError) as exc_info:
        load_warehouse(spark, exports, tmp_path / "loaded")
    assert exc_info.value.missing == {
        "dim_store": ["region"],
        "fact_sales": ["net_sales"],
    }
    with pytest.raises(MissingTableError, match="dim_date"):
        load_warehouse(spark, tmp_path / "nowhere", tmp_path / "loaded")
    assert not (tmp_path / "loaded").exists()


def test_load_refuses_to_overwrite_source_exports(spark, make_tables):
    exports = make_tables()
    with pytest.raises(UnsafeOutputError):
        load_warehouse(spark, exports, f"file:{exports}/")


def test_missing_order_columns_are_typed_nulls_unless_required(spark, make_tables):
    optional = ["fact_purchase_orders.received_qty", "fact_purchase_orders.is_late"]
    orders = conform_purchase_orders(
        spark, make_tables(fact_purchase_orders=[order()], without=optional)
    )
    assert_rows(orders, [("O1", "1", "V1", "20250301", 10, None, 7, 7, None, 0, None)])
    assert {("received_qty", "double"), ("late_tristate", "int")} <= set(orders.dtypes)
    required = ["fact_purchase_orders.supplier_id", "fact_purchase_orders.date_id_po"]
    with pytest.raises(MissingColumnsError, match="supplier_id, date_id_po"):
        conform_purchase_orders(spark, make_tables(without=required))


def test_coercion_loss_profile_distinguishes_missing_from_unparseable(
    spark, make_tables
):
    raw_values = [
        ("1", "1"),
        (None, "t"),
        ("N/A", "1.0"),
        ("1,5", "y"),
        ("1,5", ""),
        (" ", "no"),
    ]
    orders = [order(order_qty=quantity, is_late=late) for quantity, late in raw_values]
    tables = make_tables(
        fact_purchase_orders=orders, fact_sales=[sale(net_sales="1e14")]
    )
    profile = {
        tuple(row[:2]): tuple(row[2:])
        for row in coercion_loss_profile(spark, tables).collect()
    }
    assert len(profile) == 30
    assert profile["fact_purchase_orders", "order_qty"] == (
        "number",
        6,
        2,
        3,
        1,
        0.5,
        "1,5",
    )
    assert profile["fact_purchase_orders", "is_late"] == (
        "flag",
        6,
        1,
        2,
        3,
        2 / 6,
        "1.0",
    )
    assert profile["fact_sales", "net_sales"] == ("money", 1, 0, 1, 0, 1, "1e14")
    assert profile["fact_returns", "return_qty"] == ("number", 0, 0, 0, 0, None, None)
