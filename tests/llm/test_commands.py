"""Tests for the corpus CLI commands."""

from stocklane.cli import main
from stocklane.llm.__main__ import COMMANDS
from stocklane.sources.outputs import OutputFolder

COMMANDS_BY_NAME = {command.__name__: command for command in COMMANDS}


def test_writes_report_and_exits_with_code_2_on_missing_table(
    spark, sample_root, tmp_path, caplog
):
    caplog.set_level("INFO", "stocklane")
    options = [
        "--input-dir",
        str(sample_root / "sf0.001"),
        "--output-dir",
        str(tmp_path),
    ]
    assert main(["document_quality", *options], spark, COMMANDS_BY_NAME) == 0
    assert OutputFolder(spark, tmp_path).read("document_quality").count() == 200
    assert (
        main(["personal_data", "--input-dir", str(tmp_path)], spark, COMMANDS_BY_NAME)
        == 2
    )


def test_matches_pages_against_csv_blocklist(spark, tmp_path, caplog):
    caplog.set_level("INFO", "stocklane")
    pages = [
        (1, "https://WWW.a.example/x/?utm_source=feed"),
        (2, "https://a.example/y"),
        (3, None),
    ]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    (tmp_path / "block_list.csv").write_text(
        "url,reason\nhttp://a.example/x,takedown\n"
    )
    options = [
        "--input-dir",
        str(tmp_path),
        "--list-dir",
        str(tmp_path),
        "--output-dir",
        str(tmp_path / "out"),
    ]
    assert main(["listed_pages", *options], spark, COMMANDS_BY_NAME) == 0
    assert (
        OutputFolder(spark, tmp_path / "out").read("listed_pages").collect()
        == pages[:1]
    )
