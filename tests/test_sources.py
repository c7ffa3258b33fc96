"""Tests for parsing delivery and branch files. All malformed files and values are synthetic."""

import gzip
import random
from collections import Counter

import pytest

from tests.odd_tables import FILE_CONTENTS, HEADER
from tests.support import collect_multiset, settings, table
from visitplan.functions.parsing import parse_flag, parse_id
from visitplan.sources import branch_files
from visitplan.sources.branch_files import parse_files, read_files
from visitplan.sources.delivery import (
    MissingColumnError,
    read_eligibility,
    stage_delivery,
)
from visitplan.sources.tables import load_table

MONDAY_ONLY = ("1", "0", "0", "0", "0", "0")


def test_numeric_parsing_truncates_decimals_and_returns_null_for_invalid_input(spark):
    valid_inputs = {
        " +007 ": 7,
        "801975.0": 801_975,
        "0.5": 0,
        "-1.9": -1,
        "1.": 1,
        "0" * 30 + "2": 2,
    }
    invalid_inputs = [
        "",
        "x",
        ".5",
        "1e3",
        "1,494",
        "７",
        "7\n",
        "\t7",
        "--1",
        str(2**63),
        None,
    ]
    expected = {text: (value, value) for text, value in valid_inputs.items()}
    expected |= dict.fromkeys(invalid_inputs, (None, None)) | {
        str(2**31): (2**31, None)
    }
    input_df = table(spark, "text string", [(text,) for text in expected])
    parsed = input_df.select("text", parse_id("text"), parse_flag("text")).collect()
    assert {row.text: row[1:] for row in parsed} == expected


def test_delivery_columns_are_resolved_from_each_file_header(spark, tmp_path):
    reversed_header = ",".join(reversed(HEADER.lower().split(",")))
    (tmp_path / "plain.csv").write_text(f"{HEADER}\n1,a,1,0,0,0,0,0\n")
    (tmp_path / "odd name.csv").write_bytes(
        f'\ufeffnote,{reversed_header} ,product\r\nx,0,0,0,0,0,1,"b,""c""",2,other\r\n'.encode()
    )
    (tmp_path / "empty.csv").touch()
    expected = [("1", "a", *MONDAY_ONLY), ("2", 'b,"c"', *MONDAY_ONLY)]
    assert collect_multiset(read_eligibility(spark, str(tmp_path))) == Counter(expected)


def test_multiline_values_are_preserved_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "delivery.csv").write_bytes(
        f'{HEADER}\r\n1,"a\nb",1,0,0,0,0,0\r\n'.encode()
    )
    df = read_eligibility(spark, str(tmp_path), multiline=True)
    assert collect_multiset(df) == Counter([("1", "a\nb", *MONDAY_ONLY)])


@pytest.mark.parametrize("breaks", ["", "\n\r"])
def test_csv_staging_round_trips_arbitrary_text(spark, breaks):
    rng, alphabet = random.Random(13), f'"",{breaks} \t\\\0#aé\ufeff'
    rows = [
        tuple("".join(rng.choices(alphabet, k=size)) or None for size in range(8))
        for _ in range(2_000)
    ]
    rows += [("1", *row[1:])[::-1] for row in rows]
    staged = stage_delivery(table(spark, "eligibility_raw", rows))
    assert staged.multiline == bool(breaks)
    assert collect_multiset(read_eligibility(spark, *staged)) == Counter(rows)


def test_malformed_lines_do_not_affect_other_rows(spark, tmp_path):
    lines = [
        '1,"open,1,0,0,0,0,0',
        "2,short",
        "3,long,1,0,0,0,0,0,9",
        "4,d,1,0,0,0,0,0",
    ]
    (tmp_path / "delivery.csv").write_text("\n".join([HEADER, "," * 30_000, *lines]))
    monday_flags_df = read_eligibility(spark, str(tmp_path)).select(
        "customerid", "monday"
    )
    assert dict(monday_flags_df.collect()) == {
        None: None,
        "1": None,
        "2": None,
        "3": "1",
        "4": "1",
    }


@pytest.mark.parametrize("multiline", [False, True])
def test_excess_delimiters_do_not_fail_the_read(spark, tmp_path, multiline):
    lines = [HEADER, "," * 2_000_000, '"x",' * 300_000, "1,a,1,0,0,0,0,0"]
    (tmp_path / "delivery.csv").write_text("\n".join(lines))
    products_df = read_eligibility(spark, str(tmp_path), multiline).select("product")
    assert collect_multiset(products_df) == Counter([(None,), ("x",), ("a",)])


def test_header_detection_does_not_read_the_entire_file(spark, tmp_path):
    compressed = gzip.compress(HEADER.encode() + b"\n1,a,1,0,0,0,0,0" * 3_000_000)
    (tmp_path / "cut short.csv.gz").write_bytes(compressed[:-100])
    assert read_eligibility(spark, str(tmp_path)).first() == ("1", "a", *MONDAY_ONLY)


@pytest.mark.parametrize(
    ("first_line", "lacking"),
    [(HEADER.replace("FRIDAY", "Fri"), "friday"), ("1,a", "customerid")],
)
def test_missing_column_error_includes_file_and_column_names(
    spark, tmp_path, first_line, lacking
):
    (tmp_path / "good.csv").write_text(HEADER)
    (tmp_path / "bad.csv").write_text(f"{first_line}\n{HEADER}")
    with pytest.raises(MissingColumnError, match=f"bad.csv lacks: {lacking}"):
        read_eligibility(spark, str(tmp_path))


def test_branch_file_parsing_enforces_csv_quoting_rules(spark):
    text = 'Product,customerid\n"a,""b""",1\n"open,2\nmid"dle,3\n,4\nshort\nx,5,extra'
    parsed_df = parse_files(
        table(spark, "file_name string, csv_text string", [("f", text)])
    )
    assert [
        tuple(row)
        for row in parsed_df["product", "customerid", "well_formed"].collect()
    ] == [
        ('a,"b"', "1", True),
        (None, None, False),
        (None, None, False),
        (None, "4", True),
        ("short", None, False),
        ("x", "5", False),
    ]


def test_block_parsing_of_large_branch_files_matches_whole_file_parsing(
    spark, odd_dir, monkeypatch
):
    files_df = load_table(spark, odd_dir, "eligibility_files")
    expected = collect_multiset(parse_files(files_df))
    monkeypatch.setattr(branch_files, "LARGE_FILE_BYTES", 10)
    monkeypatch.setattr(branch_files, "BLOCK_LINES", 2)
    assert collect_multiset(parse_files(files_df)) == expected


def test_branch_files_parse_identically_from_directory_and_table(
    spark, tmp_path, either_route
):
    files = [
        (f"branch {index}+.csv", text or "") for index, text in enumerate(FILE_CONTENTS)
    ]
    for name, text in files:
        (tmp_path / name).write_bytes(text.encode())
    expected_df = parse_files(table(spark, "file_name string, csv_text string", files))
    assert collect_multiset(read_files(spark, str(tmp_path))) == collect_multiset(
        expected_df.selectExpr("*", "true")
    )


def test_corrupt_branch_files_are_flagged_without_failing_the_read(spark, tmp_path):
    text = "\n".join([HEADER, *(f"{n},a,1,0,0,0,0,0" for n in range(20_000))])
    compressed = gzip.compress(text.encode())
    files = {
        "whole.gz": compressed,
        "half.gz": compressed[: len(compressed) // 2],
        "junk.gz": b"not gzip",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    row_counts = collect_multiset(
        read_files(spark, str(tmp_path))["file_name", "file_complete", "well_formed"]
    )
    assert 0 < row_counts.pop(("half.gz", False, True)) < 20_000
    malformed_counts = {("half.gz", False, False): 1, ("junk.gz", False, False): 1}
    assert row_counts == {("whole.gz", True, True): 20_000, **malformed_counts}


def test_headers_are_detected_in_files_split_across_partitions(spark, tmp_path):
    lines = [
        f"{n},a,1,0,0,0,0,0" if n % 10 else "product,customerid" for n in range(200)
    ]
    (tmp_path / "large.csv").write_text("\n".join([HEADER, *lines]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 256}):
        for df in (
            read_eligibility(spark, str(tmp_path)),
            read_files(spark, str(tmp_path)),
        ):
            assert collect_multiset(df.select("product")) == {
                ("a",): 180,
                ("customerid",): 20,
            }
