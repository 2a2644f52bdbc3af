"""Tests for reading and writing text files and folders, and for retaining, replacing and resuming run outputs."""

import math
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import quote

import pytest
from pyspark.sql.functions import lit

from featurekiln import cli
from featurekiln.operators.frames import small_frame
from featurekiln.operators.labels import with_numeric_targets
from featurekiln.plans import (
    auction_tables,
    faces,
    retail,
    review_corpus,
    xrays,
)
from featurekiln.sources import files, folders, runs
from featurekiln.session import CSV_MULTILINE_CONF
from featurekiln.sources.delimited import (
    read_as_strings,
    read_delimited,
    read_label_file,
    write_delimited,
)
from featurekiln.sources.folders import write_files
from featurekiln.sources.runs import Run
from featurekiln.sources.tables import TABLES, read_table
from tests.comparison import assert_same_rows
from tests.conftest import settings


def lay_out(folder: Path, contents: dict[str, str]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def test_csv_round_trip_preserves_special_values(spark, output_dir):
    rows = list(
        enumerate(
            [
                " padded ",
                'a "b", c',
                "back\\",
                "two\nlines",
                "Ünï 😀",
                "#",
                None,
                "",
                "\x00",
            ]
        )
    )
    write_delimited(small_frame(spark, rows, "id int, text string"), output_dir)
    assert_same_rows(
        read_delimited(spark, output_dir, "id int, text string", multi_line=True), rows
    )


def test_csv_is_split_into_partitions_unless_multiline_is_enabled(spark, tmp_path):
    lines = "image,findings\n" + "".join(
        f'{row}" wide,"a, ""b"""\n' for row in range(2000)
    )
    lay_out(
        tmp_path,
        {"xray_index.csv": lines, "broken.csv": lines + '5" wide,"two\nlines"\n'},
    )

    def get_split_flag_and_row_count(df) -> tuple[int, int]:
        return (
            df.selectExpr("spark_partition_id() AS task")
            .selectExpr("count(DISTINCT task) > 1", "count(*)")
            .first()
        )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        assert get_split_flag_and_row_count(
            read_table(spark, str(tmp_path), "xray_index")
        ) == (True, 2000)
        for read in (read_as_strings, read_label_file):
            assert get_split_flag_and_row_count(
                read(spark, tmp_path / "xray_index.csv")
            ) == (True, 2000)
            assert get_split_flag_and_row_count(
                read(spark, tmp_path / "xray_index.csv", multi_line=True)
            ) == (False, 2000)
            assert get_split_flag_and_row_count(
                read(spark, tmp_path / "broken.csv")
            ) == (False, 2001)
        with settings(spark, {CSV_MULTILINE_CONF: "true"}):
            assert get_split_flag_and_row_count(
                read_table(spark, str(tmp_path), "xray_index")
            ) == (False, 2000)


def test_train_and_test_columns_are_matched_by_header(spark, tmp_path):
    contents = {
        "grocery_units_train.csv": "unit_sales,id,extra,sale_date\n2.5,1,x,2016-01-02\nn/a,2,y,2016-01-03\n",
        "grocery_units_test.csv": "id,sale_date\n3,2016-01-04\n",
    }
    units_df = read_table(spark, lay_out(tmp_path, contents), "grocery_units")
    assert units_df.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in TABLES["grocery_units"].schema
    ]
    expected = [(1, "train", 2.5), (2, "train", None), (3, "test", None)]
    assert_same_rows(units_df.select("id", "dataset", "unit_sales"), expected)
    assert (
        read_as_strings(spark, tmp_path / "grocery_units_train.csv").first().unit_sales
        == "2.5"
    )
    with pytest.raises(FileNotFoundError, match="stores"):
        read_table(spark, str(tmp_path), "stores")


def test_quotes_in_tsv_reviews_are_read_literally(spark, tmp_path):
    lines = 'review_id\tdataset\tfolder\tbody\n1\ttrain\tpos\t"The <i>best</i>, the \\"film\n2\ttrain\tneg\tA film"\n'
    folder = lay_out(tmp_path, {"movie_reviews.tsv": lines})
    assert (
        read_table(spark, folder, "movie_reviews").first().body
        == '"The <i>best</i>, the \\"film'
    )
    counts_df = review_corpus.clean_word_counts(spark, folder, stop_words=["the"])
    assert_same_rows(counts_df, [("best", 0, 1, 1), ("film", 1, 2, 2)])
    assert_same_rows(
        review_corpus.clean_word_counts(spark, folder, max_words=1), [("film", 0, 2, 2)]
    )


SALES_CSV_HEADER = "sales_id,sale_price,sale_date,auctioneer,machine_hours,model_desc\n"


def test_raw_export_is_ingested_without_data_loss(spark, tmp_path):
    lines = '1,9.5,11/16/2006 0:00,3.0,NaN," two\nlines, ""quoted"""\n2,1e3,2007-01-02 03:04:05,,0,""\n'
    auctions_df = auction_tables.ingest_raw_auctions(
        spark, lay_out(tmp_path, {"auctions.csv": SALES_CSV_HEADER + lines})
    )
    expected = [
        (1, 9.5, datetime(2006, 11, 16), 3, None, ' two\nlines, "quoted"'),
        (2, 1000.0, datetime(2007, 1, 2, 3, 4, 5), None, 0.0, None),
    ]
    assert_same_rows(auctions_df.select(SALES_CSV_HEADER.strip().split(",")), expected)


# Synthetic records, each deliberately malformed.
@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (
            "1,9.5,13/16/2006 0:00,3,,x",
            "sale_date cannot be read as timestamp_ntz: 13/16/2006",
        ),
        ("1,9.5,1/2/2006,3.5,,x", "auctioneer cannot be read as int: 3.5"),
        ("1,9.5,,3,,x", "sale_date must have a value"),
        ("1,9.5,1/2/2006,3,,x,surplus", "MALFORMED_RECORD"),
        ("1,9.5,1/2/2006", "MALFORMED_RECORD"),
    ],
)
def test_malformed_record_fails_ingestion(spark, tmp_path, line, complaint):
    with pytest.raises(Exception, match=complaint):
        auction_tables.ingest_raw_auctions(
            spark, lay_out(tmp_path, {"auctions.csv": SALES_CSV_HEADER + line})
        )


def test_quoted_newline_does_not_split_patient_record(spark, tmp_path):
    folder = lay_out(
        tmp_path, {"xray_index.csv": 'image,findings,patient_id\na,"Mass\n1,1",7\n'}
    )
    assert [
        row.patient_id for row in xrays.compute_patient_totals(spark, folder).collect()
    ] == ["7"]


def test_tab_in_review_fails_job_despite_column_pruning(spark, tmp_path):
    folder = lay_out(
        tmp_path,
        {
            "movie_reviews.tsv": "review_id\tdataset\tfolder\tbody\n1\ttrain\tpos\tfirst\tsecond\n"
        },
    )
    for job in (review_corpus.clean_word_counts, review_corpus.sentence_table):
        with pytest.raises(Exception, match="MALFORMED_RECORD"):
            job(spark, folder).collect()


@pytest.mark.parametrize("name", ["auctions", "movie_ratings", "xray_index"])
def test_csv_round_trip_preserves_edge_case_tables(cramped, odd_dir, tmp_path, name):
    TABLES[name].write_text(
        read_table(cramped, odd_dir, name), str(tmp_path / f"{name}.csv")
    )
    assert_same_rows(
        read_table(cramped, str(tmp_path), name), read_table(cramped, odd_dir, name)
    )


def test_regression_targets_require_four_numbers(spark, tmp_path):
    lines = f"image,labels\na,0; 7 ;7;-2.5\nb,1;058Y;;n/a\nc,1;2;3\nd,1;2;3;{'9' * 40}\ne,\n"
    targets_df = xrays.parse_regression_targets(
        spark, lay_out(tmp_path, {"labels.csv": lines}), separator=";"
    )
    assert_same_rows(
        targets_df,
        [
            ("a", [0.0, 7.0, 7.0, -2.5], 0),
            ("b", None, 3),
            ("c", None, 0),
            ("d", None, 1),
            ("e", None, 1),
        ],
    )


def test_single_labels_are_encoded_as_class_index(spark, tmp_path, output_dir):
    folder = lay_out(tmp_path / "in", {"labels.csv": "id,breed\n1,pug;pug\n2,Collie\n"})
    targets_df = xrays.build_label_matrix(spark, folder, output_dir, separator=";")
    assert_same_rows(
        targets_df, [("1", ["pug"], [0, 1], 1), ("2", ["Collie"], [1, 0], 0)]
    )
    assert_same_rows(
        Run.latest(spark, output_dir).load("classes"), [("Collie", 0), ("pug", 1)]
    )


def test_parses_numeric_labels(spark, tmp_path):
    labels_df = read_label_file(
        spark, lay_out(tmp_path, {"boxes.csv": "a,1 2.5\nb,\n"}), header=False
    )
    assert_same_rows(
        with_numeric_targets(labels_df, "labels").drop("labels"),
        [("a", [1.0, 2.5]), ("b", [])],
    )


def test_patient_overlap_is_detected_from_split_lists(spark, tmp_path):
    contents = {
        "xray_index.csv": "image,patient_id\na,007\nb,007\nc,7\n",
        "train_val_list.txt": "a\nmissing\n",
        "test_list.txt": "b\n",
    }
    patients_df = xrays.check_patient_overlap(spark, lay_out(tmp_path, contents))
    assert_same_rows(patients_df, [("007", "both", 1, 1), ("7", "test", 0, 1)])


def test_merging_csv_folder_adds_file_name_column(spark, tmp_path, output_dir):
    header = ",".join(TABLES["state_weather"].schema.names[1:])
    line = "2014-01-02,5,,,,,,,,,Rain\n"
    contents = {
        "North Side.csv": f"{header}\n{line}{line}",
        quote("Sü/d+1.x.csv", safe="+"): f"{header}\n{line}",
    }
    folder = lay_out(
        tmp_path / "in",
        contents | {"notes.txt": "not a table", "empty.csv": f"{header}\n"},
    )
    merged_df = retail.merge_weather_folder(spark, folder, output_dir)
    expected = [
        ("North Side", 5, "Rain"),
        ("North Side", 5, "Rain"),
        ("Sü/d+1.x", 5, "Rain"),
    ]
    assert_same_rows(
        merged_df.select("file_name", "max_temp", "weather_events"), expected
    )
    output_path = Run.latest(spark, output_dir).path("state_weather")
    assert_same_rows(TABLES["state_weather"].read_text(spark, output_path), merged_df)


# Synthetic corpus: four training reviews, two test reviews and some files that are not labelled reviews.
REVIEW_FILES = {
    "train/pos/1.txt": "good good\r\nfilm",
    "train/pos/2.txt": "",
    "train/neg/3.txt": "bad\N{NO-BREAK SPACE}film",
    "train/neg/4.txt": "bad",
    "train/neg/.hidden": "x",
    "train/unsup/5.txt": "unlabelled",
    "test/pos/6.txt": "Good new",
    "test/neg/7_2.txt": "bad",
}


def test_class_folders_load_one_document_per_file(spark, tmp_path, output_dir):
    reviews_df = review_corpus.load_class_folders(
        spark, lay_out(tmp_path / "a b", REVIEW_FILES), output_dir
    )
    expected = [
        (1, 1, "good good\r\nfilm", 3),
        (2, 1, "", 0),
        (3, 0, "bad\N{NO-BREAK SPACE}film", 2),
        (4, 0, "bad", 1),
    ]
    assert_same_rows(reviews_df.filter("dataset = 'train'").drop("dataset"), expected)
    assert {"dataset": "test", "n_documents": 2, "n_words": 3} in Run.latest(
        spark, output_dir
    ).load_json("totals")


def test_empty_files_are_listed(spark, tmp_path):
    paths = [f"cat/{i}.jpg" for i in range(10)]
    listing_df = folders.list_class_files(
        spark, lay_out(tmp_path, dict.fromkeys(paths, ""))
    )
    assert sorted(row.path for row in listing_df.collect()) == paths


def test_reads_paths_with_spark_special_characters(spark, tmp_path):
    included_files = {
        "_a/1.txt": "one",
        "_a/_2.txt": "two",
        "k=v/3.gz": "plain",
        "é [*]/4+5.txt": "four",
        "é [*]/6.txt": "",
    }
    skipped_files = dict.fromkeys(
        ["loose.txt", "_SUCCESS", "k=v/deeper/7.txt", "k=v/.hidden", ".git/8.txt"], "no"
    )
    documents_df = folders.read_class_documents(
        spark, lay_out(tmp_path / "set {1} 100%", included_files | skipped_files)
    )
    expected = [
        (path, Path(path).stem, Path(path).parent.name, text)
        for path, text in included_files.items()
    ]
    assert_same_rows(documents_df, expected)


def test_reads_class_folders_from_hadoop_filesystem(spark, tmp_path, viewfs):
    expected = review_corpus.load_class_folders(
        spark, lay_out(tmp_path, REVIEW_FILES)
    ).toArrow()
    assert_same_rows(review_corpus.load_class_folders(spark, viewfs), expected)


def test_files_of_unselected_classes_are_not_opened(spark, tmp_path):
    folder = lay_out(
        tmp_path, {"wanted/1.txt": "short", "other/2.txt": "too long to be read"}
    )
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "10"}):
        assert_same_rows(
            folders.read_class_documents(spark, folder, ["wanted"]).select("text"),
            [("short",)],
        )


def test_manifest_replaces_directory_listing(spark, tmp_path, monkeypatch):
    folder = lay_out(tmp_path, REVIEW_FILES) + "/train"
    expected = folders.read_class_documents(spark, folder, ["neg", "pos"]).toArrow()
    paths = [[name.removeprefix("train/")] for name in REVIEW_FILES] * 2 + [
        [None],
        ["loose.txt"],
        ["pos/.hidden"],
    ]
    small_frame(spark, paths, "path string").write.parquet(
        folders.get_manifest_path(folder)
    )
    monkeypatch.delattr(folders, "_scan")
    assert_same_rows(
        folders.read_class_documents(spark, folder, ["neg", "pos"]), expected
    )


def test_report_over_row_limit_loads_in_full(spark, output_dir, monkeypatch):
    monkeypatch.setattr(runs, "MAX_REPORT_ROWS", 2)
    with Run.start(spark, output_dir) as run:
        run.report("long", spark.range(5).withColumn("gap", lit(None).cast("int")))
    assert run.load_json("long") == [{"id": i, "gap": None} for i in range(5)]


def test_labelling_by_folder_skips_hidden_entries(spark, tmp_path):
    names = [
        "b/1.jpg",
        "b/.DS_Store",
        "B/2.jpg",
        "_a/3.jpg",
        ".ipynb_checkpoints/x",
        "readme.txt",
    ]
    labelled_df = faces.label_files_by_folder(
        spark, lay_out(tmp_path / "train", dict.fromkeys(names, ""))
    )
    assert_same_rows(
        labelled_df, [("2.jpg", "B", 0), ("3.jpg", "_a", 1), ("1.jpg", "b", 2)]
    )
    with pytest.raises(FileNotFoundError, match="does not exist"):
        faces.label_files_by_folder(spark, str(tmp_path / "missing"))
    with pytest.raises(FileNotFoundError, match="no class folder"):
        faces.label_files_by_folder(spark, str(tmp_path / "train" / "b"))


def test_write_files_rejects_existing_folder_and_path_traversal(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_files(spark.range(1), str(tmp_path), lit("a"), lit(b""))
    with pytest.raises(Exception, match="leads out"):
        write_files(spark.range(1), str(tmp_path / "new"), lit("../a"), lit(b""))


def test_failed_run_is_not_latest_until_resumed(spark, output_dir):
    with Run.start(spark, output_dir) as run:
        run.save_json("figure", 1)
    with pytest.raises(ZeroDivisionError), Run.start(spark, output_dir) as run:
        run.save_json("figure", 2)
        run.write("table", lambda folder: (files.make_folder(spark, folder), 1 / 0))
    assert Run.latest(spark, output_dir).load_json("figure") == 1

    with Run.start(spark, output_dir, resume=True) as run:
        run.save("table", spark.range(3))
    latest_run = Run.latest(spark, output_dir)
    assert (latest_run.load_json("figure"), latest_run.load("table").count()) == (2, 3)


def fail_before_write(monkeypatch, name: str) -> None:
    """Make the next job fail just before it writes the named output."""
    original_write = Run.write

    def failing_write(run, output_name, writer):
        if output_name == name:
            raise InterruptedError
        return original_write(run, output_name, writer)

    monkeypatch.setattr(Run, "write", failing_write)


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_cli_lists_and_runs_jobs(spark, small_dir, output_dir, capsys):
    cli.main(["list"])
    assert {"retail.feature_table", "smoothing.follow_sales"} <= set(
        capsys.readouterr().out.splitlines()
    )
    cli.main(["run", "ratings.top_crosstab", small_dir, output_dir, "k=3"])
    assert Run.latest(spark, f"{output_dir}/result").load("rows").count() == 9
    crosstab_df = read_as_strings(spark, Run.latest(spark, output_dir).path("crosstab"))
    assert (crosstab_df.count(), len(crosstab_df.columns)) == (3, 4)
    with pytest.raises(SystemExit):
        cli.main(["run", "ratings.top_crosstab", small_dir, output_dir, "colour=red"])
