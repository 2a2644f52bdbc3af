"""Tests for listing and reading class folders on executors."""

import pytest

from featurekiln.sources import files, folders
from tests.comparison import assert_same_rows


def test_file_listing_is_lazy(spark, tmp_path):
    (tmp_path / "cat").mkdir()
    (tmp_path / "cat" / "1.jpg").touch()
    listing_df = folders.list_class_files(spark, str(tmp_path))
    (tmp_path / "cat" / "2.jpg").touch()
    assert_same_rows(listing_df.select("path"), [("cat/1.jpg",), ("cat/2.jpg",)])


def test_files_are_read_through_session_file_systems(spark, tmp_path, viewfs):
    (tmp_path / "pos").mkdir()
    (tmp_path / "pos" / "_1.txt").write_text("good")
    assert_same_rows(
        folders.read_class_documents(spark, viewfs).select("text"), [("good",)]
    )


def test_mounted_files_are_opened_directly_unless_they_have_checksums(spark, tmp_path):
    files.write_text(spark, str(tmp_path / "pos" / "1.txt"), "checked")
    # Hadoop cannot build a checksum path for a name with a colon, so this file is only readable without checksums.
    (tmp_path / "pos" / "12:30.txt").write_text("plain")
    assert_same_rows(
        folders.read_class_documents(spark, str(tmp_path)).select("text"),
        [("checked",), ("plain",)],
    )
    # Deliberately corrupt the file so that it no longer matches its checksum.
    (tmp_path / "pos" / "1.txt").write_text("damaged")
    with pytest.raises(Exception, match="Checksum"):
        folders.read_class_documents(spark, str(tmp_path)).collect()
